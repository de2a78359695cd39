"""Which variants differ most between ever and never smokers?

The smallest end-to-end question the package answers: frequencies from the
call table and two saved cohorts, the conventional gate, the per-variant fit
and Wald test, strongest associations first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.plans import scan
from cohortscan.plans.call_jobs import CASE, CONTROL
from cohortscan.plans.scan_jobs import CASE_CONTROL_SCAN_SQL
from cohortscan.sources.tables import read_genotypes, read_table, table_path


def strongest_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = read_genotypes(spark, table_path(tables_dir, "genotype_calls"))
    results = scan.case_control_scan(calls, read_table(spark, tables_dir, "cohort_members"),
                                     read_table(spark, tables_dir, "cohorts"), CASE, CONTROL)
    return results.orderBy(F.col("log10p").desc_nulls_last(), F.col("Variant"))


# Plain-SQL statement (DuckDB dialect) of the same question.
STRONGEST_DIFFERENCES_SQL = f"SELECT * FROM ({CASE_CONTROL_SCAN_SQL}) ORDER BY log10p DESC NULLS LAST, Variant"
