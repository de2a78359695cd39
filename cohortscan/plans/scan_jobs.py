"""Whole association jobs over one folder of tables, each delivering its CSV.

Result files go to a new folder under the session's checkpoint directory; each
job returns the rows as written, so collecting the result does not run the
scan a second time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortscan.operators import manhattan as mh
from cohortscan.plans import scan, sql_model
from cohortscan.plans.call_jobs import CASE_CONTROL_FREQUENCIES_SQL
from cohortscan.plans.summary_jobs import plot_points_sql
from cohortscan.plans.call_jobs import CASE, CONTROL
from cohortscan.sources import storage
from cohortscan.sources.tables import read_table, table_path
from cohortscan.sources.tables import read_genotypes as _read_genotypes

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, tables_dir: str):
    calls = _read_genotypes(spark, table_path(tables_dir, "genotype_calls"))
    return (calls, read_table(spark, tables_dir, "cohort_members"),
            read_table(spark, tables_dir, "cohorts"))


def _delivered(spark: SparkSession, tables_dir: str, name: str, options: scan.ScanOptions) -> DataFrame:
    options.validate()
    calls, members, cohorts = _inputs(spark, tables_dir)
    out = storage.fresh_folder(spark, name) + ".csv"
    return scan.scan_to_csv(spark, calls, members, cohorts, out, CASE, CONTROL, options)


def case_control_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ever versus never smokers, Wald test, frequency gate 0.001."""
    return _delivered(spark, tables_dir, "case-control-scan", scan.ScanOptions())


def case_control_scan_lrt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`case_control_scan` with the likelihood ratio of the published results."""
    return _delivered(spark, tables_dir, "case-control-scan-lrt",
                      scan.ScanOptions(test="lrt", lrt_form="legacy"))


def case_control_scan_lrt_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`case_control_scan` with the standard likelihood-ratio test."""
    return _delivered(spark, tables_dir, "case-control-scan-lrt-standard",
                      scan.ScanOptions(test="lrt", lrt_form="standard"))


def case_control_scan_firth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`case_control_scan` with the published bias-reduced (Firth) fit."""
    return _delivered(spark, tables_dir, "case-control-scan-firth",
                      scan.ScanOptions(firth=True, firth_form="published"))


def standardized_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`case_control_scan` with effects per standard deviation of dosage."""
    return _delivered(spark, tables_dir, "standardized-scan", scan.ScanOptions(standardized=True))


def rare_variant_firth_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants carried by either cohort, no frequency gate, bias-reduced effects."""
    calls, members, cohorts = _inputs(spark, tables_dir)
    return scan.case_control_scan(calls, members, cohorts, CASE, CONTROL,
                                  scan.ScanOptions(min_maf=0.0, firth=True, keep="any"))


def phenotype_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ever versus never smokers taken from the participant table's smoking field."""
    calls = _read_genotypes(spark, table_path(tables_dir, "genotype_calls"))
    return scan.phenotype_scan(calls, read_table(spark, tables_dir, "participants"))


def multi_cohort_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible saved cohort against never smokers, in one pass over the calls."""
    calls, members, cohorts = _inputs(spark, tables_dir)
    results, skipped = scan.multi_cohort_scan(calls, members, cohorts, CONTROL)
    for name, why in skipped:
        log.warning("multi-cohort scan skips %s: %s", name, why)
    return results


def manhattan_plot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plot table: the delivered result file in, ordered thinned points out.

    Reading the written result file cuts the lineage, so the offsets, the
    thinning and the ordering do not re-run the scan.
    """
    results = case_control_scan(spark, tables_dir)
    points = mh.manhattan_points(results)
    out = storage.fresh_folder(spark, "manhattan-points")
    points.write.parquet(out)
    return spark.read.parquet(out).orderBy("CHR", "BP", "Variant")


# -- plain-SQL statements (DuckDB dialect) over the tables as views ----------------
# Each constant states, in plain SQL, what the job of the same subject returns;
# tests compare the Spark job with it.

_FREQ = ["Variant", "FreqCases", "Ncases", "FreqControls", "Ncontrols"]
_RESULT_LIST = ", ".join(_FREQ + ["Beta", "SE", "log10p"])


def _scan_sql(freqs_sql: str, **model) -> str:
    return f"SELECT {_RESULT_LIST} FROM ({sql_model.fitted(freqs_sql, _FREQ, 0.001, **model)})"


CASE_CONTROL_SCAN_SQL = _scan_sql(CASE_CONTROL_FREQUENCIES_SQL)
CASE_CONTROL_LEGACY_LRT_SCAN_SQL = _scan_sql(CASE_CONTROL_FREQUENCIES_SQL, test="lrt", lrt_form="legacy")
CASE_CONTROL_LRT_SCAN_SQL = _scan_sql(CASE_CONTROL_FREQUENCIES_SQL, test="lrt", lrt_form="standard")
STANDARDIZED_CASE_CONTROL_SCAN_SQL = _scan_sql(CASE_CONTROL_FREQUENCIES_SQL, standardized=True)

SMOKING_FREQUENCIES_SQL = """WITH people AS (
  SELECT CAST(eid AS VARCHAR) AS sample_id, smoking = 'Ever' AS in_case, smoking = 'Never' AS in_control
  FROM participants WHERE smoking IN ('Ever', 'Never')),
sizes AS (SELECT count(*) FILTER (WHERE in_case) AS n1, count(*) FILTER (WHERE in_control) AS n0 FROM people),
counts AS (
  SELECT g.a_id,
         sum(CASE WHEN p.in_case THEN (CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) END) AS case_ac,
         sum(CASE WHEN p.in_control THEN (CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) END) AS control_ac
  FROM genotype_calls g JOIN people p ON p.sample_id = g.sample_id
  WHERE g.a_id IS NOT NULL GROUP BY g.a_id)
SELECT a_id AS Variant, CAST(case_ac AS DOUBLE) / CAST(2 * n1 AS DOUBLE) AS FreqCases, n1 AS Ncases,
       CAST(control_ac AS DOUBLE) / CAST(2 * n0 AS DOUBLE) AS FreqControls, n0 AS Ncontrols
FROM counts, sizes WHERE case_ac IS NOT NULL AND control_ac IS NOT NULL"""

SMOKING_SCAN_SQL = _scan_sql(SMOKING_FREQUENCIES_SQL)

EACH_COHORT_FREQUENCIES_SQL = r"""WITH clean AS (
  SELECT DISTINCT cohort, regexp_replace(sample_id, '^\s+|\s+$', '', 'g') AS sample_id FROM cohort_members),
members AS (SELECT cohort, sample_id FROM clean WHERE sample_id <> ''),
sizes AS (SELECT cohort, count(*) AS n FROM members GROUP BY cohort),
candidates AS (
  SELECT c.cohort FROM cohorts c, cohorts k
  WHERE k.cohort = 'never_smokers' AND c.cohort <> 'never_smokers' AND c.database = k.database
    AND c.cohort IN (SELECT cohort FROM sizes)),
counts AS (
  SELECT g.a_id, m.cohort, sum(CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) AS ac
  FROM genotype_calls g JOIN members m ON m.sample_id = g.sample_id
  WHERE g.a_id IS NOT NULL GROUP BY g.a_id, m.cohort)
SELECT cs.cohort AS case_cohort, cs.a_id AS Variant,
       CAST(cs.ac AS DOUBLE) / CAST(2 * s1.n AS DOUBLE) AS FreqCases, s1.n AS Ncases,
       CAST(ct.ac AS DOUBLE) / CAST(2 * s0.n AS DOUBLE) AS FreqControls, s0.n AS Ncontrols
FROM counts cs
JOIN candidates c ON c.cohort = cs.cohort
JOIN counts ct ON ct.a_id = cs.a_id AND ct.cohort = 'never_smokers'
JOIN sizes s1 ON s1.cohort = cs.cohort
JOIN sizes s0 ON s0.cohort = 'never_smokers'"""

EACH_COHORT_SCAN_SQL = (f"SELECT case_cohort, {_RESULT_LIST} FROM "
                        f"({sql_model.fitted(EACH_COHORT_FREQUENCIES_SQL, ['case_cohort'] + _FREQ, 0.001)})")

CASE_CONTROL_PLOT_POINTS_SQL = plot_points_sql(CASE_CONTROL_SCAN_SQL)
