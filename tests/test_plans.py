"""Plan shape of the scan: one call-table scan of three columns, one batch fit, broadcast membership."""

from __future__ import annotations

from cohortscan.plans.scan import case_control_scan
from cohortscan.sources.tables import read_genotypes, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_plan(spark, small_tables):
    calls = read_genotypes(spark, table_path(small_tables, "genotype_calls"))
    members = spark.read.parquet(f"{small_tables}/cohort_members.parquet")
    cohorts = spark.read.parquet(f"{small_tables}/cohorts.parquet")
    plan = _plan(case_control_scan(calls, members, cohorts).where("log10p > 1.3"))
    assert plan.count("genotype_calls.parquet") == 1
    assert "ReadSchema: struct<sample_id:string,a_id:string,type:string>" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    # Variants are fitted once, in Arrow batches, also under a filter on the result.
    assert plan.count("ArrowEvalPython [") == 1 and "BatchEvalPython" not in plan
    # The tail (series and continued fraction) stands in the filter and in the result.
    assert plan.count("aggregate(") == 4
