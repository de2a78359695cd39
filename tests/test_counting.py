"""Cohorts and allele counting on small hand-built tables with odd rows.

Cases are samples 1-4 and controls 5-8; sample 9 is in neither list.  The
member lists carry export artefacts (spaces, a carriage return, an empty id,
a repeated id) and one person is on both lists.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortscan.operators import cohorts as co
from cohortscan.operators import counting as cnt
from cohortscan.plans.scan import ScanOptions, case_control_scan, multi_cohort_scan

T0 = dt.datetime(2025, 1, 1)
CALLS = [
    ("1", "1_100_A_G", "hom"), ("2", "1_100_A_G", "het"), ("5", "1_100_A_G", "het"),
    ("1", "2_200_C_T", "het"),
    ("3", "X_300_G_A", None), ("6", "X_300_G_A", "het"), ("9", "X_300_G_A", "hom"),
    ("4", "MT_400_T_C", "het"), ("4", "MT_400_T_C", "het"), ("7", "MT_400_T_C", "het"),
    ("1", None, "het"), ("5", None, "het"),
    ("2", "3_500_G_T", "HOM"), ("6", "3_500_G_T", "hom "), ("3", "3_500_G_T", "Het"),
]
MEMBERS = [("cases", s) for s in ["1", " 2", "3\r", "4", "4", ""]] + \
          [("controls", s) for s in ["5", "6 ", "7", "8"]] + [("others", "7"), ("lone", "1")]
COHORTS = [("cases", "db_main"), ("controls", "db_main"), ("others", "db_main"),
           ("lone", "db_old"), ("empty", "db_main")]


@pytest.fixture()
def tables(spark):
    calls = spark.createDataFrame(
        [(s, a, t, "B1", T0, T0) for s, a, t in CALLS],
        "sample_id string, a_id string, type string, batch string, called_at timestamp, loaded_at timestamp")
    members = spark.createDataFrame([(c, s, T0) for c, s in MEMBERS],
                                    "cohort string, sample_id string, added_at timestamp")
    cohorts = spark.createDataFrame([(c, d, T0, "made up for the test") for c, d in COHORTS],
                                    "cohort string, database string, created_at timestamp, criteria string")
    return calls, members, cohorts


def test_member_ids_are_cleaned_and_distinct(tables):
    _, members, _ = tables
    ids = sorted(r["sample_id"] for r in co.select_cohort(members, "cases").collect())
    assert ids == ["1", "2", "3", "4"]


def test_frequencies_follow_the_counting_rules(tables):
    calls, members, _ = tables
    cohorts = cnt.case_control_cohorts(members, "cases", "controls")
    assert (cohorts.n_cases, cohorts.n_controls) == (4, 4)
    got = {r["Variant"]: (r["FreqCases"], r["FreqControls"])
           for r in cnt.allele_frequencies(calls.select("a_id", "sample_id", "type"), cohorts).collect()}
    assert got == {
        "1_100_A_G": (3 / 8, 1 / 8),      # hom counts 2
        "X_300_G_A": (1 / 8, 1 / 8),      # null type counts 1; sample 9 ignored
        "MT_400_T_C": (2 / 8, 1 / 8),     # a repeated call counts twice
        "3_500_G_T": (2 / 8, 1 / 8),      # HOM, 'hom ' and Het count 1
    }                                     # 2_200_C_T has no control carrier; null key dropped
    anyway = {r["Variant"] for r in cnt.allele_frequencies(calls, cohorts, keep="any").collect()}
    assert "2_200_C_T" in anyway


def test_carrier_counts_and_overlap(spark, tables):
    calls, members, _ = tables
    members = members.unionByName(spark.createDataFrame([("controls", "1", T0)], members.schema))
    got = {(r["a_id"], r["cohort"]): (r["carriers"], r["calls"])
           for r in cnt.carrier_counts(calls, members, ["cases", "controls"]).collect()}
    assert got[("MT_400_T_C", "cases")] == (1, 2)
    assert got[("1_100_A_G", "controls")] == (2, 2)   # sample 1 is on both lists
    overlap = [r["sample_id"] for r in co.cohort_overlap(members, "cases", "controls").collect()]
    assert overlap == ["1"]


def test_scan_stops_when_databases_differ(tables):
    calls, members, cohorts = tables
    with pytest.raises(co.CohortMismatchError):
        case_control_scan(calls, members, cohorts, "lone", "controls")
    with pytest.raises(ValueError):
        case_control_scan(calls, members, cohorts, "cases", "controls", ScanOptions(test="score"))


def test_cohort_sizes_include_empty_cohorts(tables):
    _, members, cohorts = tables
    got = {r["cohort"]: r["size"] for r in co.cohort_sizes(cohorts, members).collect()}
    assert got == {"cases": 4, "controls": 4, "others": 1, "lone": 1, "empty": 0}


def test_multi_cohort_scan_skips_other_databases_and_empty_cohorts(tables):
    calls, members, cohorts = tables
    results, skipped = multi_cohort_scan(calls, members, cohorts, "controls", ScanOptions(min_maf=0.0))
    assert dict(skipped).keys() == {"lone", "empty"}
    got = {(r["case_cohort"], r["Variant"]): r["FreqCases"] for r in results.collect()}
    assert got[("cases", "1_100_A_G")] == 3 / 8
    assert got[("others", "MT_400_T_C")] == 1 / 2


def test_approximate_carriers_exact_for_small_groups(spark):
    rows = [(f"v{k}", str(s)) for k in range(1, 120, 7) for s in range(k) for _ in range(2)]
    calls = spark.createDataFrame(rows, "a_id string, sample_id string")
    got = {r["a_id"]: r["carriers"] for r in cnt.approx_carrier_counts(calls).collect()}
    for k in range(1, 120, 7):
        assert got[f"v{k}"] == k


def test_approximate_carriers_within_five_percent(spark):
    calls = spark.range(0, 200_000).select(
        (F.col("id") % 3).cast("string").alias("a_id"), (F.col("id") * 7919 % 100_003).cast("string").alias("sample_id"))
    exact = {r["a_id"]: r["n"] for r in calls.groupBy("a_id").agg(F.count_distinct("sample_id").alias("n")).collect()}
    got = {r["a_id"]: r["carriers"] for r in cnt.approx_carrier_counts(calls).collect()}
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_shuffle_join_fallback_gives_the_same_frequencies(tables):
    calls, members, _ = tables
    cohorts = cnt.case_control_cohorts(members, "cases", "controls")
    broadcast = cnt.allele_frequencies(calls.select("a_id", "sample_id", "type"), cohorts)
    shuffled = cnt.allele_frequencies(calls.select("a_id", "sample_id", "type"), cohorts,
                                      max_broadcast_rows=0)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    tagged = cnt.member_calls_by_cohort(calls, members, ["cases", "controls"], max_broadcast_rows=0)
    again = cnt.member_calls_by_cohort(calls, members, ["cases", "controls"])
    assert sorted(map(tuple, tagged.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_large_member_tables_are_neither_broadcast_nor_repeated_often():
    assert cnt.salts(100) == 32
    for rows in (500_000, 5_000_000, 50_000_000):
        assert 1 <= cnt.salts(rows) <= 32 and cnt.salts(rows) * rows <= max(rows, 10_000_000)
    assert cnt.DEFAULT_MAX_BROADCAST_ROWS <= 1_000_000


def test_genotype_reader_checks_declared_types(spark):
    from cohortscan.sources.tables import read_genotypes
    good = spark.createDataFrame([("1", "1_1_A_G", "het", 5)], "sample_id string, a_id string, type string, x int")
    assert read_genotypes(spark, good).columns == ["a_id", "sample_id", "type"]
    with pytest.raises(ValueError):
        read_genotypes(spark, spark.createDataFrame([(1, "1_1_A_G", "het")], "sample_id int, a_id string, type string"))
    with pytest.raises(ValueError):
        read_genotypes(spark, spark.createDataFrame([("1", "het")], "sample_id string, type string"))


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_a_large_join_holds_only_rows_of_the_smaller_table(tables, how):
    calls, members, _ = tables
    ids = co.clean_members(members, ["cases"]).select("sample_id")
    joined = cnt.join_small(calls, ids, "sample_id", how, 4, max_broadcast_rows=0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort " not in plan
    known = {"1", "2", "3", "4"}
    assert sorted(r["sample_id"] for r in joined.collect()) == sorted(s for s, _, _ in CALLS if (s in known) == (how != "left_anti"))


def test_grouping_by_person_after_a_large_join_moves_no_call_again(tables, monkeypatch):
    calls, members, _ = tables
    monkeypatch.setattr(cnt, "SMALL_ROWS_PER_TASK", 1)
    ids = co.clean_members(members, ["cases"]).select("sample_id")
    joined = cnt.join_small(calls.select("a_id", "sample_id"), ids, "sample_id", "inner", 20, max_broadcast_rows=0, salt_buckets=1)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (joined, joined.groupBy("a_id", "sample_id").count())]
    assert plans[0].count("Exchange") == plans[1].count("Exchange")
    assert "hashpartitioning(sample_id" in plans[0] and ", 20)" in plans[0]  # more tasks for more people, whatever the session's setting
