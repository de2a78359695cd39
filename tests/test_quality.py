"""Quality splits and approximate quantiles against brute-force versions."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortscan.operators import quality
from cohortscan.plans import summary_jobs
from tests.helpers import assert_same_rows


def test_clean_and_quarantine_partition_the_calls(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    calls = spark.read.parquet(f"{folder}/genotype_calls.parquet")
    clean, bad = quality.write_checked(quality.classify_calls(calls), f"{tempfile.mkdtemp(prefix='run-')}/checked")
    assert clean.count() + bad.count() == calls.count()
    assert_same_rows(clean.unionByName(bad.drop("reason")).collect(), calls.collect())
    assert bad.where(F.col("reason").isNull()).count() == 0
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_variant", "bad_variant", "bad_type"}


def test_frequency_quantiles_fall_in_the_rank_window(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r["q"]: r["value"] for r in summary_jobs.approx_frequency_quantiles(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/summary_freqs.parquet").collect()
    values = []
    for r in rows:
        f1, n1, f0, n0 = r["FreqCases"], r["Ncases"], r["FreqControls"], r["Ncontrols"]
        if None in (f1, n1, f0, n0) or f1 != f1 or f0 != f0 or not (0 <= f1 <= 1 and 0 <= f0 <= 1):
            continue
        if n1 < 1 or n0 < 1:
            continue
        pi = n1 / (n1 + n0)
        values.append(pi * f1 + (1 - pi) * f0)
    values.sort()
    m = len(values)
    for q, v in got.items():
        ranks = [i for i, x in enumerate(values, start=1) if x == v]
        assert ranks and min(abs(k - q * m) for k in ranks) <= max(1.0, 0.001 * m), (q, v)


def test_sample_call_rates(spark):
    members = spark.createDataFrame([("a", "1"), ("b", "1"), ("a", "2"), ("b", "3")], "cohort string, sample_id string")
    calls = spark.createDataFrame([("1", "v1", "hom"), ("1", "v1", "hom"), ("1", "v2", "het"), ("1", "v3", None), ("1", None, "het"),
                                   ("2", "v1", "HOM"), ("9", "v1", "het")], "sample_id string, a_id string, type string")
    missing = spark.createDataFrame([("1", "v1"), ("1", "v4"), ("1", "v4"), ("2", "v2"), ("2", "v3"), ("2", "unknown"), ("2", None)],
                                    "sample_id string, a_id string")
    alleles = spark.createDataFrame([("v1",), ("v2",), ("v3",), ("v4",)], "a_id string")
    got = {tuple(r) for r in quality.sample_call_rates(members, calls, missing, alleles).collect()}
    assert got == {("a", "1", 4, 2, 1, 1, 1, 0.75), ("b", "1", 4, 2, 1, 1, 1, 0.75),
                   ("a", "2", 1, 0, 0, 1, 2, 0.5), ("b", "3", 0, 0, 0, 0, 0, 1.0)}
    assert quality.sample_call_rates(members, calls, missing, alleles.limit(0)).where("call_rate is null").count() == 4


def test_all_rows_can_pass_or_fail(spark, tmp_path):
    for name, key, expected in (("pass", "1_5_A_C", (1, 0)), ("fail", "1_5", (0, 1)), ("empty", None, (0, 0))):
        calls = spark.createDataFrame([(key, "het")] if key else [], "a_id string, type string")
        clean, bad = quality.write_checked(quality.classify_calls(calls), str(tmp_path / name))
        assert (clean.count(), bad.count()) == expected
        assert clean.columns == ["a_id", "type"] and bad.columns == ["a_id", "type", "reason"]
