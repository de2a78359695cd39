"""The result CSV sink and reader, thinning and plot coordinates."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortscan.operators.manhattan import chromosome_offsets, autosome_points, manhattan_points, thin_results
from cohortscan.sources.results import RESULT_SCHEMA, read_results, write_result_parts, write_results

SCHEMA = ("Variant string, FreqCases double, Ncases bigint, FreqControls double, Ncontrols bigint, "
          "Beta double, SE double, log10p double")


def test_csv_round_trip_one_file_one_header(spark):
    rows = [("1_10_A_G", 0.1, 10, 0.2, 20, 0.5, 0.1, 2.5), (" 2_20_C_T", 1e-5, 5, 3e-7, 7, None, None, None),
            ("a,b", 0.3, 3, 0.3, 3, -0.0, 1.0, 0.0), (None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "results.csv")
    write_results(df, path)
    assert os.path.isfile(path) and not glob.glob(path + ".parts*")
    lines = open(path).read().splitlines()
    assert lines[0] == "Variant,FreqCases,Ncases,FreqControls,Ncontrols,Beta,SE,log10p"
    assert sum(line.startswith("Variant,") for line in lines) == 1 and len(lines) == 5
    assert any(line.endswith("NaN,NaN,NaN") for line in lines)
    back = {r["Variant"]: r for r in read_results(spark, path).collect()}
    assert back[" 2_20_C_T"]["Beta"] is None and back[" 2_20_C_T"]["FreqControls"] == 3e-7
    assert back["1_10_A_G"]["log10p"] == 2.5 and back["a,b"]["Ncases"] == 3


ODD_KEYS = ["1_5_A\nC_G", "1_5_A\r\nC_G", "\r", "\n", 'a "b"\n"', "a\\", "a\\\n", 'x\\"\r"', " x ", "1_6_A_C", '"', ",\n,", "NaN"]


@pytest.mark.parametrize("parts", [False, True])
@pytest.mark.parametrize("keys", [ODD_KEYS, *([k] for k in ODD_KEYS)], ids=lambda keys: repr(keys)[:20])
def test_any_key_comes_back(spark, keys, parts):
    """Keys with line breaks, quotes, backslashes and outer spaces, alone and together."""
    rows = [(key, 0.1, 10 + i, 0.2, 20, 0.5, 0.1, 2.5) for i, key in enumerate(keys)]
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "results")
    (write_result_parts if parts else write_results)(spark.createDataFrame(rows, SCHEMA), path)
    assert sorted(map(tuple, read_results(spark, path, header=not parts).collect())) == sorted(rows)


def _results(spark, n_low, n_high):
    rows = [(f"{1 + k % 22}_{1000 + k}_A_G", 0.1, 10, 0.1, 10, 0.0, 1.0, 0.5) for k in range(n_low)]
    rows += [(f"{1 + k % 22}_{50_000 + k}_C_T", 0.1, 10, 0.1, 10, 1.0, 0.1, 5.0) for k in range(n_high)]
    rows += [("X_5_A_G", 0.1, 10, 0.1, 10, 1.0, 0.1, 9.0), ("MT_5_A_G", 0.1, 10, 0.1, 10, 1.0, 0.1, 9.0),
             ("1_5_A_G_T", 0.1, 10, 0.1, 10, 1.0, 0.1, 9.0), ("2_5_A_G", 0.1, 10, 0.1, 10, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_thinning_keeps_hits_and_samples_the_rest(spark):
    df = _results(spark, 500, 40)
    out = thin_results(df, n=100)
    assert out.where(F.col("log10p") > 1.3).count() == 40 + 3
    assert out.where(F.col("log10p") <= 1.3).count() == 100
    again = sorted(r["Variant"] for r in thin_results(df.repartition(5), n=100).collect())
    assert again == sorted(r["Variant"] for r in out.collect())
    assert thin_results(df, n=10_000).count() == 543


def test_thinning_draws_repeated_rows_one_by_one(spark):
    df = _results(spark, 1, 0).where("log10p <= 1.3").limit(1)
    repeated = df.withColumn("times", F.sequence(F.lit(1), F.lit(200))).select(*df.columns, F.explode("times").alias("t")).drop("t")
    assert thin_results(repeated, n=30).count() == 30
    assert thin_results(repeated, n=300).count() == 200
    assert thin_results(repeated, n=0).count() == 0
    assert thin_results(repeated.limit(0), n=5).count() == 0


def test_plot_points_are_placed_and_ordered(spark):
    df = _results(spark, 300, 30)
    points = manhattan_points(df, n=50).collect()
    assert all(p["CHR"] in range(1, 23) for p in points)
    assert len([p for p in points if p["log10p"] > 1.3]) == 30
    assert [(p["CHR"], p["BP"]) for p in points] == sorted((p["CHR"], p["BP"]) for p in points)
    kept = autosome_points(df).collect()
    max_bp = {}
    for r in kept:
        max_bp[r["CHR"]] = max(max_bp.get(r["CHR"], 0), r["BP"])
    for p in points:
        assert p["x"] == p["BP"] + sum(v for c, v in max_bp.items() if c < p["CHR"])
    offsets = {r["CHR"]: r["offset"] for r in chromosome_offsets(autosome_points(df)).collect()}
    assert offsets[1] == 0 and offsets[2] == max_bp[1]


def test_missing_frequencies_stay_apart_from_untested_statistics(spark, tmp_path):
    rows = [("a", float("nan"), 1, None, 1, None, None, None), ("b", 0.5, 2, 0.25, 2, 1.0, 2.0, 3.0)]
    path = str(tmp_path / "r.csv")
    write_results(spark.createDataFrame(rows, RESULT_SCHEMA), path)
    lines = sorted(open(path).read().splitlines())
    assert lines[1:] == ["a,NaN,1,,1,NaN,NaN,NaN", "b,0.5,2,0.25,2,1.0,2.0,3.0"]
