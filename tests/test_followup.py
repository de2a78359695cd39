"""Quality checks, population groups and work on finished scans."""

from __future__ import annotations

import os
import statistics

import pytest

from cohortscan.operators import batches, followup, harmonise, loci, people
from cohortscan.operators.counting import measure
from cohortscan.plans import followup_jobs as jobs
from cohortscan.plans.scan_jobs import CASE_CONTROL_SCAN_SQL
from cohortscan.sources import results as result_files
from cohortscan.sources import storage
from tests.conftest import duck
from tests.helpers import assert_same_rows, close

STATEMENTS = {
    jobs.allele_frequency_by_ancestry: jobs.ANCESTRY_FREQUENCIES_SQL,
    jobs.variant_quality_report: jobs.VARIANT_QUALITY_SQL,
    jobs.quality_checked_scan: jobs.QUALITY_CHECKED_SCAN_SQL,
    jobs.ancestry_adjusted_scan: jobs.ANCESTRY_ADJUSTED_SCAN_SQL,
    jobs.rare_variant_burden_scan: jobs.BURDEN_SQL,
    jobs.write_result_parts: CASE_CONTROL_SCAN_SQL,
    jobs.trait_meta_analysis: jobs.TRAIT_EFFECTS_SQL,
    jobs.association_loci: jobs.LOCI_SQL,
    jobs.genomic_inflation: jobs.INFLATION_SQL,
    jobs.polygenic_scores: jobs.SCORES_SQL,
    jobs.credible_sets: jobs.CREDIBLE_SETS_SQL,
    jobs.locus_catalogue_variants: jobs.LOCUS_CATALOGUE_SQL,
    jobs.batch_study_frequencies: jobs.BATCH_STUDY_FREQUENCIES_SQL,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, tables).collect(), duck(tables).sql(STATEMENTS[job]).fetchall())


def test_two_studies_combine_by_precision(spark):
    rows = [("t", 0.2, 0.1), ("t", 0.4, 0.2), ("one", -0.3, 0.1), ("none", None, None)]
    out = {r["k"]: r for r in followup.combine_effects(spark.createDataFrame(rows, "k string, Beta double, SE double"), ["k"], "n").collect()}
    assert set(out) == {"t", "one"}
    assert close(out["t"]["Beta"], 0.24) and close(out["t"]["SE"], 0.08944272) and close(out["t"]["heterogeneity"], 0.8)
    assert close(out["one"]["Beta"], -0.3) and out["one"]["n"] == 1 and out["one"]["heterogeneity"] is None


def test_loci_join_across_stretches_and_part_beyond_the_gap(spark):
    rows = [("s", f"1_{bp}_A_C", 0.1, 0.01, p) for bp, p in
            [(499_999, 8.0), (900_000, 9.0), (1_400_000, 9.0), (1_900_001, 20.0), (1_900_001 + 500_000, 7.0)]]
    rows += [("s", "1_5_A", 0.1, 0.01, 50.0), ("s", "Z_5_A_C", 0.1, 0.01, 50.0), ("s", "X_5_A_C", 0.1, 0.01, 8.0)]
    out = followup.association_loci(spark.createDataFrame(rows, "study string, Variant string, Beta double, SE double, log10p double"))
    assert sorted((r["CHR"], r["start"], r["end"], r["hits"], r["lead"]) for r in out.collect()) == [
        ("1", 499_999, 1_400_000, 3, "1_1400000_A_C"), ("1", 1_900_001, 1_900_001, 1, "1_1900001_A_C"), ("X", 5, 5, 1, "X_5_A_C")]


@pytest.mark.parametrize("effects", [[1.0], [0.0, 2.0], [3.0, -1.0, 1.0, 1.0, 1.0], [0.0, 0.0, 5.0, 1e-9], [1.0, 30.0, -2.0, 7.0]])
def test_inflation_is_the_exact_median(spark, effects):
    table = spark.createDataFrame([("s", b, 1.0) for b in effects] + [("s", None, None)], "scan string, Beta double, SE double")
    row, = followup.genomic_inflation(table).collect()
    assert row["tested"] == len(effects)
    assert close(row["lambda"], statistics.median(b * b for b in effects) / 0.45493642)


def test_hardy_weinberg_and_missing_people(spark):
    """100 controls, 30 with one allele and 10 with two; a later call outweighs a failed one."""
    members = spark.createDataFrame([(str(i), i >= 100, i < 100) for i in range(110)], "sample_id string, in_case boolean, in_control boolean")
    calls = [("1_5_A_C", str(i), "hom" if i < 10 else "het") for i in range(40)] + [("1_5_A_C", "0", "het"), ("X_5_A_C", "1", "het")]
    missing = [("1_5_A_C", "3"), ("1_5_A_C", "105"), ("1_5_A_C", "105"), ("1_5_A_C", "nobody"), (None, "4")]
    cohorts = measure(members)
    counts = people.called_people(spark.createDataFrame(calls, "a_id string, sample_id string, type string"),
                                  spark.createDataFrame(missing, "a_id string, sample_id string"), cohorts)
    out = {r["a_id"]: r for r in people.variant_quality(counts, cohorts).collect()}
    assert close(out["1_5_A_C"]["hwe_log10p"], 1.3419, 1e-4)
    assert (out["1_5_A_C"]["cases_missing"], out["1_5_A_C"]["controls_missing"]) == (0.1, 0.0)
    assert out["X_5_A_C"]["hwe_log10p"] is None


def test_result_parts_keep_every_row_and_refuse_an_old_folder(spark):
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in result_files.RESULT_SCHEMA)
    rows = [("a", 0.1, 5, 0.2, 6, 0.5, 0.1, 3.0), ("b", None, 5, 0.2, 6, None, None, None), ("c", 0.3, 5, 0.2, 6, None, None, None)]
    folder = storage.fresh_folder(spark, "parts")
    result_files.write_result_parts(spark.createDataFrame(rows, names).repartition(3), folder)
    assert sorted(map(tuple, result_files.read_results(spark, folder, header=False).collect())) == rows
    with pytest.raises(Exception, match="(?i)exists"):
        result_files.write_result_parts(spark.createDataFrame(rows, names), folder)


def test_credible_set_of_two_candidates(spark):
    results = spark.createDataFrame([("s", "1_5_A_C", 0.6, 0.1), ("s", "1_500005_A_C", 0.5, 0.1), ("s", "1_500006_A_C", 9.0, 0.1), ("t", "1_5_A_C", 0.6, 0.1),
                                     ("s", "1_5_A_G", None, None)], "study string, Variant string, Beta double, SE double")
    one = spark.createDataFrame([("s", "1", 5, 5)], "study string, CHR string, start bigint, end bigint")
    whole = loci.credible_sets(results, one, coverage=1.0).collect()
    assert [(r.Variant, r["rank"], round(r.posterior, 5)) for r in whole] == [("1_5_A_C", 1, 0.98787), ("1_500005_A_C", 2, 0.01213)]
    assert [r.Variant for r in loci.credible_sets(results, one).collect()] == ["1_5_A_C"]
    strong = loci.credible_sets(results.withColumn("Beta", results["Beta"] * 1000), one).collect()
    assert [(r.Variant, r.posterior) for r in strong] == [("1_5_A_C", 1.0)]


def test_catalogue_pairs_once_whatever_they_cover(spark):
    """Loci and deletions that reach over several bins, and distances just within and beyond reach."""
    places = spark.createDataFrame([("s", "1", 900_000, 3_200_000), ("s", "1", 9_000_000, 9_000_000), ("s", "2", 5, 5)], "study string, CHR string, start bigint, end bigint")
    names = ["1_950000_" + "A" * 2_100_000 + "_A", "1_3700000_A_C", "1_3700001_A_C", "1_399999_AA_C", "1_399999_A_C", "1_8499999__C", "1_8500000__C", "2_1_A", "2_1_A_C"]
    alleles = spark.createDataFrame([(a, None, "snv") for a in names], "a_id string, rsid string, allele_type string")
    results = spark.createDataFrame([("s", names[1], 0.1), ("s", names[6], None), ("t", names[6], 0.1)], "study string, Variant string, Beta double")
    got = sorted((names.index(r.a_id), r.start, r.distance, r.tested) for r in loci.catalogue_variants(places, alleles, results).collect())
    assert got == [(0, 900_000, 0, False), (1, 900_000, 500_000, True), (3, 900_000, 500_000, False), (6, 9_000_000, 500_000, False), (8, 5, 4, False)]


def test_releases_as_of_the_load_time(spark):
    calls = spark.sql("""select * from values ('v', '1', 'het', 'b', timestamp'2020-01-05'), ('v', '1', 'hom', 'b', timestamp'2020-01-03'), (null, '2', 'het', 'b', timestamp'2020-01-09'),
                         ('v', '1', 'het', 'early', timestamp'2019-01-01') as t(a_id, sample_id, type, batch, loaded_at)""")
    freqs = spark.sql("""select * from values ('s', 'v', 0.1D, timestamp'2020-01-01'), ('s', 'v', double('nan'), timestamp'2020-01-03'), ('s', 'v', 0.9D, timestamp'2020-01-04'),
                         ('t', 'v', null, timestamp'2020-01-02'), ('t', 'w', 0.2D, timestamp'2020-01-02') as t(study, Variant, FreqControls, released_at)""")
    got = {r.study: r for r in batches.batch_study_frequencies(calls, freqs).collect()}
    assert set(got) == {"s", "t"} and got["s"].released_at.day == 3 and got["s"].FreqControls != got["s"].FreqControls
    assert (got["t"].FreqControls, got["t"].people, got["t"].BatchFreq, got["t"].batch) == (None, 2, 0.5, "b")


def test_every_reading_of_a_key(spark):
    catalogue = spark.createDataFrame([(a,) for a in ["1_5_A_C", "1_6_A_T", "1_7_AG_A", "odd"]], "a_id string")
    cases = [(" 1_5_a_c\r", "same", "1_5_A_C"), ("1_5_C_A", "swapped", "1_5_A_C"), ("1_5_T_G", "strand", "1_5_A_C"), ("1_5_G_T", "strand_swapped", "1_5_A_C"),
             ("1_6_A_T", "same", "1_6_A_T"), ("1_6_T_A", "ambiguous", None), ("1_7_A_AG", "swapped", "1_7_AG_A"), ("1_7_TC_T", "unknown", None),
             ("ODD", "unknown", None), ("1_5_C_A_", "unknown", None), (None, "unknown", None), ("1_5_C_A", "swapped", "1_5_A_C")]
    freqs = spark.createDataFrame([("s", key, 0.25, i, None, 9, None) for i, (key, _, _) in enumerate(cases)],
                                  "study string, Variant string, FreqCases double, Ncases bigint, FreqControls double, Ncontrols bigint, released_at timestamp")
    got = sorted(harmonise.harmonise(freqs, catalogue).collect(), key=lambda r: r.Ncases)
    assert [(r.status, r.Variant) for r in got] == [(status, found) for _, status, found in cases]
    assert all(r.FreqCases == (0.75 if "swapped" in r.status else 0.25) and r.FreqControls is None for r in got)


def test_harmonised_table_keeps_every_row(spark, small_tables):
    before = spark.read.parquet(f"{small_tables}/summary_freqs.parquet")
    got = jobs.harmonised_study_freqs(spark, small_tables)
    assert got.count() == before.count() and got.columns == [*before.columns, "status"]
    assert got.where("status = 'same'").count() > 0.5 * got.count()
