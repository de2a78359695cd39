"""Pruned variants and relabelled scans against plain loops."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cohortscan.operators import counting, permutation, pruning
from cohortscan.operators.association import associate
from cohortscan.operators.counting import join_small, measure
from cohortscan.operators.people import called_people, checked_frequencies
from cohortscan.plans import followup_jobs
from cohortscan.plans import population_jobs as jobs
from tests.helpers import assert_same_rows
from tests.test_population import genotypes, read, tables_in

CHROMOSOMES = {*map(str, range(1, 23)), "X", "Y", "MT"}


def plain_pruning(calls, participants):
    """Every variant against every kept one before it, in whole numbers."""
    people = {str(eid) for eid, withdrawn in participants if not withdrawn}
    n, by_chromosome = len(people), defaultdict(list)
    for a_id, carriers in genotypes(calls, people).items():
        parts = a_id.split("_")
        if len(parts) == 4 and parts[0] in CHROMOSOMES and parts[1].isascii() and parts[1].isdigit():
            by_chromosome[parts[0]].append((int(parts[1]), a_id.encode(), a_id, carriers))
    out = []
    for chromosome, variants in by_chromosome.items():
        kept = []
        for position, _, a_id, x in sorted(variants, key=lambda v: v[:2]):
            sx, sxx = sum(x.values()), sum(v * v for v in x.values())
            for other, y, sy, syy in kept:
                if position - other <= 500_000:
                    c = n * sum(v * y.get(i, 0) for i, v in x.items()) - sx * sy
                    if 5 * c * c > (n * sxx - sx * sx) * (n * syy - sy * sy):
                        break
            else:
                kept.append((position, x, sx, sxx))
                out.append((a_id, chromosome, position, sx / (2 * n)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_pruning_equals_a_plain_loop(spark, data_dir, folder):
    tables = tables_in(data_dir, folder)
    want = plain_pruning(read(spark, tables, "genotype_calls", "a_id", "sample_id", "type"), read(spark, tables, "participants", "eid", "withdrawn"))
    assert_same_rows(jobs.prune_correlated_variants(spark, tables).collect(), want)


@pytest.mark.parametrize("seed", range(3))
def test_made_up_blocks_equal_a_plain_loop(spark, seed):
    """Chains of similar variants across portions of the genome, ties in position, and common ones that exclude each other."""
    rng = random.Random(seed)
    calls, own = [], set(range(60))
    for k in range(90):
        own = {i for i in range(60) if (i in own) != (rng.random() < rng.choice([0.05, 0.2, 0.5]))}
        name = f"{rng.choice(['1', '1', 'X'])}_{rng.choice([k, k - 1]) * rng.choice([70_000, 70_000, 500_000])}_A_{'CG'[k % 2]}{k}"
        calls += [(name, str(i), rng.choice(["het", "het", "hom"])) for i in own]
        if k % 10 == 0:
            calls += [(f"2_{k}_A_C", str(i), "het") for i in range(25)] + [(f"2_{k + 5}_A_C", str(i), "het") for i in range(25, 60)]
    calls += [("1_5_A", "1", "het"), ("Z_5_A_C", "1", "het"), ("3_7_A_C", "59", "hom"), (None, "1", "het")] + [("4_7_A_C", str(i), "het") for i in range(60)]
    participants = [(i, i == 3) for i in range(60)]
    got = pruning.prune_correlated_variants(spark.createDataFrame(calls, "a_id string, sample_id string, type string"),
                                            spark.createDataFrame(participants, "eid bigint, withdrawn boolean"))
    assert_same_rows(got.collect(), plain_pruning(calls, participants))


def test_neighbours_of_a_person_are_found_across_batches():
    rng = random.Random(4)
    rows = sorted({(rng.randrange(4), rng.choice("1X"), rng.randrange(60)): rng.choice([1, 2]) for _ in range(150)}.items())
    table = pa.table({"eid": [k[0] for k, _ in rows], "CHR": [k[1] for k, _ in rows], "BP": [k[2] for k, _ in rows],
                      "a_id": [f"{k[1]}_{k[2]}" for k, _ in rows], "dosage": pa.array([d for _, d in rows], pa.int32())})
    want = sorted((f"{a[1]}_{a[2]}", f"{b[1]}_{b[2]}", c * d) for (a, c) in rows for (b, d) in rows if a[:2] == b[:2] and 0 < b[2] - a[2] <= 9)
    for size in (1, 7, 1000):
        found = [tuple(r.values()) for batch in pruning._neighbours(9)(iter(table.to_batches(size))) for r in batch.to_pylist()]
        assert sorted(found) == want


@pytest.mark.parametrize("query", [jobs.prune_correlated_variants, jobs.exact_hardy_weinberg, jobs.rare_variant_variance_test,
                                   jobs.covariate_adjusted_scan, followup_jobs.rare_variant_burden_scan])
def test_results_are_the_same_when_people_are_too_many_to_broadcast(spark, data_dir, query, monkeypatch):
    tables = tables_in(data_dir, "odd")
    want = query(spark, tables).collect()
    monkeypatch.setattr(join_small, "__defaults__", (0, 32))
    monkeypatch.setattr(counting, "SMALL_ROWS_PER_TASK", 500)
    assert_same_rows(query(spark, tables).collect(), want)


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
def test_every_relabelling_is_an_order(n):
    found = permutation.places(np.arange(n), n, 50, seed=3)
    assert (np.sort(found, axis=0) == np.arange(n)[:, None]).all()
    assert (permutation.places(np.arange(n)[::-1][:5], n, 50, seed=3) == found[::-1][:5]).all()


def test_orders_are_even():
    first = permutation.places(np.arange(6), 6, 30_000, seed=5) < 3
    shares = np.bincount(np.packbits(first, axis=0)[0] >> 2, minlength=64)
    assert (shares > 0).sum() == 20 and np.abs(shares[shares > 0] / 30_000 - 0.05).max() < 0.01


def test_statistics_equal_the_scan(spark):
    rng = np.random.default_rng(1)
    n1, n0 = rng.integers(0, 300, (2, 400))
    counts = np.stack([rng.integers(0, 2 * n1 + 1) // rng.choice([1, 30], 400), rng.integers(0, 2 * n0 + 1) // rng.choice([1, 30], 400), n1, n0])
    table = spark.createDataFrame([(str(i), float(a / (2 * max(m, 1))), int(m), float(c / (2 * max(k, 1))), int(k)) for i, (a, c, m, k) in enumerate(counts.T)],
                                  "Variant string, FreqCases double, Ncases bigint, FreqControls double, Ncontrols bigint")
    want = {int(r.Variant): (r.Beta / r.SE) ** 2 if r.Beta is not None else 0.0 for r in associate(table, min_maf=0.0).collect()}
    assert np.allclose(permutation.statistics(*counts), [want[i] for i in range(400)], rtol=1e-6, atol=1e-9)


def test_threshold_equals_scans_of_each_relabelling(spark, monkeypatch):
    monkeypatch.setattr(permutation, "PORTION", 7)  # so that common variants are added up in several tasks
    rng = random.Random(8)
    ids = [str(i) for i in range(90)]
    calls = [(f"1_{v}_A_C", i, rng.choice(["het", "hom"])) for v in range(25) for i in ids if rng.random() < 0.02 + 0.02 * v]
    missing = [(f"1_{v}_A_C", rng.choice(ids)) for v in range(25) for _ in range(2)]
    calls = spark.createDataFrame(calls, "a_id string, sample_id string, type string")
    missing = spark.createDataFrame(missing, "a_id string, sample_id string")

    def cohorts(cases):
        return measure(spark.createDataFrame([(i, i in cases, i not in cases) for i in ids], "sample_id string, in_case boolean, in_control boolean"))

    own = cohorts(set(ids[:30]))
    freqs = checked_frequencies(called_people(calls, missing, own), own)
    row = permutation.permutation_threshold(calls, missing, own, freqs, relabellings=6, level=0.5).first()
    variants = {r.Variant for r in freqs.collect()}
    labels = {r.sample_id: np.unpackbits(np.frombuffer(r.labels, np.uint8)) for r in permutation.with_relabellings(own, 6, 1).collect()}
    maxima = []
    for k in range(6):
        new = cohorts({i for i in ids if labels[i][k]})
        assert new.n_cases == 30
        again = associate(checked_frequencies(called_people(calls, missing, new), new, one_missing_in=0)).collect()
        maxima.append(max(r.log10p or 0 for r in again if r.Variant in variants))
    assert row.threshold == pytest.approx(sorted(maxima)[2], rel=1e-6)
    assert row.observed == pytest.approx(max(r.log10p or 0 for r in associate(freqs).collect()))
    assert row.adjusted_p == pytest.approx((1 + sum(m >= row.observed for m in maxima)) / 7)


def test_same_row_however_the_tables_are_divided(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    once = jobs.scan_permutation_threshold(spark, tables).collect()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert jobs.scan_permutation_threshold(spark, tables).collect() == once
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_large_cohorts_are_grouped_in_more_tasks(spark):
    """Tasks follow the number of members, so that none holds a share that grows with the table."""
    people = 1_500_000
    members = spark.range(2 * people).selectExpr("if(id % 2 = 0, 'a', 'b') as cohort", f"cast(id % {people - 1} as string) as sample_id")
    cohorts = counting.case_control_cohorts(members, "a", "b")
    assert cohorts.n_ids == people - 1
    assert cohorts.members.rdd.getNumPartitions() >= 12
