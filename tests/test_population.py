"""Relatives, ancestry axes and the adjusted scan against plain NumPy and Python over whole small tables."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from cohortscan.operators import ancestry, covariates, relatedness
from cohortscan.operators.counting import measure
from cohortscan.plans import population_jobs as jobs
from tests.helpers import assert_same_rows

FOLDERS = ["sf0.001", "odd"]


def tables_in(data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def read(spark, tables, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]


def genotypes(calls, people):
    """``{variant: {person: alleles}}`` of the people given as text ids."""
    out = defaultdict(dict)
    for a_id, sample, kind in calls:
        if a_id is not None and sample in people:
            out[a_id][sample] = max(out[a_id].get(sample, 0), 2 if kind == "hom" else 1)
    return out


# -- relatives -------------------------------------------------------------------------

def all_pairs(calls, participants, max_frequency=0.001):
    people = {str(eid): eid for eid, withdrawn in participants if not withdrawn}
    lists = defaultdict(set)
    for a_id, carriers in genotypes(calls, people).items():
        if sum(carriers.values()) / (2.0 * len(people)) < max_frequency:
            for sample in carriers:
                lists[people[sample]].add(a_id)
    out, ids = [], sorted(lists)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(lists[a] & lists[b])
            if shared >= 2 and 2 * shared / (len(lists[a]) + len(lists[b])) >= 0.354:
                similarity = 2 * shared / (len(lists[a]) + len(lists[b]))
                out.append((a, b, shared, len(lists[a]), len(lists[b]), similarity, "duplicate" if similarity >= 0.708 else "first_degree"))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_relatives_equal_all_pairs(spark, data_dir, folder):
    tables = tables_in(data_dir, folder)
    want = all_pairs(read(spark, tables, "genotype_calls", "a_id", "sample_id", "type"), read(spark, tables, "participants", "eid", "withdrawn"))
    assert_same_rows(jobs.related_people(spark, tables).collect(), want)


@pytest.mark.parametrize("portion", [1000, 3])
def test_made_up_relatives_equal_all_pairs(spark, portion):
    """Families who share most, half or few of their variants, and one variant that many carry."""
    rng = random.Random(portion)
    calls, participants = [], [(i, i % 17 == 0) for i in range(300)]
    for i in range(300):
        own = {f"v{i // 3}-{k}" for k in range(12) if rng.random() < (0.9, 0.6, 0.4)[i % 3]} | {f"w{rng.randrange(60)}" for _ in range(rng.randrange(6))}
        calls += [(v, str(i), rng.choice(["het", "hom", None])) for v in own | ({"common"} if i % 2 else set())] * rng.choice([1, 1, 2])
    got = relatedness.related_people(spark.createDataFrame(calls + [(None, "1", "het")], "a_id string, sample_id string, type string"),
                                     spark.createDataFrame(participants, "eid bigint, withdrawn boolean"), max_frequency=0.04, portion=portion)
    want = all_pairs(calls, participants, 0.04)
    assert len(want) > 50
    assert_same_rows(got.collect(), want)


def test_strangers_with_one_common_variant_are_not_compared(spark):
    """Made-up people on a grid carry the variants of their row, column and diagonal; the last one is a copy of the first."""
    places = [(i % 50, i // 50) for i in range(2500)] + [(0, 0)]
    rows = [(i, v, 50) for i, (x, y) in enumerate(places) for v in (x, 100 + y, 200 + (x + y) % 50)]
    got = relatedness.possible_relatives(spark.createDataFrame(rows, "eid bigint, variant bigint, carriers bigint")).collect()
    assert [tuple(r) for r in got] == [(0, 2500)]


# -- ancestry --------------------------------------------------------------------------

def dense(calls, participants, min_maf=0.001):
    people = [str(eid) for eid, withdrawn in participants if not withdrawn]
    row, columns = {p: i for i, p in enumerate(people)}, []
    for a_id, carriers in sorted(genotypes(calls, set(people)).items()):
        g = np.zeros(len(people))
        for sample, n in carriers.items():
            g[row[sample]] = n
        f = g.mean() / 2
        if "_" in a_id and a_id.split("_")[0] in {str(i) for i in range(1, 23)} and min_maf <= f <= 1 - min_maf:
            columns.append((g - 2 * f) / math.sqrt(2 * f * (1 - f)))
    return np.array(columns).reshape(-1, len(people)).T, people


def check_axes(got, z, people):
    rows = {str(r.eid): r for r in got}
    assert len(got) == len(people) and set(rows) == set(people)
    values = np.sort(np.linalg.eigvalsh(z.T @ z if z.shape[1] < z.shape[0] else z @ z.T))[::-1]
    n = min(10, int((values > 1e-8 * max(values.max(initial=0), 1e-300)).sum()))
    assert all(r[f"PC{k + 1}"] is None for r in got for k in range(n, 10))
    axes = np.array([[rows[p][f"PC{k + 1}"] for k in range(n)] for p in people]).reshape(len(people), n)
    assert np.abs(axes.T @ axes - np.eye(n)).max(initial=0) < 1e-6
    explained = ((z.T @ axes) ** 2).sum(axis=0)
    assert (explained >= 0.95 * values[:n]).all() and (np.diff(explained) <= 1e-6 * explained[:-1]).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_axes_explain_what_dense_ones_do(spark, data_dir, folder):
    tables = tables_in(data_dir, folder)
    z, people = dense(read(spark, tables, "genotype_calls", "a_id", "sample_id", "type"), read(spark, tables, "participants", "eid", "withdrawn"))
    check_axes(jobs.ancestry_components(spark, tables).collect(), z, people)


@pytest.mark.parametrize("variants", [0, 4, 60])
def test_few_variants_leave_surplus_axes_empty(spark, variants):
    rng = random.Random(variants)
    calls = [(f"{1 + v % 22}_{v}_A_C", str(i), rng.choice(["het", "hom"])) for v in range(variants) for i in range(80) if rng.random() < 0.3 + 0.4 * ((i + v) % 3 == 0)]
    calls += [("X_1_A_C", "3", "het"), ("9", "3", "het"), (None, "3", "het")]
    participants = [(i, i == 5) for i in range(90)]
    got = ancestry.ancestry_components(spark.createDataFrame(calls, "a_id string, sample_id string, type string"),
                                       spark.createDataFrame(participants, "eid bigint, withdrawn boolean"))
    check_axes(got.collect(), *dense(calls, participants))


# -- adjusted scan -----------------------------------------------------------------------

def numpy_scan(calls, missing, people):
    """People as ``{id: (is case, is male, year)}``; score tests with the full genotype vector of every variant."""
    ids = sorted(people)
    y, male, year = (np.array([people[i][k] for i in ids], float) for k in range(3))
    x = np.column_stack([np.ones(len(ids)), male, year - year.mean()])
    effects = np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ effects))
        effects = effects + np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p), rcond=1e-12)[0]
    w, failed, out = p * (1 - p), defaultdict(set), []
    for a_id, sample in missing:
        failed[a_id].add(sample)
    for a_id, carriers in genotypes(calls, people).items():
        g = np.array([carriers.get(i, 0) for i in ids], float)
        gone = np.array([i in failed[a_id] and i not in carriers for i in ids])
        if not (g[y == 1].any() and g[y == 0].any()):
            continue
        m = g[~gone].mean()
        g[gone] = m
        root = np.sqrt(w)
        residual = g - x @ np.linalg.lstsq(x * root[:, None], g * root, rcond=1e-12)[0]
        u, v = ((y - p) * g).sum(), (w * residual ** 2).sum()
        tested = 0.001 <= m / 2 <= 0.999 and v > 1e-9 * (w * g * g).sum()
        out.append((a_id, int((~gone & (y == 1)).sum()), int((~gone & (y == 0)).sum()), *((u / v, v ** -0.5, -math.log10(math.erfc(abs(u) / math.sqrt(2 * v)))) if tested else (None,) * 3)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_scan_equals_numpy(spark, data_dir, folder):
    tables = tables_in(data_dir, folder)
    lists = defaultdict(set)
    for cohort, sample in read(spark, tables, "cohort_members", "cohort", "sample_id"):
        if cohort in ("ever_smokers", "never_smokers") and sample is not None and sample.strip():
            lists[sample.strip()].add(cohort)
    people = {str(eid): (lists[str(eid)] == {"ever_smokers"}, sex == "Male", born) for eid, withdrawn, sex, born in
              read(spark, tables, "participants", "eid", "withdrawn", "sex", "birth_year")
              if not withdrawn and sex in ("Male", "Female") and born is not None and len(lists.get(str(eid), ())) == 1}
    want = numpy_scan(read(spark, tables, "genotype_calls", "a_id", "sample_id", "type"), read(spark, tables, "missing_calls", "a_id", "sample_id"), people)
    assert len(want) > 50
    assert_same_rows(jobs.covariate_adjusted_scan(spark, tables).collect(), want)


def scan_of(spark, people, calls, missing=()):
    members = measure(spark.createDataFrame([(i, bool(c), not c, bool(m), b) for i, (c, m, b) in people.items()],
                                            "sample_id string, in_case boolean, in_control boolean, is_male boolean, birth_year int"))
    return covariates.adjusted_scan(spark.createDataFrame(calls, "a_id string, sample_id string, type string"),
                                    spark.createDataFrame(list(missing), "a_id string, sample_id string"), members).collect()


def test_shifted_years_and_constant_covariates_change_nothing(spark):
    rng = random.Random(2)
    calls = [("1_5_A_C", str(i), "het") for i in range(0, 200, 3)] + [("1_9_A_C", str(i), "hom") for i in range(0, 200, 2)]
    missing = [("1_5_A_C", "1"), ("1_5_A_C", "1"), ("1_5_A_C", "3"), (None, "4")]
    people = {str(i): (rng.random() < 0.4 + 0.002 * (i % 50), i % 2, 1940 + i % 50) for i in range(200)}
    got = scan_of(spark, people, calls, missing)
    assert_same_rows(got, numpy_scan(calls, missing, people))
    assert [r.Beta for r in got if r.Variant == "1_9_A_C"] == [None]  # carried by all women and no man: sex explains it
    assert_same_rows(scan_of(spark, {i: (c, m, b + 900) for i, (c, m, b) in people.items()}, calls, missing), got)
    same = {i: (c, 1, 1950) for i, (c, _, _) in people.items()}
    assert_same_rows(scan_of(spark, same, calls, missing), numpy_scan(calls, missing, same))


def test_separated_cohorts_give_no_statistics(spark):
    people = {str(i): (i < 20, i % 2, 1940 + i) for i in range(40)}
    row, = scan_of(spark, people, [("v", str(i), "het") for i in range(10, 30)])
    assert (row.Ncases, row.Ncontrols, row.Beta, row.SE, row.log10p) == (20, 20, None, None, None)
