"""Exact genotype tests and the variance test against full enumeration, NumPy and simulation."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from cohortscan.functions.chisq_mixture import log10_tail
from cohortscan.operators import rare_variants
from cohortscan.operators.counting import measure
from cohortscan.plans import population_jobs as jobs
from tests.helpers import assert_same_rows
from tests.test_population import genotypes, read, tables_in


# -- genotype proportions ------------------------------------------------------------------

def enumerated(n, het, hom):
    a = het + 2 * hom
    weight = {h: Fraction(2 ** h, math.factorial(h) * math.factorial((a - h) // 2) * math.factorial(n - (a + h) // 2)) for h in range(a % 2, min(a, 2 * n - a) + 1, 2)}
    tail = sum(w for w in weight.values() if w <= weight[het] * (1 + Fraction(1, 10 ** 6))) / sum(weight.values())
    return math.log10(tail.denominator) - math.log10(tail.numerator)


@pytest.mark.parametrize("n", [1, 2, 3, 10, 25, 200])
def test_proportions_equal_full_enumeration(n):
    step = max(1, n // 12)
    for het in range(0, n + 1, step):
        for hom in range(0, n - het + 1, step):
            assert rare_variants.hardy_weinberg_log10p(n, het, hom) == pytest.approx(enumerated(n, het, hom), rel=1e-9, abs=1e-12)


def test_known_proportions():
    assert rare_variants.hardy_weinberg_log10p(100, 30, 10) == pytest.approx(1.230193, abs=1e-6)
    assert rare_variants.hardy_weinberg_log10p(50_000, 1, 0) == 0
    assert rare_variants.hardy_weinberg_log10p(100_000, 0, 50_000) == pytest.approx(323.3062153)


def smokers(spark, tables):
    """``{id: is case}`` of consenting people on one list only."""
    lists = defaultdict(set)
    for cohort, sample in read(spark, tables, "cohort_members", "cohort", "sample_id"):
        if cohort in ("ever_smokers", "never_smokers") and sample is not None:
            lists[sample.strip()].add(cohort)
    return {str(eid): lists[str(eid)] == {"ever_smokers"} for eid, withdrawn in read(spark, tables, "participants", "eid", "withdrawn")
            if not withdrawn and len(lists.get(str(eid), ())) == 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_proportions_equal_enumeration(spark, data_dir, folder):
    tables = tables_in(data_dir, folder)
    controls = {i for i, is_case in smokers(spark, tables).items() if not is_case}
    failed = defaultdict(set)
    for a_id, sample in read(spark, tables, "missing_calls", "a_id", "sample_id"):
        failed[a_id].add(sample)
    want = []
    for a_id, carriers in genotypes(read(spark, tables, "genotype_calls", "a_id", "sample_id", "type"), controls).items():
        if "_" in a_id and a_id.split("_")[0] in {str(i) for i in range(1, 23)}:
            n = len(controls) - len((failed[a_id] & controls) - set(carriers))
            hom = sum(v == 2 for v in carriers.values())
            want.append((a_id, n, len(carriers) - hom, hom, min(323.3062153, enumerated(n, len(carriers) - hom, hom)) if n < 500 or len(carriers) < 40 else None))
    got = jobs.exact_hardy_weinberg(spark, tables).collect()
    checked = {w[0] for w in want if w[4] is not None}
    assert len(checked) > 0.8 * len(want) == 0.8 * len(got)
    assert_same_rows([r for r in got if r.a_id in checked], [w for w in want if w[0] in checked])


# -- windows ---------------------------------------------------------------------------------

@pytest.mark.parametrize("q", [1e-3, 0.5, 3.0, 40.0, 1300.0])
def test_tails_with_a_closed_form(q):
    assert log10_tail(np.array([2.0]), 2 * q) == pytest.approx(-math.log10(math.erfc(math.sqrt(q / 2))), rel=1e-9)
    pairs = (1.0, 0.5, 0.1)
    exact = sum(math.exp(-q / 2 / a) * math.prod(a / (a - b) for b in pairs if b != a) for a in pairs)
    assert log10_tail(np.repeat(pairs, 2), q) == pytest.approx(-math.log10(exact), rel=1e-9)
    assert log10_tail(np.full(2, 7.0), 7 * 3000.0) == pytest.approx(1500 / math.log(10), rel=1e-9)


def test_tails_agree_with_simulation():
    rng = np.random.default_rng(3)
    weights = rng.gamma(0.3, size=25)
    drawn = rng.chisquare(1, (400_000, 25)) @ weights
    for share in (0.9, 0.5, 0.05, 0.002):
        q = np.quantile(drawn, 1 - share)
        assert log10_tail(weights, q) == pytest.approx(-math.log10(share), abs=3 / math.sqrt(400_000 * share))
    assert log10_tail(weights, 0.0) == 0 and log10_tail(np.zeros(3), 1.0) == math.inf


def dense_windows(calls, people, max_frequency=0.001):
    ids = sorted(people)
    n, y, windows = len(ids), np.array([people[i] for i in ids], float), defaultdict(list)
    for a_id, carriers in genotypes(calls, people).items():
        parts = a_id.split("_")
        if len(parts) == 4 and parts[0] in {*map(str, range(1, 23)), "X", "Y", "MT"} and parts[1].isdigit() and sum(carriers.values()) / (2 * n) < max_frequency:
            windows[parts[0], int(parts[1]) // 100_000 * 100_000].append([carriers.get(i, 0) for i in ids])
    out = []
    for (chromosome, start), rows in windows.items():
        g = np.array(rows, float).T
        w = 25 * (1 - g.mean(axis=0) / 2) ** 24
        q = ((w * ((y - y.mean()) @ g)) ** 2).sum()
        c = (g - g.mean(axis=0)) * w
        log10p = min(323.3062153, log10_tail(np.linalg.eigvalsh(y.mean() * (1 - y.mean()) * c.T @ c), q)) if 0 < y.mean() < 1 else None
        out.append((chromosome, start, g.shape[1], q, log10p))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_windows_equal_dense_ones(spark, data_dir, folder):
    tables = tables_in(data_dir, folder)
    want = dense_windows(read(spark, tables, "genotype_calls", "a_id", "sample_id", "type"), smokers(spark, tables))
    assert len(want) > 5
    assert_same_rows(jobs.rare_variant_variance_test(spark, tables).collect(), want, rel=1e-5)


def test_shared_carriers_swapped_and_empty_cohorts(spark):
    rng = np.random.default_rng(6)
    calls = [(f"1_{5 + k % 3 * 60_000}_A_{'C' * (k + 1)}", str(i), "hom" if i % 5 == 0 else "het") for k in range(12) for i in rng.choice(40, 8)]

    def run(cases):
        people = {str(i): bool(cases(i)) for i in range(6000)}
        members = measure(spark.createDataFrame([(i, c, not c) for i, c in people.items()], "sample_id string, in_case boolean, in_control boolean"))
        got = rare_variants.variance_test(spark.createDataFrame(calls, "a_id string, sample_id string, type string"), members, 0.01).collect()
        assert_same_rows(got, dense_windows(calls, people, 0.01), rel=1e-5)
        return got

    assert_same_rows(run(lambda i: i % 3 == 0), run(lambda i: i % 3 != 0))
    assert {r.log10p for r in run(lambda i: True)} == {None}
