"""The per-variant fit, its tests and their edge cases, against known values.

Known values: four published result rows (with the likelihood ratio whose
factor 2 covers only part of the statistic) and rows computed independently
below with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortscan.functions.chisq import MAX_LOG10P, chi2_log10_sf
from cohortscan.operators.association import associate, fit_effects, lrt_test, wald_test

SCHEMA = "Variant string, FreqCases double, Ncases bigint, FreqControls double, Ncontrols bigint"

# (case alleles, cases, control alleles, controls, Beta, SE, Wald, LRT standard, LRT legacy,
#  Firth Beta, Firth SE) for the standard Jeffreys penalty.
KNOWN = [
    (7, 166120, 7, 109421, -0.41751897, 0.53453045, 0.3617637, 0.3601151, 0.5010114, -0.41751544, 0.53453045),
    (4, 166120, 1, 109421, 0.96879528, 1.11803867, 0.4131779, 0.4620093, 0.7567811, 0.68111204, 1.03279905),
    (4, 166120, 3, 109421, -0.12982719, 0.76376764, 0.0629719, 0.0627424, 0.0841671, -0.16619282, 0.76190984),
    (2, 166120, 1, 109421, 0.27564106, 1.22474812, 0.0851635, 0.0864662, 0.1207301, 0.09332021, 1.19257252),
    (600, 1000, 500, 1000, 0.25210547, 0.07138121, 3.3843522, 3.4072303, 4.9129160, 0.25166469, 0.07137916),
    (1400, 1000, 1500, 1000, -0.25210547, 0.07138121, 3.3843522, 3.4072303, 4.9129160, -0.25166469, 0.07137916),
    (200, 500, 400, 1000, 0.0, 0.09682458, 0.0, 0.0, 0.0, 0.00093344, 0.09679947),
    (12, 200, 30, 5000, 2.34773179, 0.34987950, 10.7111458, 7.5203347, 7.9061833, 2.36918940, 0.34818828),
    (120000, 166120, 50000, 109421, 0.65953576, 0.00642045, 323.3062153, 323.3062153, 323.3062153, 0.65952621, 0.00642043),
    (3, 4, 1, 4, 1.55869128, 1.43693534, 0.5558929, 0.6384352, 0.9309183, 1.05698118, 1.29555810),
]


def _frame(spark, rows):
    return spark.createDataFrame(
        [(f"v{i}", a / (2 * n1), n1, b / (2 * n0), n0) for i, (a, n1, b, n0, *_) in enumerate(rows)], SCHEMA)


def _by_variant(df):
    return {r["Variant"]: r for r in df.collect()}


def _near(a, b, rel=1e-6, abs_tol=1e-7):
    return abs(a - b) <= max(rel * abs(b), abs_tol)


def test_known_estimates_and_tests(spark):
    freqs = _frame(spark, KNOWN)
    wald = _by_variant(associate(freqs, min_maf=0.0))
    lrt = _by_variant(associate(freqs, min_maf=0.0, test="lrt"))
    legacy = _by_variant(associate(freqs, min_maf=0.0, test="lrt", lrt_form="legacy"))
    firth = _by_variant(associate(freqs, min_maf=0.0, firth=True))
    for i, row in enumerate(KNOWN):
        v = f"v{i}"
        beta, se, p_wald, p_lrt, p_legacy, f_beta, f_se = row[4:]
        assert _near(wald[v]["Beta"], beta), (v, wald[v])
        assert _near(wald[v]["SE"], se), (v, wald[v])
        assert _near(wald[v]["log10p"], p_wald), (v, wald[v])
        assert _near(lrt[v]["log10p"], p_lrt), (v, lrt[v])
        assert _near(legacy[v]["log10p"], p_legacy), (v, legacy[v])
        assert _near(firth[v]["Beta"], f_beta), (v, firth[v])
        assert _near(firth[v]["SE"], f_se), (v, firth[v])


def test_published_rows_use_the_legacy_likelihood_ratio(spark):
    # Frequencies exactly as published with the four example results.
    published = [
        ("10_100042614_C_G", 2.1069106669877197E-5, 166120, 3.1986547372076655E-5, 109421, -0.41751897, 0.53453046, 0.5010114),
        ("10_100054427_C_T", 1.2039489525644112E-5, 166120, 4.5695067674395226E-6, 109421, 0.9687953, 1.1180387, 0.7567811),
        ("10_100063711_G_A", 1.2039489525644112E-5, 166120, 1.3708520302318569E-5, 109421, -0.1298272, 0.76376766, 0.08416714),
        ("10_100075854_A_C", 6.019744762822056E-6, 166120, 4.5695067674395226E-6, 109421, 0.27564105, 1.2247481, 0.12073011),
    ]
    freqs = spark.createDataFrame([r[:5] for r in published], SCHEMA)
    got = _by_variant(associate(freqs, min_maf=0.0, test="lrt", lrt_form="legacy"))
    for variant, *_, beta, se, log10p in published:
        r = got[variant]
        assert _near(r["Beta"], beta, 1e-6) and _near(r["SE"], se, 1e-6)
        assert _near(r["log10p"], log10p, 1e-6)


def test_separated_row_has_no_ordinary_estimate_but_a_firth_one(spark):
    freqs = spark.createDataFrame([("sep", 5 / 2000, 1000, 0.0, 1000)], SCHEMA)
    ordinary = associate(freqs, min_maf=0.0, keep_status=True).first()
    assert ordinary["Beta"] is None and ordinary["log10p"] is None and ordinary["status"] == "separated"
    firth = associate(freqs, min_maf=0.0, firth=True).first()
    assert _near(firth["Beta"], 2.40154796) and _near(firth["SE"], 1.61858342)


def test_odd_rows_never_fail_and_get_statuses(spark):
    nan = float("nan")
    rows = [("null_f", None, 10, 0.1, 10), ("nan_f", nan, 10, 0.1, 10), ("big_f", 1.5, 10, 0.1, 10),
            ("neg_f", -0.1, 10, 0.1, 10), ("zero_n", 0.1, 0, 0.1, 10), ("null_n", 0.1, None, 0.1, 10),
            ("both_one", 1.0, 10, 1.0, 10), ("both_zero", 0.0, 10, 0.0, 10),
            ("on_gate", 0.001, 500, 0.001, 500), ("below", 0.0009, 500, 0.0009, 500),
            (None, 0.2, 100, 0.1, 100)]
    out = _by_variant(associate(spark.createDataFrame(rows, SCHEMA), keep_status=True))
    assert {k: out[k]["status"] for k in ("null_f", "nan_f", "big_f", "neg_f", "zero_n", "null_n")} == \
        dict.fromkeys(("null_f", "nan_f", "big_f", "neg_f", "zero_n", "null_n"), "invalid")
    assert out["both_one"]["status"] == "below_maf" and out["both_zero"]["status"] == "below_maf"
    assert out["on_gate"]["status"] == "ok" and out["on_gate"]["log10p"] is not None
    assert out["below"]["status"] == "below_maf" and out["below"]["Beta"] is None
    assert out[None]["status"] == "ok"


@pytest.mark.parametrize("stat", [0.0, 1e-8, 1e-3, 0.5, 3.84, 7.99, 8.0, 8.01, 30.0, 100.0, 500.0, 1400.0])
def test_chi_square_tail_matches_erfc(spark, stat):
    got = spark.createDataFrame([(stat,)], "s double").select(chi2_log10_sf("s").alias("p")).first()["p"]
    want = -math.log10(max(math.erfc(math.sqrt(stat / 2.0)), 5e-324))
    assert abs(got - min(want, MAX_LOG10P)) <= 1e-9 * max(1.0, want)


def test_chi_square_tail_nulls_and_cap(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1e6,)], "s double")
    got = [r["p"] for r in df.select(chi2_log10_sf("s").alias("p")).collect()]
    assert got[0] is None and got[1] is None and got[2] == MAX_LOG10P


def _numpy_fit(c1, n1, c0, n0):
    """Independent Newton fit in matrix form over the three genotype groups."""
    f1, f0 = c1 / (2 * n1), c0 / (2 * n0)
    N = n1 + n0
    f = n1 / N * f1 + (1 - n1 / N) * f0
    w = np.array([(1 - f) ** 2, 2 * f * (1 - f), f ** 2]) * N
    X = np.array([[1.0, 0.0], [1.0, 1.0], [1.0, 2.0]])
    y = np.array([n1, 2 * n1 * f1])
    theta = np.array([math.log(n1 / n0), 0.0])
    for _ in range(200):
        p = 1 / (1 + np.exp(-X @ theta))
        score = y - X.T @ (w * p)
        info = X.T @ (X * (w * p * (1 - p))[:, None])
        step = np.linalg.solve(info, score)
        size = max(abs(step))
        if size < 1e-12:
            theta = theta + step
            break
        theta = theta + step * min(1.0, 2.0 / size)
    p = 1 / (1 + np.exp(-X @ theta))
    info = X.T @ (X * (w * p * (1 - p))[:, None])
    return theta[1], math.sqrt(np.linalg.inv(info)[1, 1])


@settings(max_examples=8, deadline=None)
@given(st.integers(1, 400), st.integers(1, 400), st.integers(250, 3000), st.integers(250, 3000))
def test_fit_matches_independent_matrix_fit(spark, c1, c0, n1, n0):
    freqs = spark.createDataFrame([("v", c1 / (2 * n1), n1, c0 / (2 * n0), n0)], SCHEMA)
    got = fit_effects(freqs, keep_status=True).first()
    # The estimate exists only when the case allele count lies strictly inside
    # the range the genotype groups allow.
    N = n1 + n0
    f = (c1 + c0) / (2 * N)
    w0, w1, w2 = N * (1 - f) ** 2, N * 2 * f * (1 - f), N * f * f
    low = max(0, n1 - w0) + max(0, n1 - w0 - w1)
    high = min(n1, w2) + min(n1, w1 + w2)
    if not (low + 1e-6 < c1 < high - 1e-6):
        assert got["status"] == "separated" and got["Beta"] is None
        return
    beta, se = _numpy_fit(c1, n1, c0, n0)
    assert got["status"] == "ok"
    assert _near(got["Beta"], beta, 1e-7, 1e-9) and _near(got["SE"], se, 1e-7)


@settings(max_examples=6, deadline=None)
@given(st.integers(1, 300), st.integers(1, 300), st.integers(300, 3000), st.integers(300, 3000))
def test_symmetries(spark, c1, c0, n1, n0):
    rows = [("base", c1 / (2 * n1), n1, c0 / (2 * n0), n0),
            ("swapped_alleles", 1 - c1 / (2 * n1), n1, 1 - c0 / (2 * n0), n0),
            ("doubled", c1 / (2 * n1), 2 * n1, c0 / (2 * n0), 2 * n0)]
    got = _by_variant(fit_effects(spark.createDataFrame(rows, SCHEMA)))
    base = got["base"]
    if base["Beta"] is None:  # no finite estimate: the mirrored rows have none either
        assert got["swapped_alleles"]["Beta"] is None and got["doubled"]["Beta"] is None
        return
    assert _near(got["swapped_alleles"]["Beta"], -base["Beta"], 1e-7, 1e-9)
    assert _near(got["doubled"]["Beta"], base["Beta"], 1e-7, 1e-9)
    assert _near(got["doubled"]["SE"], base["SE"] / math.sqrt(2), 1e-7)


def test_equal_frequencies_give_zero_effect_and_lrt(spark):
    freqs = spark.createDataFrame([("v", 0.1, 700, 0.1, 900)], SCHEMA)
    row = lrt_test(fit_effects(freqs)).first()
    assert abs(row["Beta"]) < 1e-12 and abs(row["lrt"]) < 1e-8


def test_wald_log10p_rises_with_z(spark):
    rows = [(f"v{k}", (100 + k) / 2000, 1000, 100 / 2000, 1000) for k in range(0, 60, 6)]
    out = wald_test(fit_effects(spark.createDataFrame(rows, SCHEMA))).orderBy(
        F.abs(F.col("Beta") / F.col("SE"))).collect()
    values = [r["log10p"] for r in out]
    assert values == sorted(values)


def test_unknown_test_name_is_rejected(spark):
    with pytest.raises(ValueError):
        associate(_frame(spark, KNOWN[:1]), test="score")


def test_repartitioning_changes_nothing(spark, small_tables):
    from cohortscan.plans.summary_jobs import summary_scan
    base = summary_scan(spark, small_tables)
    again = spark.createDataFrame(base.collect(), base.schema).repartition(7)
    from cohortscan.operators.association import associate as run
    redone = run(again.select("Variant", "FreqCases", "Ncases", "FreqControls", "Ncontrols"))
    from tests.helpers import assert_same_rows
    assert_same_rows(redone.collect(), base.collect(), rel=0.0)


@pytest.mark.parametrize("case_alleles, control_alleles", [(1, 0), (0, 1)])
def test_one_allele_in_one_cohort_has_a_penalised_maximum(spark, case_alleles, control_alleles):
    n = 100
    row = _frame(spark, [(case_alleles, n, control_alleles, n)])
    got = fit_effects(row, firth=True).first()
    f = 1 / (4 * n)
    weights, dosage = np.array([(1 - f) ** 2, 2 * f * (1 - f), f * f]), np.arange(3)

    def penalised(a, b):
        eta = a + b * dosage
        p = 1 / (1 + np.exp(-eta))
        v = weights * p * (1 - p)
        information = v.sum() * (v * dosage ** 2).sum() - (v * dosage).sum() ** 2
        fit = a / 2 + b * case_alleles / (2 * n) - (weights * np.log1p(np.exp(eta))).sum()
        return 2 * n * fit + 0.5 * math.log(information)

    best = penalised(got["Alpha"], got["Beta"])
    for da, db in [(1e-3, 0), (-1e-3, 0), (0, 1e-2), (0, -1e-2), (0.5, 0), (0, 1), (0, -1), (0, 4), (0, -4)]:
        assert penalised(got["Alpha"] + da, got["Beta"] + db) < best
