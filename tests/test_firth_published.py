"""The published bias-reduced variant against a NumPy evaluation of its definition.

The NumPy side takes the penalty's second derivatives by central finite
differences of its gradient, so the closed forms used in Spark are checked
independently.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortscan.operators.association import fit_effects

SCHEMA = "Variant string, FreqCases double, Ncases bigint, FreqControls double, Ncontrols bigint"


def _penalty_gradient(a, b, f):
    w = [(1 - f) ** 2, 2 * f * (1 - f), f ** 2]
    g = np.arange(4.0)
    p = 1 / (1 + np.exp(-(a + b * g)))
    v, u = p * (1 - p), p * (1 - p) * (1 - 2 * p)
    pw = [np.ones(4), g, g ** 2, g ** 3]
    e = [w[c] * np.sum(pw[c] * v) for c in range(3)]
    da = [w[c] * np.sum(pw[c] * u) for c in range(3)]
    db = [w[c] * np.sum(pw[c + 1] * u) for c in range(3)]
    det = e[0] * e[2] - e[1] ** 2
    ka = (da[0] * e[2] + da[2] * e[0] - 2 * da[1] * e[1]) / (2 * det)
    kb = (db[0] * e[2] + db[2] * e[0] - 2 * db[1] * e[1]) / (2 * det)
    return ka, kb


def _published_fit(c1, n1, c0, n0, steps=21, tol=1e-10):
    f1, f0 = c1 / (2 * n1), c0 / (2 * n0)
    N = n1 + n0
    pi = n1 / N
    f = pi * f1 + (1 - pi) * f0
    w = np.array([(1 - f) ** 2, 2 * f * (1 - f), f ** 2])
    a0 = math.log(n1 / n0)
    cap = math.log(2 + n0 / n1)
    a, b = a0, min((f1 - f) / (f * (1 - f)) * (N / (N - n1)), cap)
    se, restarts = None, 0
    for _ in range(steps):
        g = np.arange(3.0)
        p = 1 / (1 + np.exp(-(a + b * g)))
        e = [np.sum(w * p * (1 - p) * g ** c) for c in range(3)]
        m = [np.sum(w * p * g ** c) for c in range(2)]
        h = 1e-5
        ka, kb = _penalty_gradient(a, b, f)
        kaa = (_penalty_gradient(a + h, b, f)[0] - _penalty_gradient(a - h, b, f)[0]) / (2 * h)
        kab = (_penalty_gradient(a, b + h, f)[0] - _penalty_gradient(a, b - h, f)[0]) / (2 * h)
        kbb = (_penalty_gradient(a, b + h, f)[1] - _penalty_gradient(a, b - h, f)[1]) / (2 * h)
        det = (e[0] - kaa / N) * (e[2] - kbb / N) - (e[1] - kab / N) ** 2
        c_a, c_b = pi - m[0] + ka / N, 2 * pi * f1 - m[1] + kb / N
        na = a + ((e[2] - kaa / N) * c_a + (kab / N - e[1]) * c_b) / det
        nb = b + ((kab / N - e[1]) * c_a + (e[0] - kbb / N) * c_b) / det
        se = math.sqrt(e[0] / (N * (e[0] * e[2] - e[1] ** 2)))
        if not (math.isfinite(na) and math.isfinite(nb)):
            restarts += 1
            na, nb = a0 / (2 * restarts), cap / 2 ** restarts
        change = max(abs(na - a), abs(nb - b))
        a, b = na, nb
        if change <= tol:
            break
    return b, se


CASES = [(7, 166120, 7, 109421), (4, 166120, 1, 109421), (600, 1000, 500, 1000),
         (12, 200, 30, 5000), (3, 4, 1, 4), (5, 1000, 0, 1000), (200, 500, 400, 1000)]


@pytest.mark.parametrize("case", CASES)
def test_published_variant_matches_its_definition(spark, case):
    c1, n1, c0, n0 = case
    freqs = spark.createDataFrame([("v", c1 / (2 * n1), n1, c0 / (2 * n0), n0)], SCHEMA)
    got = fit_effects(freqs, firth=True, firth_form="published").first()
    beta, se = _published_fit(c1, n1, c0, n0)
    assert abs(got["Beta"] - beta) <= 1e-5 * max(1.0, abs(beta))
    assert abs(got["SE"] - se) <= 1e-6 * se
