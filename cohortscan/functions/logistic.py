"""The additive logistic model fitted from allele frequencies and sizes alone.

For a variant with ``n1`` cases at ALT frequency ``f1`` and ``n0`` controls at
``f0`` (``N = n1 + n0``, ``pi = n1/N``, pooled ``f = pi*f1 + (1-pi)*f0``),
genotypes ``g = 0, 1, 2`` carry Hardy-Weinberg weights
``w = ((1-f)^2, 2f(1-f), f^2)`` and the case probability is
``p_g = logistic(alpha + beta*g)``.  The log-likelihood of the cohort is

    l(alpha, beta) = n1*alpha + 2*n1*f1*beta - N * sum_g w_g * ln(1 + exp(alpha + beta*g))

so the estimate depends on the data only through ``(f1, n1, f0, n0)``: the fit
cost does not grow with cohort size.  With ``e_c = sum_g w_g p_g (1-p_g) g^c``
and ``m_c = sum_g w_g p_g g^c``, the score per person is
``(pi - m0, 2*pi*f1 - m1)`` and the information per person is
``[[e0, e1], [e1, e2]]``.  The standard error of ``beta`` is
``sqrt(e0 / (N * (e0*e2 - e1^2)))``.

The solver is Newton's method (for this canonical link it equals Fisher
scoring) started at ``(ln(n1/n0), 0)``, with each step scaled down to a largest
component of 2.  Every step is taken for a whole Arrow batch of variants at
once, and variants that have settled drop out of the batch.

With ``firth=True`` the score gains the gradient of the Jeffreys-prior penalty
``1/2 * ln(e0*e2 - e1^2)`` (Firth 1993): with ``t_c = sum_g w_g v_g (1-2p_g) g^c``,
``K_alpha = (t0 e2 + t2 e0 - 2 t1 e1) / (2D)`` and
``K_beta = (t1 e2 + t3 e0 - 2 t2 e1) / (2D)``, each divided by ``N``.  The
penalised estimate is finite even when the ordinary one does not exist.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TOLERANCE = 1e-10
DEFAULT_MAX_ITER = 100
MAX_STEP = 2.0
_DOSAGES = np.arange(3.0)[:, None]


def pooled_frequency(f1: Column, n1: Column, f0: Column, n0: Column) -> Column:
    """``pi*f1 + (1-pi)*f0`` with ``pi = n1/(n1+n0)``, in exactly that order.

    Variants sitting exactly on a frequency gate are decided by this value, so
    the order of operations is fixed.  Null when an input is null or NaN or the
    total size is not positive.
    """
    total = n1 + n0
    pi = F.try_divide(n1.cast("double"), total.cast("double"))
    ok = (f1.isNotNull() & ~F.isnan(f1) & f0.isNotNull() & ~F.isnan(f0)
          & n1.isNotNull() & n0.isNotNull() & (total > 0))
    return F.when(ok, pi * f1 + (F.lit(1.0) - pi) * f0)


def valid_inputs(f1: Column, n1: Column, f0: Column, n0: Column) -> Column:
    """Frequencies in [0, 1] (not null or NaN) and both sizes at least 1."""
    def freq_ok(f):
        return f.isNotNull() & ~F.isnan(f) & (f >= 0.0) & (f <= 1.0)
    return (freq_ok(f1) & freq_ok(f0) & n1.isNotNull() & n0.isNotNull()
            & (n1 >= 1) & (n0 >= 1))


def _case_probabilities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Case probability of each genotype (rows) and variant (columns)."""
    return 1 / (1 + np.exp(-(a + b * _DOSAGES)))


def _moments(weighted: np.ndarray, up_to: int) -> list[np.ndarray]:
    return [(weighted * _DOSAGES ** c).sum(axis=0) for c in range(up_to + 1)]


def solve(f1: np.ndarray, n1: np.ndarray, f0: np.ndarray, n0: np.ndarray, firth: bool = False,
          tol: float = DEFAULT_TOLERANCE, max_iter: int = DEFAULT_MAX_ITER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``alpha, beta, se`` of each variant; NaN in all three where the solver does not settle."""
    with np.errstate(all="ignore"):
        n = n1 + n0
        pi = n1 / n
        f = pi * f1 + (1 - pi) * f0
        w = np.stack([(1 - f) ** 2, 2 * f * (1 - f), f ** 2])
        a, b, settled = np.log(n1 / n0), np.zeros(len(n)), np.zeros(len(n), bool)
        rows = np.arange(len(n))
        for _ in range(max_iter):
            if not len(rows):
                break
            wr, p = w[:, rows], _case_probabilities(a[rows], b[rows])
            e0, e1, e2 = _moments(wr * p * (1 - p), 2)
            m0, m1 = _moments(wr * p, 1)
            det = e0 * e2 - e1 * e1
            ua, ub = pi[rows] - m0, 2 * pi[rows] * f1[rows] - m1
            if firth:
                t0, t1, t2, t3 = _moments(wr * p * (1 - p) * (1 - 2 * p), 3)
                ua += (t0 * e2 + t2 * e0 - 2 * t1 * e1) / (2 * det * n[rows])
                ub += (t1 * e2 + t3 * e0 - 2 * t2 * e1) / (2 * det * n[rows])
            da, db = (e2 * ua - e1 * ub) / det, (e0 * ub - e1 * ua) / det
            size = np.maximum(np.abs(da), np.abs(db))
            able = np.isfinite(size) & (det > 0)
            # The penalty's own slope is left out of the step, so full steps can swing
            # between two points when one cohort carries a single allele; halves settle.
            scale = np.minimum(1, MAX_STEP / np.maximum(size, tol)) * (0.5 if firth else 1)
            a[rows[able]] += (scale * da)[able]
            b[rows[able]] += (scale * db)[able]
            settled[rows[able & (size <= tol)]] = True
            rows = rows[able & (size > tol)]
        p = _case_probabilities(a, b)
        e0, e1, e2 = _moments(w * p * (1 - p), 2)
        se = np.sqrt(e0 / (n * (e0 * e2 - e1 * e1)))
        settled &= np.isfinite(a + b + se)
        return tuple(np.where(settled, x, np.nan) for x in (a, b, se))


def fit_additive_logistic(f1: Column, n1: Column, f0: Column, n0: Column, *, firth: bool = False,
                          tol: float = DEFAULT_TOLERANCE, max_iter: int = DEFAULT_MAX_ITER) -> Column:
    """Struct ``(alpha, beta, se, converged)`` of the per-variant fit.

    Rows with a null input are skipped and get null fields; callers null the
    inputs of rows that cannot or need not be fitted.  ``alpha``, ``beta`` and
    ``se`` are null when the solver does not settle within ``max_iter`` steps.
    """
    @F.arrow_udf("alpha double, beta double, se double, converged boolean")
    def fit(f1: pa.Array, n1: pa.Array, f0: pa.Array, n0: pa.Array) -> pa.Array:
        inputs = np.stack([x.to_numpy(zero_copy_only=False).astype(float) for x in (f1, n1, f0, n0)])
        wanted = ~np.isnan(inputs).any(axis=0)
        out = np.full((3, len(wanted)), np.nan)
        out[:, wanted] = solve(*inputs[:, wanted], firth=firth, tol=tol, max_iter=max_iter)
        missing = np.isnan(out[0])
        return pa.StructArray.from_arrays([*(pa.array(x, mask=missing) for x in out), pa.array(~missing, mask=~wanted)],
                                          names=["alpha", "beta", "se", "converged"])

    return fit(f1, n1.cast("double"), f0, n0.cast("double"))
