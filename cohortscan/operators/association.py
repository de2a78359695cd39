"""Association statistics over a frequency table, one narrow map per row.

Every operator takes and returns a per-variant table with the columns
``Variant, FreqCases, Ncases, FreqControls, Ncontrols`` (``f1, n1, f0, n0``),
so it serves genotype-derived frequencies and outside studies' summary
frequencies alike.  Nothing here shuffles: rows are fitted in Arrow batches
where they lie, and options are resolved while the plan is built.

Each row gets one status, first match wins:

* ``invalid``       – a frequency null, NaN or outside [0, 1], or a size null or below 1;
* ``below_maf``     – pooled ``f < min_maf`` or ``1 - f < min_maf`` (equality passes);
* ``separated``     – the ordinary estimate does not exist (bias-reduced fits:
                      the pooled frequency is 0 or 1, where no fit exists);
* ``not_converged`` – the solver did not settle within its step budget;
* ``ok``            – statistics reported.

Statistics are null unless the status is ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.chisq import chi2_log10_sf, chi2_log10_sf_sql
from cohortscan.functions.firth_published import published_firth_sql
from cohortscan.functions.logistic import (
    DEFAULT_MAX_ITER, DEFAULT_TOLERANCE, fit_additive_logistic, pooled_frequency,
)

FREQUENCY_COLUMNS = ["Variant", "FreqCases", "Ncases", "FreqControls", "Ncontrols"]
RESULT_COLUMNS = FREQUENCY_COLUMNS + ["Beta", "SE", "log10p"]
TESTS = ("wald", "lrt")
FIRTH_FORMS = ("standard", "published")
LRT_FORMS = ("standard", "legacy")


def _inputs(df: DataFrame) -> tuple[Column, Column, Column, Column]:
    return F.col("FreqCases"), F.col("Ncases"), F.col("FreqControls"), F.col("Ncontrols")


def pool_frequencies(freqs: DataFrame) -> DataFrame:
    """Add ``FreqPooled = pi*f1 + (1-pi)*f0``, ``pi = n1/(n1+n0)``; null on bad inputs."""
    return freqs.withColumn("FreqPooled", pooled_frequency(*_inputs(freqs)))


def recover_control_frequency(pooled: DataFrame) -> DataFrame:
    """Add ``FreqControls = (f - pi*f1)/(1-pi)`` from pooled and case frequencies.

    For summary data that hold pooled frequencies only.  Null when an input is
    null or NaN or the control size is not positive.
    """
    f1, n1, n0, f = F.col("FreqCases"), F.col("Ncases"), F.col("Ncontrols"), F.col("FreqPooled")
    total = n1 + n0
    pi = F.try_divide(n1.cast("double"), total.cast("double"))
    ok = (f1.isNotNull() & ~F.isnan(f1) & f.isNotNull() & ~F.isnan(f)
          & n1.isNotNull() & n0.isNotNull() & (n0 > 0) & (total > 0))
    return pooled.withColumn(
        "FreqControls", F.when(ok, F.try_divide(f - pi * f1, F.lit(1.0) - pi)))


def gate_passes(f: Column, min_maf: float) -> Column:
    return (f >= F.lit(min_maf)) & ((F.lit(1.0) - f) >= F.lit(min_maf))


def maf_gate(freqs: DataFrame, min_maf: float = 0.001) -> DataFrame:
    """Add ``tested``: pooled frequency and its complement both at least ``min_maf``.

    No row is removed; rows with null or NaN inputs or no people are not tested.
    """
    f = pooled_frequency(*_inputs(freqs))
    return freqs.withColumn("tested", F.coalesce(gate_passes(f, min_maf), F.lit(False)))


def _pooled_sql() -> str:
    pi = "(CAST(Ncases AS DOUBLE) / CAST(Ncases + Ncontrols AS DOUBLE))"
    return f"({pi} * FreqCases + (1D - {pi}) * FreqControls)"


def status_sql(min_maf: float = 0.001, firth: bool = False) -> str:
    """SQL text of the row status (first match wins), over the frequency columns.

    With ``W_g = N*w_g`` people expected at genotype ``g``, the ordinary estimate
    exists exactly when the case allele count ``2*n1*f1`` lies strictly between
    ``max(0, n1-W0) + max(0, n1-W0-W1)`` and ``min(n1, W2) + min(n1, W1+W2)``:
    outside that range cases and controls are separated by genotype.  A small
    relative tolerance absorbs rounding in the bounds.
    """
    f = _pooled_sql()
    valid = ("FreqCases IS NOT NULL AND NOT isnan(FreqCases) AND FreqCases >= 0D AND FreqCases <= 1D "
             "AND FreqControls IS NOT NULL AND NOT isnan(FreqControls) AND FreqControls >= 0D "
             "AND FreqControls <= 1D AND Ncases IS NOT NULL AND Ncontrols IS NOT NULL "
             "AND Ncases >= 1 AND Ncontrols >= 1")
    if firth:
        degenerate = f"({f} <= 0D OR {f} >= 1D)"
    else:
        N, m = "CAST(Ncases + Ncontrols AS DOUBLE)", "CAST(Ncases AS DOUBLE)"
        W0 = f"{N} * (1D - {f}) * (1D - {f})"
        W1 = f"{N} * 2D * {f} * (1D - {f})"
        W2 = f"{N} * {f} * {f}"
        low = f"(greatest(0D, {m} - {W0}) + greatest(0D, {m} - {W0} - {W1}))"
        high = f"(least({m}, {W2}) + least({m}, {W1} + {W2}))"
        count = f"(2D * {m} * FreqCases)"
        eps = f"(1e-9D * greatest(1D, {high}))"
        degenerate = f"NOT ({count} > {low} + {eps} AND {count} < {high} - {eps})"
    return (f"CASE WHEN NOT ({valid}) THEN 'invalid' "
            f"WHEN NOT ({f} >= {min_maf!r}D AND 1D - {f} >= {min_maf!r}D) THEN 'below_maf' "
            f"WHEN {degenerate} THEN 'separated' ELSE 'ok' END")


_EMPTY_FIT = ("named_struct('alpha', CAST(NULL AS DOUBLE), 'beta', CAST(NULL AS DOUBLE), "
              "'se', CAST(NULL AS DOUBLE), 'converged', CAST(NULL AS BOOLEAN), 'iterations', CAST(NULL AS INT))")
_STATUS_AFTER_FIT = "CASE WHEN status = 'ok' AND NOT converged THEN 'not_converged' ELSE status END"


def _fit(df: DataFrame, min_maf: float, firth: bool, tol: float, max_iter: int,
         firth_form: str = "standard") -> DataFrame:
    """Add ``status`` and the fit fields, expanded through a generator.

    The fit is wrapped in ``inline(array(...))`` so that later projections and
    filters on its fields cannot be rewritten into several copies of it.
    """
    staged = df.select("*", F.expr(status_sql(min_maf, firth)).alias("status"))
    if firth and firth_form == "published":
        fit = published_firth_sql("FreqCases", "Ncases", "FreqControls", "Ncontrols")
        fit = F.expr(f"CASE WHEN status = 'ok' THEN {fit} ELSE {_EMPTY_FIT} END")
    else:
        usable = [F.when(F.col("status") == "ok", c) for c in _inputs(df)]
        fit = fit_additive_logistic(*usable, firth=firth, tol=tol, max_iter=max_iter)
    return staged.select("*", F.inline(F.array(fit)))


def fit_effects(freqs: DataFrame, *, firth: bool = False, min_maf: float = 0.0,
                tol: float = DEFAULT_TOLERANCE, max_iter: int = DEFAULT_MAX_ITER,
                keep_status: bool = False, firth_form: str = "standard") -> DataFrame:
    """Add ``Alpha, Beta, SE`` of the per-variant additive logistic fit.

    ``min_maf=0`` (the default) applies no frequency gate.  Null estimates mark
    invalid rows, rows with no finite estimate (or, with ``firth=True``, a
    pooled frequency of 0 or 1) and fits that did not converge.  With
    ``firth_form='published'`` the bias reduction is the published variant of
    :mod:`cohortscan.functions.firth_published` (its own step budget).
    """
    if firth_form not in FIRTH_FORMS:
        raise ValueError(f"firth_form must be one of {FIRTH_FORMS}")
    out = _fit(freqs, min_maf, firth, tol, max_iter, firth_form)
    cols = list(freqs.columns) + [F.col("alpha").alias("Alpha"), F.col("beta").alias("Beta"),
                                  F.col("se").alias("SE")]
    if keep_status:
        cols.append(F.expr(_STATUS_AFTER_FIT).alias("status"))
    return out.select(*cols)


def separation_check(freqs: DataFrame) -> DataFrame:
    """Valid rows whose ordinary logistic estimate does not exist."""
    return freqs.where(F.expr(status_sql(min_maf=0.0)) == "separated")


_WALD_SQL = "CASE WHEN {b} IS NOT NULL AND {se} IS NOT NULL THEN power({b} / {se}, 2D) END"


def _softplus_sql(x: str) -> str:
    return f"(greatest({x}, 0D) + log1p(exp(-abs({x}))))"


def _lrt_sql(form: str, alpha: str, beta: str) -> str:
    f = _pooled_sql()
    N = "CAST(Ncases + Ncontrols AS DOUBLE)"
    w0, w1, w2 = f"(1D - {f}) * (1D - {f})", f"2D * {f} * (1D - {f})", f"{f} * {f}"
    a0 = "ln(CAST(Ncases AS DOUBLE) / CAST(Ncontrols AS DOUBLE))"

    def log_sum(a: str, b: str) -> str:
        return (f"({w0} * {_softplus_sql(a)} + {w1} * {_softplus_sql(f'{a} + {b}')} "
                f"+ {w2} * {_softplus_sql(f'{a} + 2D * {b}')})")

    if form == "standard":
        stat = (f"2D * ((Ncases * {alpha} + 2D * Ncases * FreqCases * {beta} - {N} * {log_sum(alpha, beta)})"
                f" - (Ncases * {a0} - {N} * {log_sum(a0, '0D')}))")
    else:
        # Only the first part of the statistic is doubled: 2A + B, with
        # ln(1 - p_g) = -softplus(alpha + beta*g).
        pi = f"(CAST(Ncases AS DOUBLE) / {N})"
        a_part = f"Ncases * ({alpha} - {a0} + 2D * {beta} * FreqCases)"
        b_part = f"{N} * (-{log_sum(alpha, beta)} - log1p(-{pi}))"
        stat = f"2D * {a_part} + {b_part}"
    return f"CASE WHEN {beta} IS NOT NULL AND {alpha} IS NOT NULL THEN {stat} END"


def wald_test(fits: DataFrame) -> DataFrame:
    """Add ``wald = (Beta/SE)^2`` and its 1-df chi-square ``log10p``."""
    with_stat = fits.withColumn("wald", F.expr(_WALD_SQL.format(b="Beta", se="SE")))
    return with_stat.withColumn("log10p", chi2_log10_sf("wald"))


def lrt_test(fits: DataFrame, form: str = "standard") -> DataFrame:
    """Add the likelihood-ratio statistic ``lrt`` against ``beta = 0`` and its ``log10p``.

    ``form='standard'`` is ``2*(l(alpha, beta) - l(ln(n1/n0), 0))``;
    ``form='legacy'`` reproduces published results whose formula doubles only
    part of the statistic.  Needs the ``Alpha`` column of :func:`fit_effects`.
    """
    if form not in LRT_FORMS:
        raise ValueError(f"form must be one of {LRT_FORMS}")
    with_stat = fits.withColumn("lrt", F.expr(_lrt_sql(form, "Alpha", "Beta")))
    return with_stat.withColumn("log10p", chi2_log10_sf("lrt"))


def standardize_effects(results: DataFrame) -> DataFrame:
    """Express ``Beta`` and ``SE`` per standard deviation of dosage: times ``sqrt(2f(1-f))``."""
    f = pooled_frequency(*_inputs(results))
    scale = F.sqrt(F.lit(2.0) * f * (F.lit(1.0) - f))
    return results.withColumn("Beta", F.col("Beta") * scale).withColumn("SE", F.col("SE") * scale)


def associate(freqs: DataFrame, min_maf: float = 0.001, firth: bool = False, test: str = "wald",
              standardized: bool = False, tol: float = DEFAULT_TOLERANCE,
              max_iter: int = DEFAULT_MAX_ITER, lrt_form: str = "standard",
              keep_status: bool = False, firth_form: str = "standard") -> DataFrame:
    """Frequency table in, result table out: the input columns plus ``Beta, SE, log10p``.

    Defaults are the conventional ones: frequency gate 0.001, no bias
    reduction, Wald test, per-allele effects.  ``test='lrt'`` uses the
    likelihood ratio in ``lrt_form`` (``'standard'`` or ``'legacy'``).
    """
    if test not in TESTS:
        raise ValueError(f"test must be one of {TESTS}, not {test!r}")
    if lrt_form not in LRT_FORMS:
        raise ValueError(f"lrt_form must be one of {LRT_FORMS}")
    if firth_form not in FIRTH_FORMS:
        raise ValueError(f"firth_form must be one of {FIRTH_FORMS}")
    fitted = _fit(freqs, min_maf, firth, tol, max_iter, firth_form)
    stat = (_WALD_SQL.format(b="beta", se="se") if test == "wald"
            else _lrt_sql(lrt_form, "alpha", "beta"))
    scale = f"sqrt(2D * {_pooled_sql()} * (1D - {_pooled_sql()}))" if standardized else "1D"
    cols = list(freqs.columns) + [
        F.expr(f"beta * {scale}").alias("Beta"), F.expr(f"se * {scale}").alias("SE"),
        F.expr(chi2_log10_sf_sql(f"({stat})")).alias("log10p")]
    if keep_status:
        cols.append(F.expr(_STATUS_AFTER_FIT).alias("status"))
    return fitted.select(*cols)


def association_status_counts(freqs: DataFrame, min_maf: float = 0.001) -> DataFrame:
    """``status, n``: how many rows got statistics, and why the others did not."""
    return (associate(freqs, min_maf=min_maf, keep_status=True)
            .groupBy("status").agg(F.count("*").alias("n")))
