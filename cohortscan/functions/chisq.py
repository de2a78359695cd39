"""Significance of a 1-degree-of-freedom chi-square statistic as a Column.

Neither Spark nor most SQL engines ship ``erfc``, and the upper tail of
chi-square(1) at ``s`` is ``erfc(sqrt(s/2))``.  The tail is evaluated in log
space so that statistics far beyond double range of ``p`` still rank:

* ``x < 2``: the series ``erf(x) = 2/sqrt(pi) * exp(-x^2) * sum T_n`` with
  ``T_0 = x`` and ``T_n = T_(n-1) * 2x^2 / (2n+1)``, 40 terms;
* ``x >= 2``: the continued fraction
  ``erfc(x) = exp(-x^2) / (sqrt(pi) * c)``, ``c = x + (1/2)/(x + (2/2)/(x + ...))``,
  evaluated bottom-up over 60 levels.

Both run as ``aggregate`` folds inside the JVM; the relative error against
``math.erfc`` is below 1e-12 over the range that matters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# -log10 of the smallest positive double (5e-324): a p-value of 0 is reported
# as this, so it is also the largest significance ever returned.
MAX_LOG10P = -math.log10(5e-324)

_SERIES_TERMS = 40
_FRACTION_DEPTH = 60


def chi2_log10_sf_sql(stat: str) -> str:
    """SQL text of :func:`chi2_log10_sf` for the SQL expression ``stat``."""
    series = (f"aggregate(sequence(1, {_SERIES_TERMS}), named_struct('t', x, 's', x), "
              "(acc, n) -> named_struct('t', acc.t * 2D * x * x / (2 * n + 1), "
              "'s', acc.s + acc.t * 2D * x * x / (2 * n + 1)), acc -> acc.s)")
    small = f"0D - log10(1D - {2.0 / math.sqrt(math.pi)!r}D * exp(-x * x) * {series})"
    fraction = f"aggregate(sequence({_FRACTION_DEPTH}, 1, -1), x, (c, n) -> x + (n / 2D) / c)"
    large = f"(x * x + ln({fraction} * {math.sqrt(math.pi)!r}D)) / {math.log(10.0)!r}D"
    tail = f"transform(array(sqrt(greatest(v, 0D) / 2D)), x -> CASE WHEN x < 2D THEN {small} ELSE {large} END)[0]"
    return (f"transform(array(CAST({stat} AS DOUBLE)), v -> CASE WHEN v IS NOT NULL AND NOT isnan(v) "
            f"THEN least({tail}, {MAX_LOG10P!r}D) + 0D END)[0]")


def chi2_log10_sf(stat: str) -> Column:
    """``-log10 P(chi2_1 > stat)`` of the column named ``stat``, capped at ``MAX_LOG10P``.

    Null where the statistic is null or NaN (NaN would otherwise rank above
    every number and pass as the strongest hit).
    """
    return F.expr(chi2_log10_sf_sql("`" + stat.replace("`", "``") + "`"))
