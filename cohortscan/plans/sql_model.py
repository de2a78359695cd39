"""The association model written out in plain SQL (DuckDB dialect).

Used to state, independently of Spark, what the association jobs return: the
frequency gate and status rules, Newton's method for the additive logistic
model as a recursive common table expression (one row per variant and
step), the standard error at the estimate, and the chi-square tail by the
same series and continued fraction as the Spark expression.  Builders return
SQL text over a relation of frequency rows.
"""

from __future__ import annotations

import math

from cohortscan.functions.chisq import MAX_LOG10P

VALID_VARIANT_RE2 = "(?:[1-9]|1[0-9]|2[0-2]|X|Y|MT)_[0-9]+_[ACGTN]+_[ACGTN]+"


def log10_tail(stat: str) -> str:
    """``-log10`` upper tail of chi-square(1) at SQL expression ``stat``, capped."""
    x = f"sqrt(greatest({stat}, 0.0) / 2.0)"
    series = (f"list_reduce(range(1, 41), lambda acc, n: {{'t': acc.t * 2.0 * xx * xx / (2 * n + 1), "
              f"'s': acc.s + acc.t * 2.0 * xx * xx / (2 * n + 1)}}, {{'t': xx, 's': xx}}).s")
    small = f"0.0 - log10(1.0 - {2.0 / math.sqrt(math.pi)!r} * exp(-xx * xx) * {series})"
    fraction = "list_reduce(range(60, 0, -1), lambda c, n: xx + (n / 2.0) / c, xx)"
    large = f"(xx * xx + ln({fraction} * {math.sqrt(math.pi)!r})) / {math.log(10.0)!r}"
    body = f"CASE WHEN xx < 2.0 THEN {small} ELSE {large} END"
    return (f"CASE WHEN ({stat}) IS NOT NULL AND NOT isnan({stat}) THEN "
            f"least((SELECT {body} FROM (SELECT {x} AS xx)), {MAX_LOG10P!r}) END")


def _pooled(f1="FreqCases", n1="Ncases", f0="FreqControls", n0="Ncontrols") -> str:
    pi = f"(CAST({n1} AS DOUBLE) / CAST({n1} + {n0} AS DOUBLE))"
    return f"({pi} * {f1} + (1.0 - {pi}) * {f0})"


def status(min_maf: float) -> str:
    """SQL ``CASE`` giving the row status of the ordinary fit."""
    f = _pooled()
    valid = ("FreqCases IS NOT NULL AND NOT isnan(FreqCases) AND FreqCases >= 0 AND FreqCases <= 1 "
             "AND FreqControls IS NOT NULL AND NOT isnan(FreqControls) AND FreqControls >= 0 "
             "AND FreqControls <= 1 AND Ncases >= 1 AND Ncontrols >= 1")
    N = "CAST(Ncases + Ncontrols AS DOUBLE)"
    m = "CAST(Ncases AS DOUBLE)"
    W0, W1, W2 = f"{N} * (1.0 - {f}) * (1.0 - {f})", f"{N} * 2.0 * {f} * (1.0 - {f})", f"{N} * {f} * {f}"
    low = f"(greatest(0.0, {m} - {W0}) + greatest(0.0, {m} - {W0} - {W1}))"
    high = f"(least({m}, {W2}) + least({m}, {W1} + {W2}))"
    count = f"(2.0 * {m} * FreqCases)"
    eps = f"(1e-9 * greatest(1.0, {high}))"
    return (f"CASE WHEN NOT coalesce({valid}, false) THEN 'invalid' "
            f"WHEN NOT ({f} >= {min_maf!r} AND 1.0 - {f} >= {min_maf!r}) THEN 'below_maf' "
            f"WHEN NOT ({count} > {low} + {eps} AND {count} < {high} - {eps}) THEN 'separated' "
            "ELSE 'ok' END")


def _sig(x: str) -> str:
    return f"(1.0 / (1.0 + exp(-({x}))))"


def fitted(rows: str, carry: list[str], min_maf: float, test: str = "wald",
           lrt_form: str = "standard", standardized: bool = False, max_iter: int = 100,
           tol: float = 1e-10) -> str:
    """SQL over relation ``rows`` (frequency columns plus ``carry``) adding the statistics.

    Output columns: ``carry`` (in order, which should include the frequency
    columns), ``Alpha``, ``Beta``, ``SE``, ``stat``, ``log10p``, ``status``.
    """
    f = _pooled()
    a, b = "s.a", "s.b"
    probs = (f"{_sig(a)} AS p0, {_sig(f'{a} + {b}')} AS p1, {_sig(f'{a} + 2.0 * {b}')} AS p2, "
             f"{_sig(f'-{a}')} AS q0, {_sig(f'-({a} + {b})')} AS q1, {_sig(f'-({a} + 2.0 * {b})')} AS q2")
    moments = ("w0 * p0 * q0 + w1 * p1 * q1 + w2 * p2 * q2 AS e0, w1 * p1 * q1 + 2.0 * w2 * p2 * q2 AS e1, "
               "w1 * p1 * q1 + 4.0 * w2 * p2 * q2 AS e2, w0 * p0 + w1 * p1 + w2 * p2 AS m0, "
               "w1 * p1 + 2.0 * w2 * p2 AS m1")
    carried = ", ".join(f"r.{c}" for c in carry)
    if test == "wald":
        stat = "CASE WHEN e.beta IS NOT NULL THEN (e.beta / e.se) * (e.beta / e.se) END"
    else:
        ll = ("(Ncases * {A} + 2.0 * Ncases * FreqCases * {B} - N * (w0 * ln(1.0 + exp({A})) "
              "+ w1 * ln(1.0 + exp({A} + {B})) + w2 * ln(1.0 + exp({A} + 2.0 * {B}))))")
        a0 = "ln(CAST(Ncases AS DOUBLE) / CAST(Ncontrols AS DOUBLE))"
        if lrt_form == "standard":
            stat = (f"CASE WHEN e.beta IS NOT NULL THEN 2.0 * ({ll.format(A='e.alpha', B='e.beta')} "
                    f"- {ll.format(A=a0, B='0.0')}) END")
        else:
            a_part = f"Ncases * (e.alpha - {a0} + 2.0 * e.beta * FreqCases)"
            b_part = ("N * (-(w0 * ln(1.0 + exp(e.alpha)) + w1 * ln(1.0 + exp(e.alpha + e.beta)) "
                      "+ w2 * ln(1.0 + exp(e.alpha + 2.0 * e.beta))) - ln(1.0 - pi))")
            stat = f"CASE WHEN e.beta IS NOT NULL THEN 2.0 * {a_part} + {b_part} END"
    scale = f"sqrt(2.0 * {f} * (1.0 - {f}))" if standardized else "1.0"
    return f"""WITH RECURSIVE
src AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({rows})),
st AS (SELECT *, {status(min_maf)} AS status FROM src),
prep AS (
  SELECT rid, CAST(Ncases + Ncontrols AS DOUBLE) AS N,
         CAST(Ncases AS DOUBLE) / CAST(Ncases + Ncontrols AS DOUBLE) AS pi,
         (1.0 - {f}) * (1.0 - {f}) AS w0, 2.0 * {f} * (1.0 - {f}) AS w1, {f} * {f} AS w2,
         2.0 * (CAST(Ncases AS DOUBLE) / CAST(Ncases + Ncontrols AS DOUBLE)) * FreqCases AS t1,
         ln(CAST(Ncases AS DOUBLE) / CAST(Ncontrols AS DOUBLE)) AS a0
  FROM st WHERE status = 'ok'),
fit(rid, a, b, k, done) AS (
  SELECT rid, a0, 0.0::DOUBLE, 0, false FROM prep
  UNION ALL
  SELECT rid, a + sc * da, b + sc * db, k + 1, z <= {tol!r}
  FROM (
    SELECT rid, a, b, k, da, db, greatest(abs(da), abs(db)) AS z,
           CASE WHEN greatest(abs(da), abs(db)) > 2.0 THEN 2.0 / greatest(abs(da), abs(db)) ELSE 1.0 END AS sc
    FROM (
      SELECT rid, a, b, k, (e2 * ua - e1 * ub) / d AS da, (e0 * ub - e1 * ua) / d AS db
      FROM (
        SELECT rid, a, b, k, e0, e1, e2, e0 * e2 - e1 * e1 AS d, pi - m0 AS ua, t1 - m1 AS ub
        FROM (
          SELECT rid, a, b, k, pi, t1, {moments}
          FROM (SELECT s.rid, s.a, s.b, s.k, p.pi, p.t1, p.w0, p.w1, p.w2, {probs}
                FROM fit s JOIN prep p ON p.rid = s.rid
                WHERE NOT s.done AND s.k < {int(max_iter)}) AS q1) AS q2) AS q3
      WHERE d > 0) AS q4
    WHERE isfinite(da) AND isfinite(db)) AS q5
),
last AS (SELECT * FROM fit QUALIFY row_number() OVER (PARTITION BY rid ORDER BY k DESC) = 1),
est AS (
  SELECT rid, a AS alpha, b AS beta, sqrt(e0 / (N * (e0 * e2 - e1 * e1))) AS se
  FROM (SELECT rid, a, b, N, {moments}
        FROM (SELECT s.rid, s.a, s.b, p.N, p.w0, p.w1, p.w2, {probs}
              FROM last s JOIN prep p ON p.rid = s.rid WHERE s.done) AS q6) AS q7),
joined AS (
  SELECT {carried}, r.status AS raw_status, e.alpha, e.beta, e.se,
         CAST(r.Ncases + r.Ncontrols AS DOUBLE) AS N,
         CAST(r.Ncases AS DOUBLE) / CAST(r.Ncases + r.Ncontrols AS DOUBLE) AS pi,
         (1.0 - {f}) * (1.0 - {f}) AS w0, 2.0 * {f} * (1.0 - {f}) AS w1, {f} * {f} AS w2
  FROM st r LEFT JOIN est e ON e.rid = r.rid),
tested AS (
  SELECT *, {stat} AS stat
  FROM joined AS e)
SELECT {", ".join(carry)}, alpha AS Alpha, beta * {scale} AS Beta,
       se * {scale} AS SE, stat,
       {log10_tail('stat')} AS log10p,
       CASE WHEN raw_status = 'ok' AND beta IS NULL THEN 'not_converged' ELSE raw_status END AS status
FROM tested"""
