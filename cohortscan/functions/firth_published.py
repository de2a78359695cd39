"""The published variant of the bias-reduced fit, kept so its numbers can be reproduced.

It differs from the standard Firth fit in three ways:

* the penalty is ``H = 1/2 * ln(h0*h2 - h1^2)`` with moments summed over
  ``g = 0..3`` and weighted by the weight of the moment's index,
  ``h_c = w_c * sum_{g=0..3} g^c * p_g (1-p_g)`` (``0^0 = 1``); the score gains
  ``(dH/dalpha, dH/dbeta) / N``;
* each step is a Newton step whose matrix subtracts the penalty's second
  derivatives from the information with the two diagonal terms exchanged:
  ``[[e2 - Haa/N, -(e1 - Hab/N)], [-(e1 - Hab/N), e0 - Hbb/N]]`` over the
  determinant ``(e0 - Haa/N)(e2 - Hbb/N) - (e1 - Hab/N)^2``;
* it starts at ``(ln(n1/n0), min((f1-f)/(f(1-f)(1-pi)), ln(2 + n0/n1)))``, takes at
  most 21 steps, stops once the largest change is at most the tolerance,
  restarts from ``(alpha0/(2i), cap/2^i)`` on the i-th non-finite step, and
  reports the standard error at the point before the last step.

With ``v_g = p_g(1-p_g)``, its derivatives ``v' = v(1-2p)`` and
``v'' = v(1-6p+6p^2)``, and ``S^k_c = sum_{g=0..3} g^c v^(k)_g``, every derivative
of ``h_c`` is ``w_c`` times one of the ``S`` sums, so the gradient and Hessian
of ``H`` are closed forms.  The whole fit is one ``aggregate`` fold in SQL.
"""

from __future__ import annotations

STEPS = 21
TOLERANCE = 1e-10


def _sig(x: str) -> str:
    return f"(1D / (1D + exp(-({x}))))"


def _finite_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) < double('inf'))"


def _let_sql(value: str, var: str, body: str) -> str:
    """Evaluate ``value`` once as lambda variable ``var`` inside ``body``."""
    return f"transform(array({value}), {var} -> {body})[0]"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _powers(c: int) -> list[int]:
    return [1 if c == 0 else 0] + [g ** c for g in (1, 2, 3)]


def _sum(prefix: str, c: int) -> str:
    return " + ".join(f"{w}D * {prefix}{g}" if w != 1 else f"{prefix}{g}"
                      for g, w in enumerate(_powers(c)) if w != 0)


def _probabilities(s: str) -> str:
    items = []
    for g in range(4):
        x = f"{s}.a + {g}D * {s}.b"
        items += [f"'p{g}', {_sig(x)}", f"'q{g}', {_sig(f'-({x})')}"]
    return "named_struct(" + ", ".join(items) + ")"


def _derivative_terms() -> str:
    """Per-genotype v, v', v'' from probabilities ``p``."""
    items = []
    for g in range(4):
        v = f"p.p{g} * p.q{g}"
        items += [f"'v{g}', {v}", f"'u{g}', {v} * (1D - 2D * p.p{g})",
                  f"'r{g}', {v} * (1D - 6D * p.p{g} + 6D * p.p{g} * p.p{g})"]
    return "named_struct(" + ", ".join(items) + ")"


def _sums(c: str) -> str:
    """Information and score moments (g = 0..2) and the penalty's h terms (g = 0..3)."""
    w = {0: f"{c}.w0", 1: f"{c}.w1", 2: f"{c}.w2"}
    fields = {
        "e0": f"{c}.w0 * d.v0 + {c}.w1 * d.v1 + {c}.w2 * d.v2",
        "e1": f"{c}.w1 * d.v1 + 2D * {c}.w2 * d.v2",
        "e2": f"{c}.w1 * d.v1 + 4D * {c}.w2 * d.v2",
        "m0": f"{c}.w0 * p.p0 + {c}.w1 * p.p1 + {c}.w2 * p.p2",
        "m1": f"{c}.w1 * p.p1 + 2D * {c}.w2 * p.p2",
    }
    for k in range(3):
        fields[f"h{k}"] = f"{w[k]} * ({_sum('d.v', k)})"
        fields[f"h{k}a"] = f"{w[k]} * ({_sum('d.u', k)})"
        fields[f"h{k}b"] = f"{w[k]} * ({_sum('d.u', k + 1)})"
        fields[f"h{k}aa"] = f"{w[k]} * ({_sum('d.r', k)})"
        fields[f"h{k}ab"] = f"{w[k]} * ({_sum('d.r', k + 1)})"
        fields[f"h{k}bb"] = f"{w[k]} * ({_sum('d.r', k + 2)})"
    return "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields.items()) + ")"


def _penalty() -> str:
    """Gradient and Hessian of ``1/2 ln D`` from the h terms in ``m``."""
    D = "(m.h0 * m.h2 - m.h1 * m.h1)"
    Da = "(m.h0a * m.h2 + m.h0 * m.h2a - 2D * m.h1 * m.h1a)"
    Db = "(m.h0b * m.h2 + m.h0 * m.h2b - 2D * m.h1 * m.h1b)"
    Daa = "(m.h0aa * m.h2 + 2D * m.h0a * m.h2a + m.h0 * m.h2aa - 2D * (m.h1a * m.h1a + m.h1 * m.h1aa))"
    Dab = ("(m.h0ab * m.h2 + m.h0a * m.h2b + m.h0b * m.h2a + m.h0 * m.h2ab "
           "- 2D * (m.h1a * m.h1b + m.h1 * m.h1ab))")
    Dbb = "(m.h0bb * m.h2 + 2D * m.h0b * m.h2b + m.h0 * m.h2bb - 2D * (m.h1b * m.h1b + m.h1 * m.h1bb))"
    return (f"named_struct('D', {D}, 'Da', {Da}, 'Db', {Db}, 'Daa', {Daa}, 'Dab', {Dab}, 'Dbb', {Dbb})")


def _step(c: str, s: str, tol: float) -> str:
    K = ("named_struct("
         "'ka', try_divide(h.Da, 2D * h.D), 'kb', try_divide(h.Db, 2D * h.D), "
         "'kaa', try_divide(h.Daa * h.D - h.Da * h.Da, 2D * h.D * h.D), "
         "'kab', try_divide(h.Dab * h.D - h.Da * h.Db, 2D * h.D * h.D), "
         "'kbb', try_divide(h.Dbb * h.D - h.Db * h.Db, 2D * h.D * h.D))")
    N = f"{c}.N"
    det = f"((m.e0 - k.kaa / {N}) * (m.e2 - k.kbb / {N}) - (m.e1 - k.kab / {N}) * (m.e1 - k.kab / {N}))"
    c0 = f"({c}.pi - m.m0 + k.ka / {N})"
    c1 = f"({c}.t1 - m.m1 + k.kb / {N})"
    new = ("named_struct("
           f"'a', {s}.a + try_divide((m.e2 - k.kaa / {N}) * {c0} + (k.kab / {N} - m.e1) * {c1}, {det}), "
           f"'b', {s}.b + try_divide((k.kab / {N} - m.e1) * {c0} + (m.e0 - k.kbb / {N}) * {c1}, {det}), "
           f"'se', sqrt(try_divide(m.e0, {N} * (m.e0 * m.e2 - m.e1 * m.e1))))")
    restart_i = f"{s}.i + 1"
    restarted = (f"named_struct('a', {c}.a0 / (2D * ({restart_i})), "
                 f"'b', {c}.cap / pow(2D, {restart_i}), 'se', x.se)")
    update = _let_sql(
        f"CASE WHEN {_finite_sql('x.a')} AND {_finite_sql('x.b')} THEN x ELSE {restarted} END", "y",
        f"named_struct('a', y.a, 'b', y.b, 'se', y.se, "
        f"'i', CASE WHEN {_finite_sql('x.a')} AND {_finite_sql('x.b')} THEN {s}.i ELSE {restart_i} END, "
        f"'done', NOT (greatest(abs(y.a - {s}.a), abs(y.b - {s}.b)) > {tol!r}D), 'k', {s}.k + 1)")
    body = _let_sql(_penalty(), "h", _let_sql(K, "k", _let_sql(new, "x", update)))
    return _let_sql(_probabilities(s), "p", _let_sql(_derivative_terms(), "d",
                                                     _let_sql(_sums(c), "m", body)))


def published_firth_sql(f1: str, n1: str, f0: str, n0: str, *, tol: float = TOLERANCE,
                        steps: int = STEPS) -> str:
    """SQL text of the published bias-reduced fit: ``(alpha, beta, se, converged, iterations)``."""
    F1, N1, F0, N0 = _q(f1), _q(n1), _q(f0), _q(n0)
    N = f"CAST({N1} + {N0} AS DOUBLE)"
    pi = f"(CAST({N1} AS DOUBLE) / {N})"
    f = f"({pi} * {F1} + (1D - {pi}) * {F0})"
    a0 = f"ln(CAST({N1} AS DOUBLE) / CAST({N0} AS DOUBLE))"
    cap = f"ln(2D + CAST({N0} AS DOUBLE) / CAST({N1} AS DOUBLE))"
    b0 = f"least(({F1} - {f}) / ({f} * (1D - {f})) * ({N} / ({N} - CAST({N1} AS DOUBLE))), {cap})"
    consts = (f"named_struct('w0', (1D - {f}) * (1D - {f}), 'w1', 2D * {f} * (1D - {f}), "
              f"'w2', {f} * {f}, 'pi', {pi}, 'N', {N}, 't1', 2D * {pi} * {F1}, "
              f"'a0', {a0}, 'cap', {cap}, 'b0', {b0})")
    start = "named_struct('a', c.a0, 'b', c.b0, 'se', CAST(NULL AS DOUBLE), 'i', 0, 'done', false, 'k', 0)"
    fold = (f"aggregate(sequence(1, {int(steps)}), {start}, "
            f"(s, j) -> CASE WHEN s.done THEN s ELSE {_step('c', 's', tol)} END)")
    finish = ("named_struct('alpha', CASE WHEN ok THEN s.a END, 'beta', CASE WHEN ok THEN s.b END, "
              "'se', CASE WHEN ok THEN s.se END, 'converged', ok, 'iterations', s.k)")
    ok = f"{_finite_sql('s.a')} AND {_finite_sql('s.b')} AND {_finite_sql('s.se')}"
    return _let_sql(consts, "c", _let_sql(fold, "s", _let_sql(ok, "ok", finish)))
