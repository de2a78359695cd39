"""The upper tail of a weighted sum of chi-square variables, down to the smallest probabilities.

For weights ``l`` the tail at ``q`` is the integral of ``exp(K(t) - t q) / t`` over ``2 pi i``,
with ``K(t) = -1/2 sum ln(1 - 2 l t)``, along any path that passes between 0 and ``1 / (2 max l)``.
The path taken here passes at the saddle point, where the integrand is largest,
and bends towards growing ``t``, where it dies away fast.  Its value at the saddle is
kept as a logarithm, so probabilities far below the range of doubles keep their digits.
"""

from __future__ import annotations

import numpy as np

_NODES = 4000


def log10_tail(weights: np.ndarray, q: float) -> float:
    """``-log10 P(sum l_k X_k > q)`` for independent one-degree chi-square ``X_k``; 0 for ``q <= 0``, infinite without weights."""
    weights = weights[weights > 1e-12 * weights.max(initial=0)] if len(weights) else weights
    if q <= 0:
        return 0.0
    if not len(weights):
        return float("inf")
    q, l = q / weights.max(), weights / weights.max()
    low, high = 0.0, 0.5
    for _ in range(100):  # the slope of K(t) - t q - ln t rises from minus to plus infinity
        saddle = (low + high) / 2
        if (l / (1 - 2 * l * saddle)).sum() - q - 1 / saddle < 0:
            low = saddle
        else:
            high = saddle
    room = 0.5 - saddle
    scale = min(saddle, room, 1 / np.sqrt((2 * (l / (1 - 2 * l * saddle)) ** 2).sum() + saddle ** -2))
    far = np.arcsinh(np.sqrt(60 * room / q) / scale + 1)
    u = (np.arange(_NODES) + 0.5) * far / _NODES
    s = scale * np.sinh(u)
    t = saddle + s * s / room + 1j * s
    turn = (2 * s / room + 1j) * scale * np.cosh(u)
    at_saddle = -0.5 * np.log1p(-2 * l * saddle).sum() - saddle * q
    exponent = -t * q - at_saddle
    for part in np.array_split(l, -(-len(l) // 500)):
        exponent = exponent - 0.5 * np.log(1 - 2 * part[:, None] * t).sum(axis=0)
    total = (np.exp(exponent) / t * turn).imag.sum() * far / _NODES / np.pi
    return max(0.0, -(at_saddle + np.log(total)) / np.log(10))
