"""Comparison helpers for result rows from Spark and from plain SQL."""

from __future__ import annotations

import math


def normalise(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, "%.6g" % v if isinstance(v, float) else str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=_sort_key)


def close(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got, want, rel: float = 1e-6) -> None:
    got, want = rows_of(got), rows_of(want)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(close(x, y, rel) for x, y in zip(g, w)), f"{g} != {w}"
