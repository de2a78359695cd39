"""Spectrum slicing and whitened embeddings against NumPy's dense decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortscan.llm.whitening import count_above, leading_axes, whiten


def symmetric(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    out = turn @ np.diag(values) @ turn.T
    return (out + out.T) / 2


@pytest.mark.parametrize("size", [1, 2, 3, 10, 40])
def test_counts_equal_the_spectrum(size):
    rng = np.random.default_rng(size)
    for _ in range(20):
        matrix = rng.standard_normal((size, size))
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in (*rng.standard_normal(5) * 4, 0.0):
            assert count_above(matrix, shift) == (values > shift).sum()
    assert count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1 and count_above(np.zeros((3, 3)), 0) == 0


@pytest.mark.parametrize("values", [[9, 5, 4, 2, 1, 0.5], [1.0001, 1, 0.9999, 0.9998, 0.5], [1 + 1e-9, 1, 1 - 1e-9, 0.3, 0.1],
                                    [3, 3, 3, 1, 1, 1], [5, 1, 0, 0, 0], [0, 0, 0], [2], [1e12, 1e6, 1, 1e-3, 0], [1] * 30])
def test_axes_equal_the_dense_decomposition(values):
    matrix = symmetric(np.array(values, float))
    found, axes = leading_axes(matrix, 4)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:4]
    scale = max(abs(wanted).max(), 1e-300)
    wanted = wanted[wanted > 1e-14 * len(values) * scale * 4]
    assert len(found) == len(wanted) and np.allclose(found, wanted, rtol=0, atol=1e-13 * scale * len(values))
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ axes.T - axes.T * found).max(initial=0) <= 1e-12 * scale * len(values)


def brute(rows):
    """``{id: deviation}``, whitened coordinates by id, shares and n by plain NumPy and Python integers."""
    kept = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    distinct = np.array(sorted({tuple(x) for _, x in kept}))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors.T[::-1]
    return {i: sum((n * a - int(s)) ** 2 for a, s in zip(x, sums)) for i, x in kept}, \
        {i: vectors[:4] @ (x - sums / n) / np.sqrt(values[:4]) for i, x in kept}, values[:4] / values.sum(), n


def compare(table, rows):
    far, coordinates, shares, n = brute(rows)
    got = whiten(table).collect()
    assert len(got) == 4 * sum(1 for i, v in rows if i in far)
    signs = {}
    for r in got:
        want = coordinates[r.vec_id][r.component - 1]
        sign = signs.setdefault(r.component, np.sign(want * r.whitened)) if abs(want) > 1e-3 else signs.get(r.component, np.sign(want * r.whitened))
        assert abs(r.whitened - sign * want) < 1e-8 and (r.n, r.deviation) == (n, far[r.vec_id])
        assert abs(r.explained - shares[r.component - 1]) < 1e-10 and r.identity_error < 1e-10


def test_table_equals_dense_whitening(spark, small_tables):
    table = spark.read.parquet(f"{small_tables}/embeddings.parquet")
    compare(table, [(r.vec_id, r.embedding) for r in table.collect()])


def test_unusable_and_repeated_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(c) for c in rng.standard_normal(6).astype(np.float32)]) for i in range(30)]
    rows += [(40, None), (41, [1.0, None] * 3), (42, [float("nan")] * 6), (43, [float("inf")] * 6), (44, rows[0][1]), (44, rows[0][1]), (45, [0.0, -0.0] * 3)]
    compare(spark.createDataFrame([(*r, "x") for r in rows], "vec_id int, embedding array<float>, n string").repartition(5), rows)


def test_few_dimensions_and_extreme_entries(spark):
    def table(*vectors):
        return spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<double>")

    assert whiten(table()).collect() == [] and whiten(table([1.0, 2.0])).collect() == [] and whiten(table([], [])).collect() == []
    line = whiten(table([0.0, 0.0], [1.0], [2.0, 0.0], [2.0])).collect()
    assert [r.component for r in line] == [1] * 4 and {r.n for r in line} == {3} and line[0].explained == pytest.approx(1)
    assert abs(line[2].whitened) == pytest.approx(math.sqrt(1.5)) and line[3].deviation == (3 * 512 - 768) ** 2
    huge = whiten(table([1e30, 0.0], [-1e30, 1.0], [0.5, 0.5])).collect()
    assert {r.deviation is None for r in huge if r.vec_id == 0} == {True} and all(math.isfinite(r.whitened) for r in huge)
