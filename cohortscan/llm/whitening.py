"""Whitening of embeddings along their leading axes.

Entries are read in steps of 1/256, so equal vectors are equal exactly.  The
covariance is that of the distinct vectors.  Its leading eigenvalues are found
by slicing the spectrum: the signs in a factorisation ``LDL'`` of the covariance
less ``s`` on the diagonal count the eigenvalues above ``s`` (Sylvester's law of
inertia).  Halving by these counts closes in on one eigenvalue, Rayleigh
quotient iteration then converges to its vector in a few steps, and two more
counts certify that it is the one of its number.

Spark finds the distinct vectors and sums their products; only sums reach the
driver, whose size depends on the length of the vectors alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.sources import storage

STEPS = 256
_PIVOT = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` lie above ``shift``.

    Rows and columns are exchanged so that each pivot is large (Bunch and
    Parlett); a pivot of two rows has one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal()
        i = int(diagonal.argmax())
        row, column = divmod(int(size.argmax()), len(rest))
        if size[row, column] == 0:
            break
        if diagonal[i] >= _PIVOT * size[row, column]:
            chosen = [i]
            above += bool(rest[i, i] > 0)
        else:
            chosen = [row, column]
            above += 1
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
    return above


def _isolate(matrix: np.ndarray, number: int, low: float, high: float, least: float) -> tuple[float, float]:
    """An interval that holds eigenvalue ``number`` (from 1, falling), and no other one if they differ by over ``least``."""
    below, above = len(matrix), 0
    while high - low > least and (below > number or above < number - 1):
        middle = (low + high) / 2
        n = count_above(matrix, middle)
        if n >= number:
            low, below = middle, n
        else:
            high, above = middle, n
    return low, high


def leading_axes(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """``(eigenvalues, unit eigenvectors as rows)`` of a symmetric matrix without negative eigenvalues, largest first.

    At most ``wanted``, and only those above rounding.  Of equal eigenvalues
    any vectors at right angles are taken.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    values, axes, identity = [], np.zeros((0, len(matrix))), np.eye(len(matrix))
    rounding = size * len(matrix) * np.finfo(float).eps
    while len(values) < min(wanted, len(matrix)) and count_above(matrix, 4 * rounding) > len(values):
        number = len(values) + 1
        low, high = _isolate(matrix, number, 0.0, 1.001 * size, rounding)
        start = np.random.default_rng(number).standard_normal(len(matrix))
        while True:
            value, vector = (low + high) / 2, start
            for _ in range(50):
                try:
                    vector = np.linalg.solve(matrix - value * identity, vector)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                    vector = np.linalg.solve(matrix - (value + rounding) * identity, vector)
                vector -= axes.T @ (axes @ vector)
                vector /= np.linalg.norm(vector)
                image = matrix @ vector
                value = float(vector @ image)
                if np.linalg.norm(image - value * vector) <= 4 * rounding:
                    break
            margin = 8 * rounding
            if count_above(matrix, value + margin) < number <= count_above(matrix, value - margin) or high - low <= rounding:
                break
            middle = (low + high) / 2  # it went to a neighbour: start closer
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
        values.append(value)
        axes = np.vstack([axes, vector])
    return np.array(values), axes


@dataclass
class Axes:
    """What whitening needs: the fit's size and sums, and the leading eigenvalues and eigenvectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of whole steps; shorter ones continue with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(column), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def in_steps(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x``: usable vectors in whole steps of 1/256, without the zeros at their end.

    Null vectors and those with a null, infinite or NaN entry are left out.  Steps
    beyond 64 bits become the largest number of that many bits.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    id_type = embeddings.select("vec_id").schema[0].dataType.simpleString()

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(_matrix(batch["v"]) * float(STEPS))
            far = np.abs(x) >= 2.0 ** 63
            whole = np.where(far, 0, x).astype(np.int64)
            whole[far] = np.where(x[far] > 0, np.iinfo(np.int64).max, np.iinfo(np.int64).min)
            sizes = np.where(whole != 0, np.arange(1, whole.shape[1] + 1), 0).max(axis=1, initial=0)
            kept = whole[np.arange(whole.shape[1]) < sizes[:, None]]
            ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.ListArray.from_arrays(ends, pa.array(kept))], names=["vec_id", "x"])

    return (embeddings.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
            .mapInArrow(rounded, f"vec_id {id_type}, x array<bigint>"))


def _summed(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``rows_of(vectors).T @ rows_of(vectors)`` over all rows of ``vectors(x)``: one matrix for each task, added by Spark."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = rows_of(_matrix(batch["x"], width))
            total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    found = vectors.select("x").mapInArrow(products, "i bigint, j bigint, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((r.j for r in found), default=-1) + 1
    out = np.zeros((size, size))
    for r in found:
        out[r.i, r.j] = out[r.j, r.i] = r.total
    return out


def fit(vectors: DataFrame, components: int = 4) -> Axes:
    """The leading axes of the distinct vectors of ``vectors(x)``, whole numbers.

    Products are of distances from the mean rounded to a whole number.  As long
    as their sums stay below 2**53 they are exact, so the result does not depend
    on how the rows are divided among tasks.
    """
    spark = vectors.sparkSession
    folder = storage.fresh_folder(spark, "whitening")
    vectors.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    n = distinct.count()
    place = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    totals = {r["at"]: int(r["total"]) for r in place.collect()}
    width = max(totals, default=-1) + 1
    sums = np.array([totals[i] for i in range(width)], object)
    if not width:
        return Axes(n, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    near = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, near)]) / n
    covariance = _summed(distinct, lambda x: (x - near).astype(float), width) / n - np.outer(rest, rest)
    values, axes = leading_axes(covariance, components)
    model = Axes(n, sums, values, axes, float(np.trace(covariance)))
    if len(values):
        model.identity_error = float(np.abs(_summed(distinct, lambda x: project(x, model), width) / n - np.eye(len(values))).max())
    return model


def project(x: np.ndarray, model: Axes) -> np.ndarray:
    """Whitened coordinates of the rows of ``x``: mean 0, variance 1, uncorrelated over the distinct vectors."""
    near = np.array([int(s) // model.n for s in model.sums], np.int64)
    rest = np.array([int(s) % model.n for s in model.sums]) / model.n
    return ((x - near).astype(float) - rest) @ model.vectors.T / np.sqrt(model.values)


def deviations(x: np.ndarray, model: Axes) -> np.ndarray:
    """Sum over dimensions of ``(n * x - sum) ** 2``, exact."""
    n, sums = model.n, np.array([int(s) for s in model.sums], object)
    largest = max(int(np.abs(x).max(initial=0)), 1)
    if len(sums) * (2 * n * largest) ** 2 < 1 << 63:  # 64 bits hold every step
        return ((n * x - sums.astype(np.int64)) ** 2).sum(axis=1)
    return ((n * x.astype(object) - sums) ** 2).sum(axis=1)


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Each usable row of ``embeddings(vec_id, embedding)`` on each of the leading axes.

    Returns ``vec_id, component`` (from 1), ``n`` (distinct vectors), ``deviation``
    (see :func:`deviations`; null beyond 64 bits), ``whitened``, ``explained`` (the axis's share of
    the variance) and ``identity_error`` (how far the whitened fit is from
    uncorrelated unit variance).  There are fewer axes, or none, if the distinct
    vectors span fewer dimensions.  Shorter vectors continue with zeros, repeated
    rows get rows each, and other columns are ignored.
    """
    vectors = in_steps(embeddings)
    model = fit(vectors, components)
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    id_type = vectors.schema[0].dataType.simpleString()

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        count = len(own.values)
        for batch in batches:
            x = _matrix(batch["x"], len(own.sums))
            rows = np.repeat(np.arange(len(x)), count)
            far = [int(d) if int(d) < 1 << 63 else None for d in deviations(x, own)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(far, pa.int64()).take(pa.array(rows)), pa.array(project(x, own).ravel()),
                 pa.array(np.tile(own.values / own.trace, len(x)))], names=["vec_id", "component", "deviation", "whitened", "explained"])

    out = f"vec_id {id_type}, component int, deviation bigint, whitened double, explained double"
    rows = vectors.mapInArrow(coordinates, out) if len(model.values) else vectors.sparkSession.createDataFrame([], out)
    return rows.select("vec_id", "component", F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                       F.lit(model.identity_error).alias("identity_error"))
