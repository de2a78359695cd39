"""The main axes of genetic variation among people.

The matrix has a row per person and a column per common variant, scaled to unit
variance; it is kept as the call table it came from and never filled in.  Its
leading axes come from block iteration: random weights for the variants are
multiplied by the matrix and its transpose again and again.  All blocks met on
the way span the space in which the axes are then chosen, which takes far fewer
rounds than keeping only the last block.

A round is two joins and two aggregations over the calls.  Only inner products of
the blocks reach the driver, a few hundred numbers squared at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.keys import AUTOSOMES, chromosome_of
from cohortscan.operators.counting import join_small
from cohortscan.operators.people import carried_alleles

#: Weights per variant in a block; rounds at most, and the rise of every axis's variance below which they end.
BLOCK, MAX_ROUNDS, SETTLED = 16, 12, 0.005
#: A row of weights takes about 200 bytes.
MAX_BROADCAST_ROWS = 200_000
_ROUNDING = 1e-10


def _inner_products(table: DataFrame) -> np.ndarray:
    """``sum b b'`` over the rows of ``table(b)``, added up in the tasks before Spark adds the tasks."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = batch["b"].flatten().to_numpy().reshape(len(batch), -1)
                total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    found = table.select("b").mapInArrow(products, "i bigint, j bigint, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    size = int(found["j"].max()) + 1 if len(found) else 0
    out = np.zeros((size, size))
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["total"]
    return out


def _times(table: DataFrame, key: str, matrix: np.ndarray) -> DataFrame:
    """``key`` and ``w``, each row's ``b`` times ``matrix``."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["b"].flatten().to_numpy().reshape(len(batch), -1) @ matrix
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * matrix.shape[1])
            yield pa.RecordBatch.from_arrays([batch[key], pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], names=[key, "w"])

    return table.select(key, "b").mapInArrow(multiply, f"{key} {table.schema[key].dataType.simpleString()}, w array<double>")


def _independent(products: np.ndarray) -> np.ndarray:
    """``t`` with ``t' products t = 1``; directions lost in rounding are left out."""
    scale = 1 / np.sqrt(np.maximum(np.diag(products), 1e-300))
    values, vectors = np.linalg.eigh(products * np.outer(scale, scale))
    kept = values > _ROUNDING * max(values.max(initial=0), 1e-300)
    return scale[:, None] * vectors[:, kept] / np.sqrt(values[kept])


def _project(entries: DataFrame, weights: DataFrame, n_variants: int, means: np.ndarray) -> DataFrame:
    """``eid, y``: each carrier's row of the matrix times the variants' ``w``."""
    joined = join_small(entries, weights, "a_id", "inner", n_variants, MAX_BROADCAST_ROWS)
    sums = [(F.sum(F.col("z") * F.get("w", k)) - float(m)) for k, m in enumerate(means)]
    return joined.groupBy("eid").agg(F.array(*sums).alias("y"))


def ancestry_components(calls: DataFrame, participants: DataFrame, components: int = 10, min_maf: float = 0.001) -> DataFrame:
    """``eid, PC1, PC2, ...`` for every participant who has not withdrawn.

    Columns have length 1 over all people and are at right angles.  They are
    ordered by the variance they explain, each within a few hundredths of the
    most that its number could.  Signs are arbitrary.  If the variants span fewer
    dimensions, the surplus columns are null.  Repeated calls change nothing.
    """
    found = carried_alleles(calls, participants)
    carried = found.carried.where(chromosome_of(F.col("a_id")).isin(*AUTOSOMES) & F.col("a_id").contains("_")).checkpoint()
    f = F.col("alleles") / F.lit(max(2.0 * found.n, 1.0))
    variants = (carried.groupBy("a_id").agg(F.sum("dosage").alias("alleles")).withColumn("f", f)
                .where((F.col("f") >= min_maf) & (F.col("f") <= 1 - min_maf))
                .select("a_id", (1 / F.sqrt(2 * F.col("f") * (1 - F.col("f")))).alias("scale"), "f").checkpoint())
    n_variants = variants.count()
    entries = (join_small(carried, variants.select("a_id", "scale"), "a_id", "inner", n_variants)
               .select("eid", "a_id", (F.col("dosage") * F.col("scale")).alias("z")).checkpoint())

    noise = [F.xxhash64("a_id", F.lit(k)) / F.lit(2.0 ** 63) for k in range(BLOCK)]
    basis = variants.select("a_id", F.array(2 * F.col("f") * F.col("scale"), *noise).alias("b")).checkpoint()  # the mean entry, then the blocks
    blocks, turns, values, weights = [range(1, BLOCK + 1)], [], np.zeros(0), None
    for number in range(MAX_ROUNDS if n_variants else 0):
        products = _inner_products(basis)
        if number:
            start = np.zeros((len(products), sum(t.shape[1] for t in turns)))  # the blocks that were multiplied ...
            image = [i for block in blocks[1:] for i in block]                 # ... and what became of them
            at = 0
            for block, turn in zip(blocks, turns):
                start[block, at:at + turn.shape[1]] = turn
                at += turn.shape[1]
            inner = start.T @ products[:, image]
            free = _independent((inner + inner.T) / 2)
            explained, axes = np.linalg.eigh(free.T @ products[np.ix_(image, image)] @ free)
            order = np.argsort(-explained)[:components]
            rise = explained[order][:len(values)] / np.maximum(values, 1e-300) - 1
            done = len(order) == len(values) and rise.max(initial=0) < SETTLED
            values, weights = explained[order], start @ free @ axes[:, order]
            if done:
                break
        turn = _independent(products[np.ix_(blocks[-1], blocks[-1])])
        if not turn.shape[1]:
            break
        turns.append(turn)
        spread = np.zeros((len(products), turn.shape[1]))
        spread[blocks[-1]] = turn
        # No person has more than one entry for each variant, so their rows need no spreading.
        people = _project(entries, _times(basis, "a_id", spread), n_variants, products[0] @ spread)
        back = (join_small(entries, people, "eid", "inner", found.n, MAX_BROADCAST_ROWS, salt_buckets=1).groupBy("a_id")
                .agg(F.array(*[F.sum(F.col("z") * F.get("y", k)) for k in range(turn.shape[1])]).alias("more")))
        basis = basis.join(back, "a_id").select("a_id", F.concat("b", "more").alias("b")).checkpoint()
        blocks.append(range(len(products), len(products) + turn.shape[1]))

    n_axes = 0 if weights is None else weights.shape[1]
    names = [f"PC{k + 1}" for k in range(components)]
    if not n_axes:
        return found.people.select("eid", *[F.lit(None).cast("double").alias(name) for name in names])
    mean = _inner_products(basis)[0] @ weights
    placed = _project(entries, _times(basis, "a_id", weights), n_variants, mean)
    nobody = F.array(*[F.lit(-float(m)) for m in mean])  # people without a common variant
    people = found.people.select("eid").join(placed, "eid", "left").select("eid", F.coalesce("y", nobody).alias("b")).checkpoint()
    lower = np.linalg.cholesky(_inner_products(people))  # removes what rounding left of lengths and angles
    exact = _times(people, "eid", np.linalg.inv(lower).T)
    return exact.select("eid", *[(F.get("w", k) if k < n_axes else F.lit(None).cast("double")).alias(name) for k, name in enumerate(names)])
