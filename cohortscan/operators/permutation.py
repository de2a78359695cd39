"""How significant a scan's best result is, given how many variants were tested.

Cases and controls are relabelled many times and the scan's maximum taken each
time.  All relabellings are counted in one pass: every person carries one bit for
each, and the alleles of cases are sums over these bits.

Relabelling ``r`` puts the people in a random order and takes the first ones as
cases.  The order is a keyed permutation of their numbers, computed for each
person alone, so every relabelling has exactly as many cases as the scan and the
result depends on the seed only, not on how the data are divided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.chisq import chi2_log10_sf
from cohortscan.functions.logistic import solve
from cohortscan.operators.association import associate, maf_gate
from cohortscan.operators.counting import Cohorts, allele_dosage, join_small

RELABELLINGS = 1000
#: Rows of one variant that a task adds up.
PORTION = 100_000
_ROUNDS = 6


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def places(numbers: np.ndarray, n: int, relabellings: int, seed: int) -> np.ndarray:
    """Where each of the ``numbers`` below ``n`` comes in each random order (a column per relabelling).

    A Feistel network permutes the next larger power of four; numbers that leave
    the range go through it again until they are back.
    """
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    first_key = np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    keys = _mix(np.arange(relabellings * _ROUNDS, dtype=np.uint64) + first_key).reshape(_ROUNDS, relabellings)
    out = np.repeat(numbers.astype(np.uint64)[:, None], relabellings, axis=1).ravel()
    column = np.tile(np.arange(relabellings), len(numbers))
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for key in keys:
            left, right = right, left ^ (_mix(right + key[column[open_]]) & mask)
        out[open_] = left << half | right
        open_ = open_[out[open_] >= n]
    return out.reshape(len(numbers), relabellings)


def with_relabellings(cohorts: Cohorts, relabellings: int, seed: int) -> DataFrame:
    """``sample_id, labels``: one bit for each relabelling, set where the person is a case."""
    n, n_cases = cohorts.n_ids, cohorts.n_cases
    bucket = F.pmod(F.xxhash64("sample_id"), F.lit(4096)).alias("bucket")
    people = cohorts.members.select("sample_id", bucket)
    before = (people.groupBy("bucket").agg(F.count("*").alias("size"))
              .select("bucket", (F.sum("size").over(Window.orderBy("bucket")) - F.col("size")).alias("before")))  # 4096 rows at most
    numbered = people.join(F.broadcast(before), "bucket").select(
        "sample_id", (F.col("before") + F.row_number().over(Window.partitionBy("bucket").orderBy("sample_id")) - 1).alias("number"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                bits = np.packbits(places(part["number"].to_numpy(), n, relabellings, seed) < n_cases, axis=1)
                yield pa.RecordBatch.from_arrays([part["sample_id"], pa.array([row.tobytes() for row in bits], pa.binary())], names=["sample_id", "labels"])

    return numbered.mapInArrow(label, "sample_id string, labels binary")


def statistics(case_ac: np.ndarray, control_ac: np.ndarray, n1: np.ndarray, n0: np.ndarray) -> np.ndarray:
    """Wald statistics of allele counts; 0 where cases and controls are separated or a cohort is empty."""
    out = np.zeros(len(n1))
    with np.errstate(all="ignore"):
        n = n1 + n0
        f = (case_ac + control_ac) / (2.0 * n)
        w0, w1, w2 = n * (1 - f) ** 2, n * 2 * f * (1 - f), n * f * f
        low = np.maximum(0, n1 - w0) + np.maximum(0, n1 - w0 - w1)
        high = np.minimum(n1, w2) + np.minimum(n1, w1 + w2)
        slack = 1e-9 * np.maximum(1, high)
        usable = (n1 >= 1) & (n0 >= 1) & (case_ac > low + slack) & (case_ac < high - slack)
        rows = np.flatnonzero(usable)
        _, beta, se = solve(case_ac[rows] / (2.0 * n1[rows]), n1[rows].astype(float), control_ac[rows] / (2.0 * n0[rows]), n0[rows].astype(float))
        out[rows] = np.nan_to_num((beta / se) ** 2)
    return out


def _runs(batches: Iterator[pa.RecordBatch], rows_of: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[tuple[list, np.ndarray]]:
    """Rows of equal ``a_id``, which follow each other, added up within each batch."""
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            ids = part["a_id"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            yield ids[starts].tolist(), np.add.reduceat(rows_of(part), starts, axis=0)


def relabelled_maxima(entries: DataFrame, cohorts: Cohorts, relabellings: int) -> DataFrame:
    """``relabelling, stat``: the largest statistic over all variants of ``entries(a_id, dosage, labels, portion)``; dosage 0 is missing."""
    n1, n0 = cohorts.n_cases, cohorts.n_controls

    def cases_of(part: pa.RecordBatch) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(b"".join(part["labels"].to_pylist()), np.uint8).reshape(len(part), -1), axis=1)[:, :relabellings]
        bits = np.column_stack([bits, np.ones(len(bits), np.uint8)])  # the last column counts everyone
        dosage = part["dosage"].to_numpy().astype(np.int64)[:, None]
        return np.concatenate([bits * dosage, bits * (dosage == 0)], axis=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sums in _runs(batches, cases_of):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array([row.tobytes() for row in sums], pa.binary())], names=["a_id", "sums"])

    def test(ids_and_sums: Iterator[tuple[list, np.ndarray]]) -> Iterator[np.ndarray]:
        last, held = None, None
        for ids, sums in ids_and_sums:
            if ids[0] == last:
                sums[0] += held
            elif last is not None:
                yield held[None, :]
            last, held = ids[-1], sums[-1]
            if len(sums) > 1:
                yield sums[:-1]
        if last is not None:
            yield held[None, :]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_of = lambda part: np.frombuffer(b"".join(part["sums"].to_pylist()), np.int64).reshape(len(part), -1)
        out = np.zeros(relabellings)
        for sums in test(_runs(batches, sums_of)):
            alleles, missing = sums[:, :relabellings + 1], sums[:, relabellings + 1:]
            keys = np.stack([alleles[:, :-1], alleles[:, -1:] - alleles[:, :-1], n1 - missing[:, :-1], n0 - missing[:, -1:] + missing[:, :-1]], axis=2)
            different, which = np.unique(keys.reshape(-1, 4), axis=0, return_inverse=True)
            out = np.maximum(out, statistics(*different.T)[which.ravel()].reshape(len(sums), -1).max(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(relabellings)), pa.array(out)], names=["relabelling", "stat"])

    counted = entries.repartition("a_id", "portion").sortWithinPartitions("a_id").mapInArrow(count, "a_id string, sums binary")
    return (counted.repartition("a_id").sortWithinPartitions("a_id").mapInArrow(best, "relabelling bigint, stat double")
            .groupBy("relabelling").agg(F.max("stat").alias("stat")))


def permutation_threshold(calls: DataFrame, missing_calls: DataFrame, cohorts: Cohorts, freqs: DataFrame,
                          relabellings: int = RELABELLINGS, seed: int = 1, level: float = 0.95) -> DataFrame:
    """``observed, threshold, adjusted_p`` of the scan of ``freqs`` (one row per variant tested) between two cohorts.

    ``threshold`` is the smallest maximum that a share ``level`` of the relabelled
    scans stays within, ``adjusted_p`` the share that reaches ``observed``, the scan's own
    maximum (counting the scan itself).  Without any tested variant ``observed`` and
    ``adjusted_p`` are null.
    """
    spark = calls.sparkSession
    freqs = freqs.checkpoint()
    observed = associate(freqs).agg(F.max("log10p")).first()[0]
    rows = 2 * (F.col("FreqCases") * F.col("Ncases") + F.col("FreqControls") * F.col("Ncontrols")) + cohorts.n_ids - F.col("Ncases") - F.col("Ncontrols")
    tested = maf_gate(freqs).where("tested").select(F.col("Variant").alias("a_id"), F.ceil(rows / PORTION).alias("portions")).checkpoint()
    failed = missing_calls.where(F.col("a_id").isNotNull()).select("a_id", "sample_id", F.lit(0).alias("dosage"))
    genotypes = (join_small(allele_dosage(calls).unionByName(failed), tested, "a_id", "inner", tested.count())
                 .groupBy("a_id", "sample_id", "portions").agg(F.max("dosage").alias("dosage")))
    labels = with_relabellings(cohorts, relabellings, seed)
    entries = (join_small(genotypes, labels, "sample_id", "inner", cohorts.n_ids, max_broadcast_rows=500_000, salt_buckets=1)
               .select("a_id", "dosage", "labels", F.pmod(F.xxhash64("sample_id"), F.greatest("portions", F.lit(1))).alias("portion")))
    found = relabelled_maxima(entries, cohorts, relabellings).select(chi2_log10_sf("stat").alias("log10p")).toPandas()["log10p"]
    maxima = np.sort(np.append(found, np.zeros(relabellings - len(found))))
    threshold = float(maxima[int(np.ceil(level * relabellings)) - 1])
    adjusted = None if observed is None else float((1 + (maxima >= observed).sum()) / (relabellings + 1))
    return spark.createDataFrame([(observed, threshold, adjusted)], "observed double, threshold double, adjusted_p double")
