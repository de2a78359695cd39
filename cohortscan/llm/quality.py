"""Text quality by compression against good and bad examples.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad, with pieces from all over each.  A text that shrinks more with the good dictionary
resembles good text.  The difference of both compressed sizes, divided by the
size without a dictionary, becomes a probability by logistic calibration.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE = 128


@dataclass
class Model:
    """Raw dictionaries, and the calibration ``1 / (1 + exp(-(weights . features)))``."""

    good: bytes
    bad: bytes
    level: int
    weights: np.ndarray


def compressors(good: bytes, bad: bytes, level: int) -> list[zstandard.ZstdCompressor]:
    """Without a dictionary, with the good one, with the bad one."""
    plain = {"level": level, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    return [zstandard.ZstdCompressor(**plain)] + [
        zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), **plain)
        for d in (good, bad)]


def features(text: bytes, by: list[zstandard.ZstdCompressor]) -> tuple[float, float, float]:
    """A constant, the normalised size difference, and how far the text shrinks by itself."""
    plain, good, bad = (len(c.compress(text)) for c in by)
    return 1.0, 10 * (bad - good) / plain, plain / (len(text) + 16)


def calibrate(rows: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    weights = np.zeros(rows.shape[1])
    ridge = 1e-2 * np.eye(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - ridge @ weights
        weights = weights + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, slope)
    return weights


def pieces(text: bytes, size: int) -> bytes:
    """About ``size`` bytes of a text: one piece from each of several equal parts, at a place chosen by hash."""
    if len(text) <= size:
        return text
    n = max(1, size // PIECE)
    bounds, length, seed = [i * len(text) // n for i in range(n + 1)], size // n, zlib.crc32(text)
    starts = [first + zlib.crc32(b"%d" % i, seed) % (last - first - length + 1) for i, (first, last) in enumerate(zip(bounds, bounds[1:]))]
    return b"\n".join(text[i:i + length] for i in starts)


def fit(documents: DataFrame, labels: DataFrame, sample: int = 3000, dictionary_bytes: int = 1 << 20, level: int = 3) -> Model:
    """Learn from the texts of ``documents(doc_id, text)`` that ``labels(doc_id, quality)`` marks 1 (good) or 0 (bad).

    About ``sample`` labelled ids of each quality are used, chosen by a hash of
    the id.  Two thirds of them fill the dictionaries, each text with an even
    share; the rest, compressed whole, calibrates.  Rows with a null are left
    out.  With only one label in the data every text scores near that label.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    drawn, room = F.lit(0), {}
    for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect():
        drawn = F.when(F.col("quality") == r.quality, int(1_000_000 * min(1, sample / r.n))).otherwise(drawn)
        room[r.quality] = max(1, dictionary_bytes * 3 // (2 * min(sample, r.n)))
    mixed = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    ids = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < drawn).distinct()
           .withColumn("held", F.row_number().over(mixed) % 3 == 1))
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces(t.encode(), room[q]) for t, q in zip(batch["text"].to_pylist(), batch["quality"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(found, pa.binary())], names=["quality", "piece"])

    parts = (texts.where("not held").select("quality", "text").mapInArrow(cut, "quality int, piece binary").distinct()
             .orderBy(F.xxhash64("piece"), "piece").collect())
    good, bad = (b"\n".join(bytes(r.piece) for r in parts if r.quality == label) or b"\n" * 16 for label in (1, 0))
    model = Model(good.ljust(16, b"\n"), bad.ljust(16, b"\n"), level, np.zeros(3))
    held = _compressed(texts.where("held"), model, "quality").toPandas().sort_values(["quality", "shift", "shrunk"])
    rows = np.column_stack([np.ones(len(held)), held["shift"], held["shrunk"]]) if len(held) else np.array([(1.0, 0.0, 0.0)])
    model.weights = calibrate(rows, held["quality"].to_numpy() if len(held) else np.array([0.5]))
    return model


def _compressed(documents: DataFrame, model: Model, kept: str) -> DataFrame:
    """Column ``kept`` and the features ``shift, shrunk`` of each whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        by = compressors(m.good, m.bad, m.level)
        for batch in batches:
            rows = np.array([features(t.as_buffer() if t.is_valid else b"", by) for t in batch["text"].cast(pa.binary())]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch[kept], pa.array(rows[:, 1]), pa.array(rows[:, 2])], names=[kept, "shift", "shrunk"])

    kind = documents.select(kept).schema[0].dataType.simpleString()
    return documents.select(kept, "text").mapInArrow(compress, f"{kept} {kind}, shift double, shrunk double")


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``documents(doc_id, text)``.

    Whole texts are compressed.  A null text counts as empty; other columns
    are ignored.
    """
    constant, shift, shrunk = (float(w) for w in model.weights)
    logit = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), constant + shift * F.col("shift") + shrunk * F.col("shrunk")))
    return (_compressed(documents, model, "doc_id").select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
