"""Remove long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
somewhere else.  Anchors make this local: every string belongs to the run of
``ANCHOR`` bytes in it with the smallest hash, so equal strings have equal
anchors at the same distance from their start.

Those strings are judged in ranges of neighbouring starts.  All strings of a
range share a core, and together they cover its surroundings.  Where the
surroundings occur twice, every string of the range does; where the core occurs
once, none does.  Only ranges between the two are split, and one example of each
kind of surroundings is enough for that.  Every step is a count by key, which
Spark sums before it shuffles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import bytehash
from cohortscan.sources import storage

LENGTH = 400
ANCHOR = 200
RANGE_SIZE = 14

# Strings that start ``near`` to ``far`` bytes before their anchor.
_PLACE = ["doc_id", "at", "near", "far"]
_RANGES = "doc_id bigint, at bigint, near bigint, far bigint, core bigint, around bigint"
_OFFSET = np.uint64(0x9E3779B1)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (size - span)], values[size - span:])


def anchors(prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, near, far)`` of each anchor of one text, given its prefix hashes."""
    starts = np.arange(len(prefix) - ANCHOR)
    runs = bytehash.mix(bytehash.range_hash(prefix, starts, starts + ANCHOR))
    # The place in the lower half makes the first of equal runs the smallest.
    ranked = (runs & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    owner = (_least(ranked, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)
    at = owner[last]
    return at, at - last, at - np.append(0, last[:-1] + 1)


def _keys(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, distance: np.ndarray | int) -> np.ndarray:
    """Hashes of byte ranges together with the anchor's distance from their start."""
    return bytehash.mix(bytehash.range_hash(prefix, starts, ends) + np.asarray(distance).astype(np.uint64) * _OFFSET).view(np.int64)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = bytehash.text_bytes(batch["text"])
        found = []
        for i in np.flatnonzero(np.diff(offsets) >= LENGTH):
            prefix = bytehash.prefix_hash(data[offsets[i]:offsets[i + 1]])
            at, near, far = anchors(prefix)
            found.append((np.full(len(at), i), at, near, far, _keys(prefix, at, at + ANCHOR, 0), _keys(prefix, at - far, at - near + LENGTH, far)))
        if found:
            text, *columns = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text)), *map(pa.array, columns)],
                                             names=[*_PLACE, "core", "around"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor in ``ranges``, as rows of their own."""
    for batch in batches:
        data, offsets = bytehash.text_bytes(batch["text"])
        for i, ranges in enumerate(batch["ranges"].to_pylist()):
            at, near, far = (np.array([r[c] for r in ranges]) for c in ("at", "near", "far"))
            pieces = [data[s:e].tobytes() for s, e in zip(offsets[i] + at - far, offsets[i] + at - near + LENGTH)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(np.full(len(at), i))), *map(pa.array, (at, near, far, far)), pa.array(pieces, pa.binary())],
                                             names=[*_PLACE, "before", "piece"])


def _split(size: int):
    """Split ranges where the distance to the anchor is a multiple of ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytehash.text_bytes(batch["piece"])
            for low, high in bytehash.blocks(offsets, 1 << 20):
                prefix = bytehash.prefix_hash(data[offsets[low]:offsets[high]])
                at, near, far, before = (batch[c].to_numpy()[low:high] for c in ("at", "near", "far", "before"))
                parts = far // size - near // size + 1
                row = np.repeat(np.arange(high - low), parts)
                nearest = ((near // size)[row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * size
                farthest = np.minimum(nearest + size - 1, LENGTH - ANCHOR)
                anchor = (offsets[low:high] - offsets[low] + before)[row]
                near, far = np.maximum(near[row], nearest), np.minimum(far[row], farthest)
                core = _keys(prefix, anchor - nearest, anchor - farthest + LENGTH, nearest)
                around = _keys(prefix, anchor - far, anchor - near + LENGTH, far)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row + low)), *map(pa.array, (at[row], near, far, core, around))],
                                                 names=[*_PLACE, "core", "around"])
    return run


def _judge(ranges: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(ranges whose strings all repeat, examples of ranges of which some may)``."""
    spark = ranges.sparkSession
    ranges.write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    # All of these take their value from the same row.
    example = [F.first(c).alias(c) for c in _PLACE]
    ranges.groupBy("core", "around").agg(F.count("*").alias("n"), *example).write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    repeated = ranges.join(kinds.where("n > 1").select("core", "around"), ["core", "around"], "left_semi")
    differing = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return repeated.select(_PLACE), kinds.join(differing, "core", "left_semi").select(_PLACE)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = bytehash.text_bytes(batch["text"])
        sizes, removed, spans, digests = np.diff(offsets), [], [], []
        for i, ranges in enumerate(batch["ranges"].to_pylist()):
            change = np.zeros(sizes[i] + 1, np.int64)
            for r in ranges or ():
                change[r["first"]] += 1
                change[r["last"] + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum()))
            digests.append(hashlib.sha256(data[offsets[i]:offsets[i + 1]][~gone].tobytes()).hexdigest())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                          pa.array(digests, pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each text of ``documents(doc_id bigint, text)`` without its repeated strings.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (longest removed runs) and
    ``kept_sha256`` (checksum of the bytes that stay).  Strings never cross
    documents and are judged on the input.  Null texts are empty, ids are
    expected to be unique, rows without an id are left as they are, and other
    columns are ignored.
    """
    spark = documents.sparkSession
    folder = storage.fresh_folder(spark, "repeated-spans")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    long_texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    repeated, unclear = _judge(long_texts.mapInArrow(_find_anchors, _RANGES), f"{folder}/anchors")

    places = unclear.groupBy("doc_id").agg(F.collect_list(F.struct("at", "near", "far")).alias("ranges"))
    long_texts.join(places, "doc_id").mapInArrow(
        _cut_out, "doc_id bigint, at bigint, near bigint, far bigint, before bigint, piece binary").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    parts, unclear = _judge(pieces.mapInArrow(_split(RANGE_SIZE), _RANGES), f"{folder}/parts")

    unclear.join(pieces.select("doc_id", "at", "before", "piece"), ["doc_id", "at"]).mapInArrow(_split(1), _RANGES).drop("core").write.parquet(f"{folder}/strings")
    strings = spark.read.parquet(f"{folder}/strings")
    twice = strings.groupBy("around").agg(F.count("*").alias("n")).where("n > 1").select("around")
    single = strings.join(twice, "around", "left_semi").select(_PLACE)

    ranges = (repeated.unionAll(parts).unionAll(single).groupBy("doc_id")
              .agg(F.collect_list(F.struct((F.col("at") - F.col("far")).alias("first"), (F.col("at") - F.col("near")).alias("last"))).alias("ranges")))
    return texts.join(ranges, "doc_id", "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
