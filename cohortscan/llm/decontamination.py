"""Find training documents that repeat passages of benchmark items.

Texts are compared by words, ignoring the case of A-Z.  A benchmark item's
windows are its runs of 13 words; an item of fewer words is one window.
Fingerprints pick the passages worth comparing: of every six neighbouring runs
of eight words the ones with the smallest hash are kept (winnowing), on both
sides, so any shared stretch of 13 words shares a fingerprint.  Around each
shared fingerprint the 13-word windows themselves are then compared.

Fingerprints and windows of the benchmark are made in Spark tasks.  Documents are
read once, with a bit table of fixed size at hand that tells which hashes the
benchmark may have; what passes it is joined with the benchmark's windows.  A
large benchmark fills the table, so more is joined, but nothing is missed and no
text or list of it passes through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import bytehash
from cohortscan.operators.counting import join_small
from cohortscan.sources import storage

WINDOW = 13
GRAM = 8
SPREAD = WINDOW - GRAM + 1
_b = np.arange(256)
WORD_BYTES = ((_b >= 0x30) & (_b <= 0x39)) | ((_b >= 0x61) & (_b <= 0x7A)) | (_b >= 0x80)

#: Places of the bit table, as a power of two (16 MB), and of the ranges it is put together from.
TABLE_BITS, RANGE_BITS = 27, 18


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, hashes)`` of the word runs that winnowing keeps; ties all stay."""
    grams = bytehash.gram_hashes(words, GRAM)
    n_windows = max(0, len(grams) - SPREAD + 1)
    least = grams[:n_windows].copy()
    for j in range(1, SPREAD):
        np.minimum(least, grams[j:j + n_windows], out=least)
    keep = np.zeros(len(grams), bool)
    for j in range(SPREAD):
        keep[j:j + n_windows] |= grams[j:j + n_windows] == least
    at = np.flatnonzero(keep)
    return at, grams[at]


def _keys(grams: np.ndarray, size: int) -> np.ndarray:
    """Hashes of word runs that differ between sizes."""
    return bytehash.mix(grams + np.uint64(size))


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of each item, and each fingerprint with a null item."""
    for batch in batches:
        for item, text in zip(batch["item"].to_pylist(), batch["text"]):
            data, offsets = bytehash.text_bytes(pa.array([text.as_py()], pa.string()))
            words, _ = bytehash.word_hashes(bytehash.LOWER[data], offsets, WORD_BYTES)
            if not len(words):
                continue
            size = min(WINDOW, len(words))
            windows = np.unique(_keys(bytehash.gram_hashes(words, size), size))
            marks = np.unique(_keys(fingerprints(words)[1], 0)) if size == WINDOW else windows[:0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([windows, marks]).view(np.int64)), pa.array([item] * len(windows) + [None] * len(marks), pa.string()),
                 pa.array(np.full(len(windows) + len(marks), size, np.int32))], names=["window", "item", "size"])


def _pack(places: pa.Table) -> pa.Table:
    bits = np.zeros(1 << RANGE_BITS, bool)
    bits[places["place"].to_numpy() & ((1 << RANGE_BITS) - 1)] = True
    return pa.table({"range": places["range"][:1], "bits": pa.array([zlib.compress(np.packbits(bits).tobytes(), 1)], pa.binary())})


def _bit_table(windows: DataFrame, table_bits: int) -> np.ndarray:
    """One bit for each place that a hash of ``windows(window)`` has."""
    place = F.shiftrightunsigned("window", 64 - table_bits)
    ranges = (windows.select(place.alias("place")).distinct().withColumn("range", F.shiftright("place", RANGE_BITS))
              .groupBy("range").applyInArrow(_pack, "range bigint, bits binary").collect())
    size = 1 << (RANGE_BITS - 3)
    out = np.zeros(max(size, 1 << (table_bits - 3)), np.uint8)
    for r in ranges:
        out[r["range"] * size:(r["range"] + 1) * size] = np.frombuffer(zlib.decompress(r["bits"]), np.uint8)
    return out


def _in_table(table: np.ndarray, keys: np.ndarray, table_bits: int) -> np.ndarray:
    place = (keys >> np.uint64(64 - table_bits)).astype(np.int64)
    return (table[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)


def _candidates(words: np.ndarray, bounds: np.ndarray, sizes: list[int], table: np.ndarray, table_bits: int) -> Iterator[np.ndarray]:
    """Columns ``text, first word, word after the last, window hash`` of runs that may be benchmark windows."""
    for size in sizes:
        if len(words) < size:
            continue
        starts = np.arange(len(words) - size + 1)
        if size == WINDOW:
            at, marks = fingerprints(words)
            at = at[_in_table(table, _keys(marks, 0), table_bits)]
            starts = np.unique((at[:, None] - np.arange(SPREAD)).ravel())
            starts = starts[(starts >= 0) & (starts <= len(words) - size)]
        if not len(starts):
            continue
        if len(starts) * size < len(words):
            grams = bytehash.gram_hashes(words[starts[:, None] + np.arange(size)].ravel(), size)[::size]
        else:
            grams = bytehash.gram_hashes(words, size)[starts]
        keys = _keys(grams, size)
        text = np.searchsorted(bounds, starts, side="right") - 1
        kept = _in_table(table, keys, table_bits) & (starts + size <= bounds[text + 1])
        first = starts[kept] - bounds[text[kept]]
        yield np.stack([text[kept], first, first + size, keys[kept].view(np.int64)])


def _search(shared, sizes: list[int], table_bits: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytehash.text_bytes(batch["text"])
            n_words, found = np.zeros(len(batch), np.int64), [np.zeros((4, 0), np.int64)]
            for first, last in bytehash.blocks(offsets):
                part = offsets[first:last + 1]
                words, bounds = bytehash.word_hashes(bytehash.LOWER[data[part[0]:part[-1]]], part - part[0], WORD_BYTES)
                n_words[first:last] = np.diff(bounds)
                found.extend(c + np.array([[first], [0], [0], [0]]) for c in _candidates(words, bounds, sizes, shared.value, table_bits))
            text, start, end, window = np.concatenate(found, axis=1)
            order = np.argsort(text, kind="stable")
            near = pa.StructArray.from_arrays([pa.array(start[order].astype(np.int32)), pa.array(end[order].astype(np.int32)), pa.array(window[order])],
                                              names=["first", "last", "window"])
            ends = np.searchsorted(text[order], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words), pa.ListArray.from_arrays(pa.array(ends), near)], names=["doc_id", "n_words", "near"])
    return search


_JOINED_SPANS = """aggregate(parts, cast(array() as array<struct<first:int,last:int>>), (done, x) ->
    if(size(done) > 0 and x.first <= element_at(done, -1).last,
       concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
              'last', greatest(element_at(done, -1).last, x.last)))),
       concat(done, array(x))))"""


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, table_bits: int = TABLE_BITS) -> DataFrame:
    """Where each document repeats windows of benchmark items.

    Takes ``documents(doc_id, text)`` and ``benchmark(item_id, text)``; other
    columns are ignored.  Returns a row per document: ``doc_id``, ``n_words``,
    ``spans`` (first word, word after the last; overlapping ones joined) and
    ``items`` (distinct item ids as sorted strings).  Null texts have no words,
    a null item id reads as an empty string, and with an empty benchmark no
    document has a span.  Repeated documents, and those without an id, each get their row.

    ``table_bits`` (at least 18) sets the size of the bit table, not what is found.
    """
    spark = documents.sparkSession
    folder = storage.fresh_folder(spark, "decontamination")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    items.mapInArrow(_item_rows, "window bigint, item string, size int").distinct().write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # 13 at most
    shared = spark.sparkContext.broadcast(_bit_table(windows, table_bits))
    id_type = documents.select("doc_id").schema[0].dataType.simpleString()
    (documents.select("doc_id", "text")
     .mapInArrow(_search(shared, sizes, table_bits), f"doc_id {id_type}, n_words bigint, near array<struct<first:int,last:int,window:bigint>>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents"))
    read = spark.read.parquet(f"{folder}/documents")
    known = windows.where("item is not null").select("window", "item")
    hits = (join_small(read.where(F.size("near") > 0).select("row", F.inline("near")), known, "window", "inner", known.count(), max_broadcast_rows=500_000)
            .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("parts"), F.array_sort(F.collect_set("item")).alias("items"))
            .select("row", F.expr(_JOINED_SPANS).alias("spans"), "items"))
    return (read.select("row", "doc_id", "n_words").join(hits, "row", "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.expr("cast(array() as array<struct<first:int,last:int>>)")).alias("spans"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))


def contamination(documents: DataFrame, benchmark: DataFrame, table_bits: int = TABLE_BITS) -> DataFrame:
    """Judge each document: contaminated if a twentieth of its words or more lie in hits.

    Adds to :func:`benchmark_hits` ``n_hit`` (words in spans), ``n_items`` and
    ``contaminated``.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["last"] - s["first"])
    return (benchmark_hits(documents, benchmark, table_bits)
            .withColumn("n_hit", n_hit)
            .withColumn("n_items", F.size("items").cast("bigint"))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were.

    Texts are judged, not ids: rows with a repeated or null id stay or go by their own text.
    """
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = contamination(documents.select(text.alias("doc_id"), "text"), benchmark).where("contaminated").select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, text == found["_found"], "left_anti")
