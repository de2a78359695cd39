"""Phrases that occur more often than their parts suggest.

Every word opens one window of up to five words, which ends early at a piece's
end.  Only these longest windows are counted; Spark's ROLLUP over their five
word columns then sums windows with the same first four, three, two words and
one word, which gives the count of every shorter phrase without another pass.

A first pass keeps windows short: runs of up to three words are counted by hash
in a table of fixed size, and a window also ends before a word with which its
last words cannot reach the least count, since no phrase over that place can.
Runs that share a place in the table can only make windows longer than needed,
never wrong.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.llm import bytehash
from cohortscan.operators.counting import join_small
from cohortscan.sources import storage

LONGEST = 5
#: The table counts runs of up to so many words.
COUNTED = 3
#: Places of the table, as a power of two (one bit each in the end: 32 MB), and of the ranges it is counted in.
TABLE_BITS, RANGE_BITS = 28, 16
CHUNK_BYTES = 1 << 21
COLUMNS = [f"w{i + 1}" for i in range(LONGEST)]

_breaks = np.zeros(256, bool)
_breaks[list(b".,;:!?\n\x0b\x0c\r")] = True
_spaces = np.zeros(256, bool)
_spaces[list(b" \t")] = True
_word_bytes = ~(_breaks | _spaces)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts: bytes, where each starts and ends, its hash, and whether the next one continues its piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = bytehash.LOWER[data]
        starts, ends, hashes, linked = [], [], [], []
        for first, last in bytehash.blocks(offsets):
            begin = int(offsets[first])
            own = self.data[begin:offsets[last]]
            inside = np.zeros(len(own) + 2, bool)
            inside[1:-1] = _word_bytes[own]
            text = np.zeros(len(own) + 1, bool)
            text[offsets[first:last] - begin] = True
            start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | text[:-1]))
            end = np.flatnonzero(inside[1:-1] & (~inside[2:] | text[1:])) + 1
            parted = np.append(0, np.cumsum(_breaks[own]))
            texts = np.cumsum(text)
            starts.append(start + begin)
            ends.append(end + begin)
            hashes.append(bytehash.mix(bytehash.range_hash(bytehash.prefix_hash(own), start, end)))
            linked.append(np.append((parted[end[:-1]] == parted[start[1:]]) & (texts[start[:-1]] == texts[start[1:]]), np.zeros(min(1, len(start)), bool)))
        joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        self.starts, self.ends = joined(starts, np.int64), joined(ends, np.int64)
        self.hashes, self.linked = joined(hashes, np.uint64), joined(linked, bool)

    def runs(self, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(first word, place in the table)`` of all runs of one word, two words and so on."""
        at, hashes = np.arange(len(self.hashes)), self.hashes * _FACTOR + np.uint64(seed)
        for size in range(1, COUNTED + 1):
            yield at, (bytehash.mix(hashes) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            going = self.linked[at + size - 1]
            at = at[going]
            hashes = bytehash.mix(hashes[going]) * _FACTOR + self.hashes[at + size]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of each language's texts, in chunks of whole texts."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch["text"].filter(pa.compute.equal(langs.indices, number))
            data, offsets = bytehash.text_bytes(texts)
            for first, last in bytehash.blocks(offsets, CHUNK_BYTES):
                yield lang, Words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])


def _seed(lang: str) -> int:
    return zlib.crc32(lang.encode())


def _count_runs(least: int):
    """Places met in a chunk, by range, with their counts up to ``least``: two numbers of 16 bits for each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches):
            places, counts = np.unique(np.concatenate([place for _, place in words.runs(_seed(lang))]), return_counts=True)
            ranges, first = np.unique(places >> RANGE_BITS, return_index=True)
            pairs = np.column_stack([places & ((1 << RANGE_BITS) - 1), np.minimum(counts, least)]).astype("<u2")
            ends = pa.py_buffer(np.append(first, len(places)).astype(np.int32) * 4)
            yield pa.RecordBatch.from_arrays([pa.array(ranges), pa.Array.from_buffers(pa.binary(), len(ranges), [None, ends, pa.py_buffer(pairs)])], names=["range", "met"])
    return count


def _add_ranges(least: int):
    """For each range, one bit a place: met ``least`` times or more.  Takes the rows of a range one after another."""
    def packed(number: int, totals: np.ndarray) -> pa.RecordBatch:
        bits = zlib.compress(np.packbits(totals >= least).tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([bits], pa.binary())], names=["range", "bits"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, totals = None, np.zeros(1 << RANGE_BITS, np.int64)
        for batch in batches:
            for number, met in zip(batch["range"].to_pylist(), batch["met"]):
                if number != current:
                    if current is not None:
                        yield packed(current, totals)
                    current, totals = number, np.zeros(1 << RANGE_BITS, np.int64)
                pairs = np.frombuffer(met.as_buffer(), "<u2").reshape(-1, 2)
                totals[pairs[:, 0]] += pairs[:, 1]
        if current is not None:
            yield packed(current, totals)
    return add


def _frequent_runs(texts: DataFrame, least: int) -> np.ndarray:
    """One bit for each place of the table that was met ``least`` times or more."""
    least = min(least, (1 << 16) - 1)
    ranges = (texts.mapInArrow(_count_runs(least), "range bigint, met binary").repartition("range").sortWithinPartitions("range")
              .mapInArrow(_add_ranges(least), "range bigint, bits binary").collect())
    out, size = np.zeros(1 << (TABLE_BITS - 3), np.uint8), 1 << (RANGE_BITS - 3)
    for r in ranges:
        out[r["range"] * size:(r["range"] + 1) * size] = np.frombuffer(zlib.decompress(r["bits"]), np.uint8)
    return out


def windows(words: Words, seed: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first word, length, occurrences)`` of each different window; a word too rare for any phrase has length 0."""
    n = len(words.hashes)
    may_end = np.zeros((COUNTED, n + LONGEST), bool)  # by size less one and last word: the run is frequent
    for size, (at, place) in enumerate(words.runs(seed)):
        may_end[size, at + size] = frequent[place >> 3] >> (7 - (place & 7)) & 1
    at = np.flatnonzero(may_end[0, :n])
    lengths, hashes = np.zeros(n, np.int64), np.zeros(n, np.uint64)
    hashes[at] = words.hashes[at]
    lengths[at] = 1
    for size in range(1, LONGEST):
        going = np.logical_and.reduce([may_end[other, at + size] for other in range(1, min(size + 1, COUNTED))])
        at = at[going]
        hashes[at] = bytehash.mix(hashes[at] * _FACTOR + words.hashes[at + size])
        lengths[at] += 1
    _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    return first, lengths[first], counts


def _windows_of(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches):
            first, lengths, counts = windows(words, _seed(lang), shared.value)
            valid = np.arange(LONGEST) < lengths[:, None]
            members = (first[:, None] + np.arange(LONGEST))[valid]
            _, example, number = np.unique(words.hashes[members], return_index=True, return_inverse=True)
            at = members[example]
            text = words.data.tobytes()
            different = pa.array([text[s:e].decode() for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist())], pa.string())
            numbers = np.zeros(valid.shape, np.int64)
            numbers[valid] = number
            columns = [different.take(pa.array(numbers[:, i], mask=~valid[:, i])) for i in range(LONGEST)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), *columns, pa.array(counts)], names=["lang", *COLUMNS, "n"])
    return count


def count_phrases(documents: DataFrame, least: int = 100) -> DataFrame:
    """``lang, size, phrase, n`` of all phrases of up to five words that occur ``least`` times, and all words as size 0.

    ``phrase`` is space-joined.  Null texts are empty, a null language is ``und``.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    shared = documents.sparkSession.sparkContext.broadcast(_frequent_runs(texts, least))
    longest = texts.mapInArrow(_windows_of(shared), f"lang string, {', '.join(f'{c} string' for c in COLUMNS)}, n bigint")
    words_left = F.grouping_id("lang", *COLUMNS)
    counts = longest.groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n")).rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), words_left.alias("summed"))
    size = F.lit(LONGEST) - F.bit_count("summed")
    padded = F.get(F.array(*COLUMNS), F.col("size") - 1).isNull()
    return (counts.where("lang is not null").withColumn("size", size)
            .where((F.col("size") == 0) | (~padded & (F.col("n") >= least)))
            .select("lang", "size", F.concat_ws(" ", *COLUMNS).alias("phrase"), "n"))


def collocations(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to five words in each language of ``documents(text, lang)``.

    Texts are lower-cased (A-Z only) and split at ``.,;:!?`` and line breaks; words
    are what spaces and tabs part, and phrases stay within a piece.  A phrase
    that occurs ``a >= least`` times scores ``floor(1000 * a * n / (l * r))``, where ``l`` and ``r``
    count the two parts at its weakest cut and ``n`` all words of the language.
    A phrase that occurs only within one longer phrase is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the first ``top`` of each
    language by score, count and phrase.
    """
    spark = documents.sparkSession
    folder = storage.fresh_folder(spark, "collocations")
    count_phrases(documents, least).withColumn("key", F.concat_ws("\n", "lang", "phrase")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    phrases = counts.where("size > 0").select("key", "n")
    n_phrases = phrases.count()
    words = F.split("phrase", " ")

    def joined(first, size):
        return F.concat_ws("\n", "lang", F.array_join(F.slice(words, first, size), " "))

    def counted(rows: DataFrame, part: str, name: str) -> DataFrame:
        known = phrases.select(F.col("key").alias(part), F.col("n").alias(name))
        return join_small(rows, known, part, "inner", n_phrases, max_broadcast_rows=200_000)

    candidates = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = candidates.select("lang", "size", "phrase", "key", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "key", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    total = counts.where("size = 0").select("lang", F.col("n").cast("decimal(18,0)").alias("all"))
    score = F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * `all` div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    weakest = (join_small(counted(counted(cuts, "left", "l"), "right", "r"), total, "lang", "inner", total.count(), max_broadcast_rows=200_000)
               .withColumn("score", score)
               .groupBy("lang", "phrase", "key", "a", F.col("all").cast("bigint").alias("n"))
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (candidates.where("size > 2").select("lang", "size", "phrase", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
             .select("lang", "phrase", "length", "a", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("first"))
             .select(joined(F.col("first"), F.col("length")).alias("key"), "a").distinct())
    order = (F.desc("score"), F.desc("a"), "phrase")
    best = weakest.join(inner, ["key", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    return (best.withColumn("place", F.row_number().over(share)).where(F.col("place") <= top)  # so that one task ranks a bounded number
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
