"""Token ids of a corpus in a compact table, in document order.

Each row of the table is a block of consecutive documents.  Within a block ids
are replaced by their frequency rank, and a rank is written in as few bytes as
it needs (one to four).  The byte counts lie in a stream of their own, two bits
a value, so a reader finds all values of a block with table lookups instead of
a loop.  Spark writes the table as Parquet, which commits whole tasks only.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortscan.llm import bytehash

BLOCK_TOKENS = 1 << 20
WORDS_KEPT = 1_000_000
BLOCKS = ("part int, block int, doc_ids array<bigint>, sizes array<int>, n_tokens bigint, "
          "ids_by_rank binary, control binary, data binary")
#: Byte counts of the four values that a control byte describes.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)
_together = re.compile(r"\s\s|<\|").search


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(ids by falling frequency, control bytes, data bytes)`` of unsigned 32-bit ids."""
    known, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank_of = np.empty(len(known), np.uint32)
    rank_of[order] = np.arange(len(known))
    ranks = np.zeros(-(-len(ids) // 4) * 4, np.uint32)
    ranks[:len(ids)] = rank_of[place]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = extra.reshape(-1, 4)
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    used = np.arange(4) <= extra[:, None]
    return known[order].astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(ids_by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)
    values = np.frombuffer(data, np.uint8)
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    ranks = np.zeros(len(sizes), np.uint32)
    for byte in range(4):
        has = np.flatnonzero(sizes > byte)
        ranks[has] |= values[starts[has] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(ids_by_rank, "<u4")[ranks[:n]]


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins across a single space or line end between
    other characters, so those texts are the sum of their words.  Texts with
    neighbouring white space or control strings are encoded as they are.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.line_end = self._ids("\n")
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        ids = self._ids("\n".join(words) + "\n")
        ends = np.flatnonzero(ids == self.line_end[0])
        if len(ends) != len(words) or len(self.line_end) != 1:
            self.words.update((w, self._ids(w).tobytes()) for w in words)
            return
        starts = np.append(0, ends[:-1] + 1)
        raw = ids.tobytes()
        self.words.update((w, raw[4 * s:4 * e]) for w, s, e in zip(words, starts.tolist(), ends.tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.words) > WORDS_KEPT:
            self.words = {"\n": self.line_end.tobytes()}
        self.words.setdefault("\n", self.line_end.tobytes())
        parts: list[list[str] | None] = []
        for text in texts:
            parts.append(None if _together(text) else text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0") if "\0" not in text else None)
        missing = {w for p in parts if p for w in p}.difference(self.words)
        missing.discard("")
        if missing:
            self._learn(list(missing))
        self.words.setdefault("", b"")
        word = self.words.__getitem__
        return [self._ids(t).tobytes() if p is None else b"".join(map(word, p)) for t, p in zip(texts, parts)]


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(definition)


def write_tokens(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Encode ``documents(doc_id, text)`` in ascending id order and write the blocks to ``folder``.

    ``end_id`` follows each document; a null text counts as empty and a row
    repeated is written each time.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], np.uint32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = word_encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, coded, held = [], [], 0

        def packed():
            ids = np.frombuffer(b"".join(coded), np.uint32)
            row = [part, block, doc_ids, [len(c) // 4 for c in coded], len(ids), *pack(ids)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(),
                                                       pa.binary(), pa.binary(), pa.binary()))],
                names=["part", "block", "doc_ids", "sizes", "n_tokens", "ids_by_rank", "control", "data"])

        for batch in batches:
            offsets = bytehash.text_bytes(batch["text"])[1]
            for first, last in bytehash.blocks(offsets, 1 << 20):
                texts = [t or "" for t in batch["text"].slice(first, last - first).to_pylist()]
                for doc_id, ids in zip(batch["doc_id"].slice(first, last - first).to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_TOKENS:
                        yield packed()
                        doc_ids, coded, held, block = [], [], 0, block + 1
        if doc_ids:
            yield packed()

    (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCKS).write.parquet(folder))


def read_tokens(spark, folder: str) -> DataFrame:
    """The stored documents: ``doc_id, start, n_tokens, ids binary`` (little-endian 32-bit ids).

    ``start`` counts the ids of all documents before this one.  It is summed
    over blocks, of which there is one for a million ids.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = unpack(row["ids_by_rank"], row["control"], row["data"], row["n_tokens"]).tobytes()
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                     pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(starts, ["part", "block"])
            .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
