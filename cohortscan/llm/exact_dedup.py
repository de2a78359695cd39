"""Exact duplicates by compressed radix tries over whole texts.

Every task first inserts its own texts into a trie, so that the copies within
a task leave it as one row with a count.  Those rows are dealt out by length
and content hash and inserted again; a trie's terminal node names the owner of
a text.  Within a partition rows come sorted by length and first bytes, that is
subtree by subtree: one subtree is in memory while the others wait in Spark's
sorter, which spills them to disk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.counting import join_small
from cohortscan.sources import storage

HEAD_BYTES = 16
ROWS_OUT = 4096


class Node:
    """An edge ``text[start:end]`` and what lies below it; terminal if ``copies``."""

    __slots__ = ("children", "copies", "end", "owner", "start", "text")

    def __init__(self, text: bytes, start: int, end: int):
        self.text, self.start, self.end = text, start, end
        self.children: dict[int, Node] = {}
        self.owner, self.copies = None, 0


def agreement(a: bytes, b: bytes, start: int, end: int) -> int:
    """The first place from ``start`` at which ``a`` and ``b`` differ, or ``end``."""
    if a[start:end] == b[start:end]:
        return end
    while end - start > 1:
        middle = (start + end) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle
    return start


class Trie:
    """A Patricia trie of byte strings with the best identifier of each."""

    def __init__(self, prefer=min):
        self.root, self.prefer, self.held = Node(b"", 0, 0), prefer, 0

    def insert(self, text: bytes, owner, copies: int = 1) -> None:
        node = self.root
        while node.end < len(text):
            at = node.end
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text, at, len(text))
                self.held += len(text) + 200
            else:
                stop = agreement(child.text, text, at, min(child.end, len(text)))
                if stop < child.end:
                    upper = node.children[text[at]] = Node(child.text, at, stop)
                    upper.children[child.text[stop]] = child
                    child.start = stop
                    child = upper
            node = child
        node.copies += copies
        if owner is not None:
            node.owner = owner if node.owner is None else self.prefer(node.owner, owner)

    def terminals(self) -> Iterator[tuple[bytes, object, int]]:
        """``(text, owner, copies)`` of every string inserted."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            waiting.extend(node.children.values())
            if node.copies:
                yield node.text[:node.end], node.owner, node.copies


def copy_groups(documents: DataFrame, keep: str = "smallest", trie_bytes: int = 32 << 20) -> DataFrame:
    """A row for each text that occurs more than once: ``text_sha256, keep_id, group_size``.

    Texts of ``documents(doc_id, text)`` are equal if their UTF-8 bytes are;
    null counts as empty.  ``keep_id`` is the ``smallest`` or ``largest`` id of
    the group, null only if all its ids are.  ``trie_bytes`` bounds the text
    that a task's first trie holds before it is sent on.
    """
    prefer = {"smallest": min, "largest": max}[keep]
    source = documents.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kind = Trie(prefer), None
        for batch in batches:
            kind = batch["doc_id"].type
            for owner, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                trie.insert(text.as_py(), owner)
                if trie.held > trie_bytes:
                    yield from rows(trie, kind)
                    trie = Trie(prefer)
        yield from rows(trie, kind)

    def rows(trie: Trie, kind) -> Iterator[pa.RecordBatch]:
        found = list(trie.terminals())
        for i in range(0, len(found), ROWS_OUT):
            texts, owners, copies = zip(*found[i:i + ROWS_OUT])
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(owners, kind), pa.array(copies, pa.int64())],
                                             names=["text", "owner", "copies"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, subtree, found, kind = Trie(prefer), None, [], None

        def groups():
            return [(hashlib.sha256(t).hexdigest(), o, n) for t, o, n in trie.terminals() if n > 1]

        def batch_of(found):
            shas, owners, copies = zip(*found)
            return pa.RecordBatch.from_arrays([pa.array(shas), pa.array(owners, kind), pa.array(copies, pa.int64())],
                                              names=["text_sha256", "keep_id", "group_size"])

        for batch in batches:
            kind = batch["owner"].type
            for text, owner, copies in zip(batch["text"], batch["owner"].to_pylist(), batch["copies"].to_pylist()):
                text = text.as_py()
                if subtree != (len(text), text[:HEAD_BYTES]):
                    found += groups()
                    trie, subtree = Trie(prefer), (len(text), text[:HEAD_BYTES])
                    if len(found) >= ROWS_OUT:
                        yield batch_of(found)
                        found = []
                trie.insert(text, owner, copies)
        found += groups()
        if found:
            yield batch_of(found)

    return (source.mapInArrow(local, f"text binary, owner {id_type}, copies bigint")
            .repartition(F.octet_length("text"), F.xxhash64("text"))
            .sortWithinPartitions(F.octet_length("text"), F.substring("text", 1, HEAD_BYTES))
            .mapInArrow(own, f"text_sha256 string, keep_id {id_type}, group_size bigint"))


def _sha256():
    return F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)


def text_owners(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``documents``.

    Rows of one group have the same ``keep_id``; ``kept`` marks the row with
    that id (each of them, should rows repeat an id).
    """
    groups = copy_groups(documents, keep)
    every = documents.select("doc_id", _sha256().alias("text_sha256")).join(groups, "text_sha256", "left")
    owner = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return every.select("doc_id", owner.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                        F.col("doc_id").eqNullSafe(owner).alias("kept"), "text_sha256")


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each pair of ``doc_id`` and text, null ids and null texts (as empty ones) included.

    Looks for repeated pairs first; without any, ``documents`` is returned as it
    is.  Which of the rows of a pair stays is open.
    """
    key = F.concat_ws(":", _sha256(), F.col("doc_id").cast("string"))
    storage.checkpoint_root(documents.sparkSession)
    repeated = documents.groupBy(key.alias("key")).count().where("count > 1").select("key").checkpoint()
    n = repeated.count()
    if not n:
        return documents
    rows = documents.select(key.alias("key"), F.struct("*").alias("row"))  # so that no column name can clash
    apart, same = (join_small(rows, repeated, "key", how, n, max_broadcast_rows=200_000) for how in ("left_anti", "left_semi"))
    return apart.unionByName(same.dropDuplicates(["key"])).select("row.*")


def drop_copies(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of each group of equal texts, with its columns as they were.

    It is one with the smallest (or largest) id; rows without an id stay only if no equal text has one.
    """
    documents = one_of_each(documents)
    groups = copy_groups(documents, keep).select(F.col("text_sha256").alias("_sha"), F.col("keep_id").alias("_keep"))
    return documents.join(groups, (_sha256() == groups["_sha"]) & ~documents["doc_id"].eqNullSafe(groups["_keep"]), "left_anti")
