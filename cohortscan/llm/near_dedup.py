"""Near duplicates by Order MinHash and banded alignment.

Texts are compared by their runs of five words (letters and digits, ignoring
the case of A-Z), each labelled with how often it occurred before.  For each of
several hash functions a text's sketch is its three runs with the smallest
hashes, in the order of the text, so sketches agree for texts that are close by
edits and not merely by vocabulary.

Texts with the same words are one member from the start.  Members are linked if
the runs that an alignment within a band keeps in order are 0.8 or more of all
runs of both, and linked members form a class.  Any two members that share a
sketch end in one class or have been compared.  In each round one of them is
the hub that the others are compared with, the one with most links so far, since
copies can be close to their original only.  Rounds go on while they settle half
of what is open; the rest is compared in blocks of bounded size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import bytehash
from cohortscan.llm.decontamination import WORD_BYTES
from cohortscan.llm.exact_dedup import one_of_each
from cohortscan.sources import storage

RUN = 5
KEPT = 3
SKETCHES = 10
SIMILAR = 0.8
BLOCK_WORDS = 1 << 18
_FACTORS = np.random.default_rng(23).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """Hash of each run of words with its occurrence number; one run for a shorter text."""
    runs = bytehash.gram_hashes(words, min(RUN, max(1, len(words))))
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.append(True, ranked[1:] != ranked[:-1])[:len(runs)]
    if first.all():
        return runs
    places = np.arange(len(runs))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return bytehash.mix(runs + occurrence * np.uint64(0xA0761D6478BD642F))


def sketches(runs: np.ndarray) -> np.ndarray:
    """One key for each hash function."""
    ranks = runs[None, :] * _FACTORS[:, None]
    kept = np.argpartition(ranks, KEPT, axis=1)[:, :KEPT] if len(runs) > KEPT else np.tile(np.arange(len(runs)), (SKETCHES, 1))
    keys = _FACTORS.copy()
    for column in np.sort(kept, axis=1).T:
        keys = bytehash.mix(keys * np.uint64(31) + runs[column])
    return keys


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = bytehash.text_bytes(batch["text"])
        same, n_words, keys = np.zeros(len(batch), np.uint64), np.zeros(len(batch), np.int64), []
        for first, last in bytehash.blocks(offsets):
            part = offsets[first:last + 1]
            words, bounds = bytehash.word_hashes(bytehash.LOWER[data[part[0]:part[-1]]], part - part[0], WORD_BYTES)
            for i in range(last - first):
                own = words[bounds[i]:bounds[i + 1]]
                n_words[first + i] = len(own)
                if len(own):
                    same[first + i] = (own * bytehash.powers(0x9FB21C651E98DF25, len(own))).sum(dtype=np.uint64)
                    keys.append(sketches(labelled_runs(own)).view(np.int64))
        ends = np.append(0, np.cumsum(np.where(n_words > 0, SKETCHES, 0))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(same.view(np.int64)), pa.array(n_words),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
            names=["doc_id", "same", "n_words", "keys"])


def _runs_of(text: str) -> np.ndarray:
    data = bytehash.LOWER[np.frombuffer(text.encode(), np.uint8)]
    return labelled_runs(bytehash.word_hashes(data, np.array([0, len(data)]), WORD_BYTES)[0])


def alignment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the labelled runs of both texts that a banded alignment keeps in order."""
    common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = len(a) + len(b)
    if len(common) < SIMILAR * (total - len(common)):
        return len(common) / max(1, total - len(common))
    within = np.abs(at_a - at_b) <= abs(len(a) - len(b)) + (1 - SIMILAR) * max(len(a), len(b))
    at_b = at_b[within][np.argsort(at_a[within])]
    if (np.diff(at_b) > 0).all():
        kept = len(at_b)
    else:
        tails: list[int] = []  # longest rising subsequence
        for place in at_b.tolist():
            i = bisect_left(tails, place)
            tails[i:i + 1] = [place]
        kept = len(tails)
    return kept / max(1, total - kept)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, np.ndarray] = {}
    for batch in batches:
        similar = []
        for a, b, text_a, text_b in zip(*(batch[c].to_pylist() for c in ("a", "b", "text_a", "text_b"))):
            if len(known) > 64:
                known = {}
            if a not in known:
                known[a] = _runs_of(text_a)
            similar.append(alignment(known[a], _runs_of(text_b)) >= SIMILAR)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))


def link_apart(labels: np.ndarray, runs: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between texts of different ``labels`` that join all classes which any two similar texts join."""
    sizes = np.array([len(r) for r in runs])
    starts = np.cumsum(sizes) - sizes
    _, numbers, holders = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    shared = np.add.reduceat(holders[numbers] > 1, starts, dtype=np.int64)
    waiting = shared >= SIMILAR * sizes  # the others have too many runs of their own
    labels, links, following = labels.copy(), [], np.flatnonzero(waiting).tolist()
    marked = np.zeros(len(holders), bool)
    while following:
        hub = following.pop()
        apart = waiting & (labels != labels[hub])
        if not waiting[hub] or not apart.any():
            continue
        waiting[hub] = False
        own = numbers[starts[hub]:starts[hub] + sizes[hub]]
        marked[own] = True
        common = np.add.reduceat(marked[numbers], starts, dtype=np.int64)
        marked[own] = False
        for other in np.flatnonzero(apart & (common >= SIMILAR * (sizes + sizes[hub] - common))).tolist():
            if labels[other] != labels[hub] and alignment(runs[hub], runs[other]) >= SIMILAR:
                labels[labels == labels[other]] = labels[hub]
                links.append((hub, other))
                following.append(other)  # next, as it may be what the rest was copied from
    return links


def _link_block(block: pa.Table) -> pa.Table:
    members = block["member"].to_numpy()
    links = link_apart(block["label"].to_numpy(), [_runs_of(t) for t in block["text"].to_pylist()])
    a, b = members[np.array(links, np.int64).reshape(-1, 2)].T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def components(links: DataFrame) -> DataFrame:
    """``node, label`` with the smallest node of each connected component of ``links(a, b)``."""
    both = links.unionAll(links.select("b", "a")).toDF("node", "other").checkpoint()
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label")).checkpoint()
    total = None
    while total != (total := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]):
        near = (both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("upper"))
        labels = lower.join(above, "label").select("node", F.least("label", "upper").alias("label")).checkpoint()
    return labels


def _links(members: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """``a, b``: links that join all ``members(member, n_words, keys)`` which similar ones with a common sketch join."""
    spark = members.sparkSession
    hub = F.max(F.struct("links", F.xxhash64("member", "key").alias("order"), "member", "label"))
    entries = members.select("member", "n_words", F.explode("keys").alias("key"), F.col("member").alias("label"), F.lit(0).alias("links"))
    links = members.select(F.col("member").alias("a"), F.col("member").alias("b")).limit(0)
    number, before = 0, None
    while True:
        # Sketches whose members are of several classes; a former hub has met all others and is left out.
        hubs = entries.groupBy("key").agg(hub.alias("hub"), F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
        entries.join(hubs.select("key", "hub"), "key").write.parquet(f"{folder}/open-{number}")
        still = spark.read.parquet(f"{folder}/open-{number}")
        size = still.count()
        if not size or before and size > before / 2:
            break
        (still.where("label != hub.label").select(F.least("hub.member", "member").alias("a"), F.greatest("hub.member", "member").alias("b"))
         .distinct().write.parquet(f"{folder}/pairs-{number}"))
        (spark.read.parquet(f"{folder}/pairs-{number}")
         .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
         .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
         .select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a bigint, b bigint").write.parquet(f"{folder}/links/round={number}"))
        links = spark.read.parquet(f"{folder}/links").select("a", "b")
        known = components(links).withColumnRenamed("node", "member").join(
            links.select(F.explode(F.array("a", "b")).alias("member")).groupBy("member").agg(F.count("*").cast("int").alias("links")), "member")
        entries = still.where("member != hub.member").select("member", "n_words", "key").join(known, "member", "left").select(
            "member", "n_words", "key", F.coalesce("label", "member").alias("label"), F.coalesce("links", F.lit(0)).alias("links"))
        number, before = number + 1, size
    if not size:
        return links

    # Sketches with the same members count once; many members make several blocks, of which any two meet.
    groups = (still.groupBy("key").agg(F.ceil(F.sum("n_words") / BLOCK_WORDS).cast("int").alias("blocks"), F.count("*").alias("n"),
                                       F.sum(F.xxhash64("member").cast("decimal(20,0)")).alias("set"))
              .groupBy("set", "n").agg(F.min(F.struct("key", "blocks")).alias("first")).select("first.*"))
    own = F.pmod(F.xxhash64("member", F.lit(2)), F.col("blocks")).cast("int")
    met = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("own")))
    (still.join(groups, "key").withColumn("own", own).withColumn("other", F.explode(met))
     .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "member", "label")
     .join(texts.select(F.col("doc_id").alias("member"), "text"), "member")
     .groupBy("key", "i", "j").applyInArrow(_link_block, "a bigint, b bigint").write.parquet(f"{folder}/links/round={number}"))
    return spark.read.parquet(f"{folder}/links").select("a", "b")


def near_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, same_words_as`` for each row of ``documents(doc_id bigint, text)``.

    ``class_id`` is the smallest id of the document's class, its own if it has
    no near duplicate; ``same_words_as`` the smallest id among texts with the
    same words.  Texts without words, null ones too, are one class.  Repeated
    rows each get their row; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = storage.fresh_folder(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts.mapInArrow(_sketch, "doc_id bigint, same bigint, n_words bigint, keys array<bigint>").write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")

    members = sketched.groupBy("same", "n_words").agg(F.min("doc_id").alias("member"), F.first("keys").alias("keys"))
    unique = texts.where("doc_id is not null and text is not null")
    labels = components(_links(members.where("member is not null"), unique, folder)).withColumnRenamed("node", "member")
    classes = members.select("same", "n_words", "member").join(labels, "member", "left")
    return (sketched.select("doc_id", "same", "n_words").join(classes, ["same", "n_words"])
            .select("doc_id", F.coalesce("label", "member").alias("class_id"), F.col("member").alias("same_words_as")))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with its columns as they were.

    Documents without an id come after all others, by a hash of their text.
    Rows with the same id and text count as one; different texts that share an id
    are dropped together if any of them is.
    """
    documents = one_of_each(documents)
    hashed = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2) + F.lit(1 << 62)
    own = F.coalesce(F.col("doc_id").cast("bigint"), hashed)
    dropped = near_classes(documents.select(own.alias("doc_id"), "text")).where("doc_id != class_id").select(F.col("doc_id").alias("_dropped"))
    return documents.join(dropped, own == dropped["_dropped"], "left_anti")
