"""Copies found by the tries against grouping by the text itself."""

from __future__ import annotations

import hashlib

import pytest

from cohortscan.llm import exact_dedup

ROWS = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "a "), (6, "A"), (7, "é"), (8, "é"), (9, "é"), (10, "x" * 50000), (11, "x" * 50000),
        (12, "x" * 49999 + "y"), (13, "prefix"), (14, "prefix and more"), (15, "prefix"), (16, "a"), (None, "a"), (None, "only null ids")]


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_owners(spark, small_tables, keep, best):
    table = [(r.doc_id + 100, r.text) for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    rows = ROWS + table
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    documents = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, keep_id string").repartition(5)
    got = exact_dedup.text_owners(documents, keep).collect()
    assert len(got) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_hash[r.text_sha256]
        owner = best([i for i in ids if i is not None], default=None)
        assert (r.keep_id, r.group_size, r.kept) == (owner, len(ids), r.doc_id == owner)
    kept = exact_dedup.drop_copies(documents, keep)
    assert kept.columns == documents.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted(groups)


def test_small_tries_are_sent_on(spark):
    documents = spark.range(300).selectExpr("id as doc_id", "repeat(cast(id % 7 as string), 100) as text")
    got = exact_dedup.copy_groups(documents, trie_bytes=500).collect()
    assert sorted((r.keep_id, r.group_size) for r in got) == [(i, 300 // 7 + (i < 300 % 7)) for i in range(7)]


def test_trie_splits_edges():
    trie = exact_dedup.Trie()
    texts = [b"", b"romane", b"romanus", b"romulus", b"rubens", b"ruber", b"rom", b"romanus", b"r"]
    for i, text in enumerate(texts):
        trie.insert(text, i)
    assert sorted(trie.terminals()) == sorted((t, texts.index(t), texts.count(t)) for t in set(texts))


def test_empty(spark):
    assert exact_dedup.text_owners(spark.createDataFrame([], "doc_id int, text string")).count() == 0
