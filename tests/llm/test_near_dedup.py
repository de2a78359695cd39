"""Near-duplicate classes against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cohortscan.llm import near_dedup


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def copy_of(words, edits, random):
    words = list(words)
    for _ in range(edits):
        words[random.randrange(len(words))] = f"new{random.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def made(spark):
    """Made-up texts: families of copies with a few words changed, and texts that only share a passage."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    rows, families = [], []
    passage = " ".join(word() for _ in range(40))
    for size in (2, 2, 3, 30, 150):
        base = [word() for _ in range(300)]
        families.append(range(len(rows), len(rows) + size))
        rows += [copy_of(base, 0 if i == 0 else 2, rng) for i in range(size)]
    lone = range(len(rows), len(rows) + 200)
    rows += [passage + " " + " ".join(word() for _ in range(100)) for _ in lone]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string"), families, lone


def test_families_are_classes(made):
    documents, families, lone = made
    got = {r.doc_id: r.class_id for r in near_dedup.near_classes(documents).collect()}
    for family in families:
        assert {got[i] for i in family} == {family[0]}
    assert all(got[i] == i for i in lone)


@pytest.mark.parametrize("block_words", [near_dedup.BLOCK_WORDS, 9000])
def test_copies_similar_only_to_their_original(spark, monkeypatch, block_words):
    """Made-up copies, each with other words changed, so that two copies are less similar than the limit."""
    monkeypatch.setattr(near_dedup, "BLOCK_WORDS", block_words)
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    rows = [" ".join(base)]
    for i in range(400):
        words = list(base)
        for place in range(4):
            words[20 + 70 * place + rng.randrange(50)] = f"new{i}x{place}"
        rows.append(" ".join(words))
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    original, sets = runs(rows[0]), [runs(r) for r in rows[1:]]
    assert all(len(s & original) >= 0.8 * len(s | original) for s in sets)
    assert sum(len(a & b) >= 0.8 * len(a | b) for a, b in zip(sets, sets[1:])) < 100
    got = near_dedup.near_classes(documents).collect()
    assert sum(r.class_id != 0 for r in got) <= 4  # a copy can share no sketch with any other


def test_blocks_join_what_all_pairs_join():
    """Made-up runs: chains of texts that are similar to their neighbours only."""
    rng = np.random.default_rng(4)
    texts = [np.arange(i * 9, i * 9 + 100, dtype=np.uint64) + np.uint64(10_000 * chain) for chain in range(4) for i in range(12)]
    texts = [texts[i] for i in rng.permutation(len(texts))]
    links = near_dedup.link_apart(np.arange(len(texts)), texts)
    assert len(links) == 4 * 11 and all(near_dedup.alignment(texts[a], texts[b]) >= near_dedup.SIMILAR for a, b in links)


def test_table_links_survive(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = {r.doc_id: r.class_id for r in near_dedup.near_classes(documents).collect()}
    sets, holders = {r.doc_id: runs(r.text) for r in documents.collect()}, {}
    for i, own in sets.items():
        for run in own:
            holders.setdefault(run, []).append(i)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    similar = [(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    lost = [(a, b) for a, b in similar if got[a] != got[b]]
    assert len(similar) > 20 and len(lost) <= 0.01 * len(similar), (lost, len(similar))


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "!?"), (4, "one two"), (5, "One, TWO!"), (6, "two one"), (7, "ha " * 9000), (8, "ha " * 8900), (None, "alone"),
            (None, "one two"), (9, "x")]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, class_id int")
    got = near_dedup.near_classes(documents).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got if r.doc_id} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9}
    kept = near_dedup.drop_near_copies(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} >= {1, 4, 6, 7, 9}
    assert near_dedup.near_classes(documents.limit(0)).count() == 0
