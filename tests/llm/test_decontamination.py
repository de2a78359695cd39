"""Benchmark hits against a search of every window in every document."""

from __future__ import annotations

import re

import pytest

from cohortscan.llm.decontamination import benchmark_hits, contamination, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


LONG = " ".join(f"w{i}" for i in range(30))
ITEMS = [(1, LONG), (2, "Only four words here"), (3, None), (4, ""), (10, "ha " * 20), (11, " ".join(f"W{i}" for i in range(5, 25))),
         (12, "é ü ñ"), (12, "é ü ñ"), (13, " ".join(f"s{i}" for i in range(9)))]
TEXTS = [None, "", "   ", "...!", LONG, LONG.upper(), "x " * 50 + " ".join(f"w{i}" for i in range(3, 16)) + " y" * 50,
         "x " + " ".join(f"w{i}" for i in range(3, 15)) + " y", "only FOUR words, here", "ha " * 13, "ha " * 12, "ha " * 300,
         "a é-ü-ñ b", " ".join(f"s{i}" for i in range(9)), LONG + " " + "z " * 3000 + LONG, "end w29", LONG]


@pytest.fixture(scope="module")
def tables(spark):
    documents = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, items string")
    return documents, spark.createDataFrame(ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("table_bits", [27, 18])
def test_hits_match_a_search_of_every_window(tables, table_bits):
    documents, benchmark = tables
    got = {r.doc_id: r for r in benchmark_hits(documents, benchmark, table_bits).collect()}
    for i, text in enumerate(TEXTS):
        n, hit, items = brute(text, ITEMS)
        assert (got[i].n_words, sum(s.last - s.first for s in got[i].spans), got[i].items) == (n, hit, items), text


def test_table_documents_match_a_search(spark, small_tables):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()]
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(len(own) - 12):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(str(item))
    got = {r.doc_id: r for r in contamination(documents, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    for r in documents.collect():
        doc, hit, found = words(r.text), set(), set()
        for j in range(len(doc) - 12):
            if (w := tuple(doc[j:j + 13])) in windows:
                hit.update(range(j, j + 13))
                found |= windows[w]
        assert (got[r.doc_id].n_hit, got[r.doc_id].items) == (len(hit), sorted(found))


def test_decontaminate_keeps_clean_rows_as_they_are(tables):
    documents, benchmark = tables
    kept = decontaminate(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 7, 10, 15} | {
        i for i, t in enumerate(TEXTS) if (b := brute(t, ITEMS))[1] * 20 < b[0]}


def test_empty_benchmark(tables):
    documents, benchmark = tables
    assert contamination(documents, benchmark.limit(0)).where("contaminated or n_hit > 0").count() == 0
    assert contamination(documents.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("more_items", [0, 3000])
def test_repeated_and_missing_ids_keep_their_rows(spark, more_items):
    """The same rows beside a small benchmark and beside one whose hashes fill most of the bit table."""
    rows = [(7, LONG), (7, LONG), (7, "nothing here"), (None, LONG + " more"), (None, None), (8, "")]
    other = [(1000 + i, " ".join(f"o{i}-{j}x" for j in range(60))) for i in range(more_items)]
    got = contamination(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3),
                        spark.createDataFrame(ITEMS + other, "item_id bigint, text string"), table_bits=18).collect()
    key = lambda r: (r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.items, r.contaminated) for r in got), key=key) == sorted(
        [(i, *brute(t, ITEMS), brute(t, ITEMS)[1] > 0) for i, t in rows], key=key)
