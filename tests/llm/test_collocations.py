"""Phrase counts and scores against plain counting with Python integers."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cohortscan.llm.collocations import collocations, count_phrases


def brute(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = {(p[i:i + k], a) for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        scored = []
        for p, a in candidates.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if (p, a) not in within:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, size int").repartition(3)


@pytest.mark.parametrize("least, top", [(1, 10_000), (2, 10_000), (3, 7), (20, 50)])
def test_phrases_equal_plain_counting(spark, least, top):
    rng = random.Random(least)
    words = ["a", "B", "b", "c", "dé", "é", "Ü", "x-y", "0"]
    rows = [("".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t", "  ", ". ", ",", "\n", "! ?"]) for _ in range(rng.randrange(60))), rng.choice(["en", "de", "und", None]))
            for _ in range(60)]
    rows += [(None, "en"), ("", "fr"), ("...", "fr"), ("ha " * 300, "en"), ("one", "es"), rows[0], rows[0]]
    assert sorted(map(tuple, collocations(table(spark, rows), least, top).collect())) == brute(rows, least, top)


def test_table_phrases_equal_plain_counting(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = sorted(map(tuple, collocations(documents, 20).collect()))
    assert got and got == brute([(r.text, r.lang) for r in documents.collect()], 20, 2000)


def test_texts_do_not_run_into_each_other(spark):
    got = count_phrases(table(spark, [("a b", "en"), ("c d", "en"), ("ab", "en"), ("c", "en"), ("", "en")]).coalesce(1), 1).collect()
    assert {(r["phrase"], r["n"]) for r in got if r["size"] > 0} == {("a", 1), ("b", 1), ("c", 2), ("d", 1), ("ab", 1), ("a b", 1), ("c d", 1)}
    assert [r["n"] for r in got if r["size"] == 0] == [6]


def test_products_beyond_64_bits(spark):
    """Made-up counts as of a very large corpus: 1000 * a * n has 24 digits."""
    row = spark.sql("""select cast(1000 as decimal(4,0)) * cast(900000000001 as decimal(16,0)) * cast(1700000000003 as decimal(18,0))
                       div (cast(900000000007 as decimal(18,0)) * cast(900000000011 as decimal(18,0))) as score""").first()
    assert row["score"] == 1000 * 900000000001 * 1700000000003 // (900000000007 * 900000000011)


def test_empty_tables_and_long_texts(spark):
    assert collocations(table(spark, [("x", "en")]).limit(0)).collect() == []
    row, = collocations(table(spark, [("new york city hall " * 50_000, None)])).limit(1).collect()
    assert row["lang"] == "und" and row["n"] == 200_000
