"""Personal data in texts.  All addresses, numbers and disguises here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from cohortscan.llm import identifiers
from cohortscan.llm.identifiers import find, find_identifiers, find_plain, redact, redact_documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def brute(text):
    """The plain rules, pattern by pattern."""
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


@pytest.mark.parametrize("alphabet", ["ab1.@-", "0123.", "0 1-2", "+01 ().-", "a@b.1+ 23-_%é"])
def test_plain_rules_equal_their_patterns(alphabet):
    rng = random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(60)))
        assert list(find_plain(text)) == list(brute(text)), text


def test_table_texts_equal_their_patterns(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").select("text").collect()
    for text in (r.text or "" for r in rows):
        plain = [s[:3] for s in find(text) if not s[3]]
        assert plain == list(brute(text))


@pytest.mark.parametrize("kind, hidden", [
    ("email", "аnа.lee@mаil.example.com"), ("email", "ana.lee (at) mail [dot] example [dot] com"), ("email", "ana at mail dot example dot com"),
    ("email", "ana.lee at mail.example.com"), ("email", "ana{at}example.com"), ("email", "ana@example dot com"), ("email", "ana\u200b.lee@exa\u00admple.com"),
    ("email", "ａｎａ＠ｅｘａｍｐｌｅ．ｃｏｍ"), ("email", "ana arroba example punto com"), ("email", "ana dot lee at example dot com"),
    ("card", "four five three nine one four eight eight zero three four three six four six seven"),
    ("card", "４５３９１４８８０３４３６４６７"), ("card", "vier fünf drei neun 1 4 8 8 0343 6467"), ("card", "4539–1488–0343–6467"),
    ("phone", "plus one two zero two five five five zero one four three"), ("phone", "+1 two zero two 555 0143"), ("phone", "+１ (202) 555-0143"),
    ("ip", "ten.0.0.1 or 192 dot 168 dot 0 dot 1"), ("ip", "192[.]168[.]0[.]1"), ("ip", "one nine two dot one six eight dot zero dot one")])
def test_disguised_ones_are_found_at_their_place(kind, hidden):
    """Whatever stands around it, the span in the source is the disguised text itself."""
    wanted = hidden.removeprefix("ten.0.0.1 or ")
    for before, after in (("", ""), ("Write to ", " today."), ("né à… ", "\n\nund so weiter")):
        text = before + hidden + after
        got = [(k, text[s:e]) for k, s, e, disguised in find(text) if disguised]
        assert (kind, wanted) in got, got


def test_clean_texts_have_none():
    for text in ("We met at noon. At example.com you will find more.", "one two three four five", "Look at it, dot by dot, at last.", "v1.2.3",
                 "Он пришёл в 2019 году", "seven of nine", "a @ b", "sold at 3.5 percent, at home. dot com boom", "plus 3 dot 4", "£4 – £5"):
        assert find(text) == [] and redact(text) == text


def test_one_card_beside_another_number():
    """The plain rule takes both numbers for one run of digits, which no card has."""
    text = "7536784127813051 4539148803436467 x"
    assert list(find_plain(text)) == [] and find(text) == [("card", 17, 33, True)]


def test_long_runs_take_time_in_proportion():
    for text in ("a" * 400_000, "1" * 400_000, "1 " * 200_000, "a@" * 200_000, "a." * 200_000, " " * 400_000, "+1(" * 130_000, "one " * 100_000, "a at b" * 60_000, "1.1" * 100_000):
        find(text)


def test_redaction_and_overlaps():
    assert redact("mail ana@example.com, call +1 202 555 0143!") == "mail [email], call [phone]!"
    assert redact("жana@example.com at оnа@example.com.") == "ж[email] at [email]."
    assert redact(None) is None and redact("") == ""


def test_rows_and_odd_columns(spark):
    rows = [(1, None, "k"), (2, "", "k"), (3, "ana@example.com", None), (3, "ana@example.com", None), (None, "word " * 100_000 + "10.0.0.1", "k")]
    table = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    got = find_identifiers(table).collect()
    assert [(r.doc_id, [tuple(s) for s in r.spans]) for r in got] == [
        (1, []), (2, []), (3, [("email", 0, 15, False)]), (3, [("email", 0, 15, False)]), (None, [("ip", 500_000, 500_008, False)])]
    assert [tuple(r) for r in redact_documents(table).collect()][:4] == rows[:2] + [(3, "[email]", None)] * 2
    assert find_identifiers(table.limit(0)).collect() == [] and identifiers.KINDS == ("email", "ip", "card", "phone")
