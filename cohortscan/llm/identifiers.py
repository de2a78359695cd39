"""Personal data in texts, also where it is disguised.

E-mail addresses, IP addresses, card numbers and phone numbers are first found
as written.  Then a chain of transducers rewrites the text: look-alike letters
become the letters they resemble, invisible characters go, spelled digits
become digits, and "(at)" or " dot " become the signs they stand for.  Each
step records where its output came from, so that what is found in the rewritten
text is reported at its place in the source, in characters.

All patterns take time in proportion to the text, however long a run of letters
or digits it holds.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
Change = tuple[int, int, str]

#: A letter and the Latin one it is drawn like (Cyrillic, then Greek).
LOOKALIKES = ("аa сc ԁd еe һh іi јj ӏl оo рp ԛq ѕs ԝw хx уy АA ВB СC ЕE НH ІI ЈJ КK МM ОO РP ЅS ТT ХX "
              "αa ιi νv οo ρp υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX").split()
#: The digits from zero to nine in English, German, Spanish and French.
DIGIT_NAMES = ("zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
               "cero uno dos tres cuatro cinco seis siete ocho nueve", "zéro un deux trois quatre cinq six sept huit neuf")
AT, DOT, PLUS = "at|arroba|arobase", "dot|punkt|punto|point", "plus|más"

_LOCAL, _LABEL = "A-Za-z0-9._%+-", "[A-Za-z0-9-]+"
_LOCAL_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DIGITS = {name: str(value) for names in DIGIT_NAMES for value, name in enumerate(names.split())}
_NAME = "|".join(sorted(_DIGITS, key=len, reverse=True))

_DOMAIN = re.compile(rf"@{_LABEL}(?:\.{_LABEL})+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}")
_CARD_IN_RUN = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_UNUSUAL = re.compile("[^\0-\x9f\xa1-\xac\xae-\u024f]|\xa0|\xad")
_INVISIBLE = re.compile("[\xad\u200b-\u200f\u2060-\u2064\ufeff]+")
_BRACKETED = re.compile(rf" {{0,3}}[\[({{<] {{0,2}}(?:(?P<at>{AT}|@)|{DOT}|\.) {{0,2}}[\])}}>] {{0,3}}", re.I)
_SPELLED = re.compile(rf"\b(?:{_NAME})\b(?:[ ,-]{{1,2}}(?:{_NAME}|[0-9]+)\b)*", re.I)
_TOKEN = re.compile(rf"{_NAME}|[0-9]+", re.I)
_SPOKEN_ADDRESS = re.compile(rf"(?<![{_LOCAL}])[{_LOCAL}]+(?: (?:{DOT}) [{_LOCAL}]+)*(?P<at> (?:{AT}) |@){_LABEL}(?:(?:\.| (?:{DOT}) ){_LABEL})+", re.I)
_SPOKEN_SIGN = re.compile(rf" (?:{AT}|{DOT}) ", re.I)
_SPOKEN_NUMBER = re.compile(rf"\b(?:{PLUS}) (?=[0-9])|(?<=[0-9]) (?:{DOT}) (?=[0-9])", re.I)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and _luhn(digits)


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of what stands in the text as written, leftmost first within each kind.

    A run that looks like an identifier but fails its test (a part above 255, a
    wrong check digit, too many digits) is passed over as a whole.
    """
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < m.start():
            free = m.end()
            yield "email", start, free
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if _is_card(m[0]):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()


class _Latin(dict):
    """Code point to code point: what an unusual character resembles, itself if nothing."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        folded = unicodedata.normalize("NFKC", char)
        value = unicodedata.decimal(char, None)
        kind = unicodedata.category(char)
        if value is not None:
            folded = str(value)
        elif kind in ("Pd", "Zs"):
            folded = "-" if kind == "Pd" else " "
        self[code] = ord(folded) if len(folded) == 1 and folded.isascii() else code
        return self[code]


_latin = _Latin({ord(pair[0]): ord(pair[1]) for pair in LOOKALIKES})


def _without_invisible(text: str) -> Iterator[Change]:
    return ((*m.span(), "") for m in _INVISIBLE.finditer(text))


def _bracketed_signs(text: str) -> Iterator[Change]:
    return ((*m.span(), "@" if m["at"] else ".") for m in _BRACKETED.finditer(text))


def _spelled_digits(text: str) -> Iterator[Change]:
    """Each digit's name becomes the digit; what parts the digits of one run goes."""
    for run in _SPELLED.finditer(text):
        done = run.start()
        for token in _TOKEN.finditer(text, *run.span()):
            if token.start() > done:
                yield done, token.start(), ""
            done = token.end()
            if token[0].lower() in _DIGITS:
                yield *token.span(), _DIGITS[token[0].lower()]


def _spoken_addresses(text: str) -> Iterator[Change]:
    """"name at host dot org".  With a plain dot ("ana.b at host.org") the name must look like one of an address."""
    for m in _SPOKEN_ADDRESS.finditer(text):
        name, host = text[m.start():m.start("at")], text[m.end("at"):m.end()]
        if " " in host or m["at"] != "@" and re.search("[0-9_%+]|[.-][A-Za-z]", name):
            for sign in _SPOKEN_SIGN.finditer(text, *m.span()):
                yield *sign.span(), "@" if sign.start() == m.start("at") else "."


def _spoken_numbers(text: str) -> Iterator[Change]:
    return ((*m.span(), "." if m[0].startswith(" ") else "+") for m in _SPOKEN_NUMBER.finditer(text))


TRANSDUCERS = (_without_invisible, _bracketed_signs, _spelled_digits, _spoken_addresses, _spoken_numbers)


def rewrite(text: str, changes: list[Change]) -> tuple[str, list[tuple[int, int, int | None]]]:
    """Apply ordered replacements.  Also returns ``(start in the new text, start, end in the old one)`` of each part;
    the end is None for parts that were copied."""
    out, parts, done, size = [], [], 0, 0
    for start, end, new in [*changes, (len(text), len(text), "")]:
        for piece, first, last in ((text[done:start], done, None), (new, start, end)):
            if piece:
                out.append(piece)
                parts.append((size, first, last))
                size += len(piece)
        done = end
    return "".join(out), parts


def _source(parts: list[tuple[int, int, int | None]], start: int, end: int) -> tuple[int, int]:
    """The range of the old text that ``[start, end)`` of the new one came from."""
    at, first, last = parts[bisect_right(parts, start, key=itemgetter(0)) - 1]
    begin = first if last is not None else first + start - at
    at, first, last = parts[bisect_right(parts, end - 1, key=itemgetter(0)) - 1]
    return begin, last if last is not None else first + end - at


def find(text: str) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, disguised)`` by kind and place; disguised ones are not within a plain one of their kind."""
    plain = list(find_plain(text))
    seen, steps = (text.translate(_latin) if _UNUSUAL.search(text) else text), []
    for transducer in TRANSDUCERS:
        if changes := list(transducer(seen)):
            seen, parts = rewrite(seen, changes)
            steps.append(parts)
    found = [("card", *m.span()) for m in _CARD_IN_RUN.finditer(seen) if _is_card(m[0])]
    if seen != text:
        found.extend(find_plain(seen))
    ends = {kind: ([0], [0]) for kind in KINDS}
    for kind, start, end in plain:
        ends[kind][0].append(start)
        ends[kind][1].append(end)
    more = set()
    for kind, start, end in found:
        for parts in reversed(steps):
            start, end = _source(parts, start, end)
        starts, stops = ends[kind]
        if end > stops[bisect_right(starts, start) - 1]:
            more.add((kind, start, end))
    return sorted([(*span, False) for span in plain] + [(*span, True) for span in more], key=lambda s: (KINDS.index(s[0]), *s[1:]))


def _find_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
    names = ("kind", "start", "end", "disguised")
    for batch in batches:
        spans = [[dict(zip(names, span)) for span in find(text.as_py() or "")] for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])


def find_identifiers(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``documents(doc_id, text)``.

    Spans are ordered by kind (``KINDS``), then place; ends are exclusive.  Null
    texts are empty and have none, repeated rows get a row each, and other
    columns are ignored.
    """
    id_type = documents.select("doc_id").schema[0].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_find_all, f"doc_id {id_type}, spans {SPANS}")


def redact(text: str | None) -> str | None:
    """The text with each identifier, disguised or not, replaced by its kind in brackets; overlapping ones by the first."""
    if text is None:
        return None
    changes, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in find(text)):
        if start >= done:
            changes.append((start, end, f"[{kind}]"))
        elif end > done:
            changes.append((done, end, ""))
        done = max(done, end)
    return rewrite(text, changes)[0]


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with :func:`redact` applied to ``text``; all rows and other columns stay as they are."""
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array([redact(t.as_py()) for t in batch["text"]], batch.schema.field(at).type))

    return documents.mapInArrow(replace, documents.schema)
