"""SentencePiece BPE encoding with merge-dropout, and decoding.

Encoding joins neighbouring symbols of a word, best-scored pair first and the
leftmost of equals, until no pair is a piece of the vocabulary.  With dropout
each candidate pair is skipped if a hash of the seed, the document's id, the
place in the text and the pair falls below the dropout rate.  The same text
thus gets other pieces in each epoch (seed), the same ones whenever a task is
repeated, and always decodes to itself.

Short words of many texts are joined together, one merge in every word at a
time; long ones keep a heap of candidates.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import bytehash

MARK = "▁"
NONE = np.iinfo(np.int64).max
UNKNOWN, GONE = -1, -2
LONG = 32
BLOCK_BYTES = 1 << 18


@dataclass
class Pieces:
    """Vocabulary tables: merges as levels of hash slots, characters and bytes as piece ids."""

    slots: list[tuple[np.ndarray, np.ndarray]]
    characters: np.ndarray
    first_byte: int
    blob: np.ndarray
    bounds: np.ndarray


SLOT_BITS = 19


def _slot(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pair = (left.astype(np.int64) << 20) | right
    return pair, ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def load_pieces(path: str) -> Pieces:
    """Read the vocabulary of a SentencePiece BPE model that falls back to bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(len(names))]
    ids = {name: i for i, name in enumerate(names) if plain[i]}
    ranks = np.unique([-model.get_score(i) for i in range(len(names))], return_inverse=True)[1]
    merges = [(ids[name[:k]], ids[name[k:]], (int(ranks[i]) << 32) | i)
              for name, i in ids.items() for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids]
    left, right, values = np.array(merges, np.int64).T
    slots = []
    while len(left):  # pairs that meet in a slot go to the next level
        pairs, at = _slot(left, right)
        keys, kept = np.full(1 << SLOT_BITS, -1, np.int64), np.full(1 << SLOT_BITS, NONE, np.int64)
        keys[at], kept[at] = pairs, values
        slots.append((keys, kept))
        rest = keys[at] != pairs
        left, right, values = left[rest], right[rest], values[rest]
    characters = np.full(0x110000, UNKNOWN, np.int32)
    for name, i in ids.items():
        if len(name) == 1:
            characters[ord(name)] = i
    characters[32], characters[ord(MARK)] = ids[MARK], UNKNOWN  # a mark in the text itself is spelled in bytes
    first_byte = next(i for i in range(len(names)) if model.is_byte(i))
    spelled = [bytes([i - first_byte]) if model.is_byte(i) else name.replace(MARK, " ").encode() if plain[i] else b""
               for i, name in enumerate(names)]
    return Pieces(slots, characters, first_byte, np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]))


def candidates(pieces: Pieces, left: np.ndarray, right: np.ndarray, place: np.ndarray, rate: float) -> np.ndarray:
    """Priority and joined piece of each pair of symbols; ``NONE`` if there is none or it is skipped.

    ``place`` is a hash of the document, the seed and the left symbol's place.
    """
    valid = (left >= 0) & (right >= 0)
    pair, at = _slot(np.where(valid, left, 0), np.where(valid, right, 0))
    out = np.full(left.shape, NONE, np.int64)
    for keys, values in pieces.slots:
        found = keys[at] == pair
        out[found] = values[at[found]]
    out[~valid] = NONE
    if rate > 0:
        some = out != NONE
        chance = bytehash.mix(place[some] + pair[some].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        out[some] = np.where(chance >> np.uint64(11) < np.uint64(int(rate * (1 << 53))), NONE, out[some])
    return out


def _merge_short(pieces: Pieces, symbols: np.ndarray, place: np.ndarray, rate: float) -> None:
    """Join the symbols of each row (one word a row, ``GONE`` at its end) in place."""
    n, width = symbols.shape
    column = np.arange(width, dtype=np.int64) << 20
    agenda = np.full((n, width), NONE, np.int64)
    agenda[:, :-1] = candidates(pieces, symbols[:, :-1], symbols[:, 1:], place[:, :-1], rate)
    agenda[agenda != NONE] += np.broadcast_to(column, agenda.shape)[agenda != NONE]
    flat, keys, todo = symbols.reshape(-1), place.reshape(-1), agenda.reshape(-1)
    after = np.tile(np.arange(1, width + 1), (n, 1)).reshape(-1)
    before = np.tile(np.arange(-1, width - 1), (n, 1)).reshape(-1)
    rows = np.arange(n)
    while len(rows):
        best = agenda[rows].min(axis=1)
        rows, best = rows[best != NONE], best[best != NONE]
        base, at = rows * width, (best >> 20) & 0xFFF
        here, gone = base + at, base + after[base + at]
        flat[here], flat[gone], todo[gone] = best & 0xFFFFF, GONE, NONE
        following, previous = after[gone], before[here]
        after[here] = following
        inner = following < width
        before[(base + following)[inner]] = at[inner]
        todo[here] = NONE
        for has, a, b, where in ((inner, here, base + following, at), (previous >= 0, base + previous, here, previous)):
            a, b, where = a[has], b[has], where[has]
            fresh = candidates(pieces, flat[a], flat[b], keys[a], rate)
            todo[a] = np.where(fresh == NONE, NONE, fresh + (where << 20))


def _merge_long(pieces: Pieces, symbols: np.ndarray, place: np.ndarray, rate: float) -> None:
    """The same for one word of any length, in place."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    first = candidates(pieces, symbols[:-1], symbols[1:], place[:-1], rate).tolist()
    agenda = [(value >> 32, i, int(symbols[i]), int(symbols[i + 1]), value & 0xFFFFF) for i, value in enumerate(first) if value != NONE]
    heapq.heapify(agenda)
    while agenda:
        _, i, left, right, joined = heapq.heappop(agenda)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue
        symbols[i], symbols[j], after[i] = joined, GONE, after[j]
        if after[j] < n:
            before[after[j]] = i
        for a, b in ((i, after[i]), (before[i], i)):
            if a >= 0 and b < n:
                value = int(candidates(pieces, symbols[a:a + 1], symbols[b:b + 1], place[a:a + 1], rate)[0])
                if value != NONE:
                    heapq.heappush(agenda, (value >> 32, a, int(symbols[a]), int(symbols[b]), value & 0xFFFFF))


def encode_block(pieces: Pieces, texts: list[str], keys: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """``(piece ids of all texts, bounds of each text in them)``; ``keys`` are hashes of document and seed."""
    codes = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([0, *(len(t) + 1 if t else 0 for t in texts)])
    if not len(codes):
        return np.zeros(0, np.int32), ends
    symbols = pieces.characters[codes]
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends))
    place = bytehash.mix(keys[text_of] + (np.arange(len(codes)) - ends[text_of]).astype(np.uint64)) if rate > 0 else np.zeros(len(codes), np.uint64)
    space = codes == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    begins = np.flatnonzero(begins)
    sizes = np.diff(np.append(begins, len(codes)))
    least = 1
    for width in (4, 6, 8, 11, 16, LONG):
        of_width = (sizes > least) & (sizes <= width)
        where, size, least = begins[of_width], sizes[of_width], width
        if len(where):
            at = where[:, None] + np.arange(width)
            inside = np.arange(width) < size[:, None]
            at[~inside] = 0
            words = np.where(inside, symbols[at], GONE)
            _merge_short(pieces, words, place[at], rate)
            symbols[at[inside]] = words[inside]
    for i in np.flatnonzero(sizes > LONG):
        part = slice(begins[i], begins[i] + sizes[i])
        _merge_long(pieces, symbols[part], place[part], rate)
    left = np.flatnonzero(symbols != GONE)
    bounds = np.searchsorted(left, ends)
    out = symbols[left]
    unknown = np.flatnonzero(out == UNKNOWN)
    if len(unknown):
        spelled = [chr(c).encode() for c in codes[left[unknown]].tolist()]
        repeats = np.ones(len(out), np.int64)
        repeats[unknown] = [len(b) for b in spelled]
        bounds = np.append(0, np.cumsum(repeats))[bounds]
        out = np.repeat(out, repeats)
        out[out == UNKNOWN] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32) + pieces.first_byte
    return out, bounds


def decode_block(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(UTF-8 bytes, bounds of each text)`` of piece ids; the space before a text's first word goes."""
    starts, sizes = pieces.bounds[ids], np.diff(pieces.bounds)[ids]
    ends = np.append(0, np.cumsum(sizes))
    out = pieces.blob[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    cuts = ends[bounds]
    led = np.flatnonzero(cuts[1:] > cuts[:-1])
    led = led[out[cuts[led]] == 32]
    keep = np.ones(len(out), bool)
    keep[cuts[led]] = False
    less = np.zeros(len(cuts), np.int64)
    less[led + 1] = 1
    return out[keep], cuts - np.cumsum(less)


def encoder(spark, model_path: str, dropout: float, seed: int):
    """A column function ``(doc_id, text) -> array<int>`` of piece ids."""
    shared = spark.sparkContext.broadcast(load_pieces(model_path))

    @F.arrow_udf("array<int>")
    def encode(keys: pa.Array, texts: pa.Array) -> pa.Array:
        hashed = keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        offsets = bytehash.text_bytes(texts)[1]
        found, sizes = [np.zeros(0, np.int32)], []
        for first, last in bytehash.blocks(offsets, BLOCK_BYTES):
            part = [t or "" for t in texts.slice(first, last - first).to_pylist()]
            ids, bounds = encode_block(shared.value, part, hashed[first:last], dropout)
            found.append(ids)
            sizes.append(np.diff(bounds))
        ends = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found), pa.int32()),
                                        mask=texts.is_null() if texts.null_count else None)

    return lambda doc_id, text: encode(F.xxhash64(doc_id, F.lit(seed)), text)


def decoder(spark, model_path: str):
    """A column function ``array<int> -> string``, the inverse of :func:`encoder`."""
    shared = spark.sparkContext.broadcast(load_pieces(model_path))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        ids, bounds = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
        texts = []
        for first, last in bytehash.blocks(bounds, BLOCK_BYTES):
            part = bounds[first:last + 1]
            data, cuts = decode_block(shared.value, ids[part[0]:part[-1]], part - part[0])
            texts.append(pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)))
        whole = pa.concat_arrays(texts) if texts else pa.array([], pa.string())
        return pc.if_else(lists.is_valid(), whole, None) if lists.null_count else whole

    return decode


def encode_documents(documents: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``doc_id, pieces, n_pieces, lossless`` for each row of ``documents(doc_id, text)``.

    ``pieces`` are the ids of a sampled segmentation and ``lossless`` says that
    they decode to the text.  A null text has null in all three, an empty one
    no pieces.  Other columns are ignored.
    """
    spark = documents.sparkSession
    encode, decode = encoder(spark, model_path, dropout, seed), decoder(spark, model_path)
    return (documents.select("doc_id", "text", encode(F.col("doc_id"), F.col("text")).alias("pieces"))
            .select("doc_id", "pieces", F.when(F.col("pieces").isNotNull(), F.size("pieces")).alias("n_pieces"),
                    (decode("pieces") == F.col("text")).alias("lossless")))
