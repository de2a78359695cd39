"""Hashes of words and of byte ranges, computed for many texts at once.

Texts are read as the UTF-8 buffer of an Arrow column.  A prefix hash
``H(i) = sum(T[b_j] * M^j, j < i)`` modulo 2**64 gives the hash of any range
``[s, e)`` as ``(H(e) - H(s)) * M^-s``, so a pass over the bytes is enough for
all words or windows.  Work goes through the buffer in blocks of whole texts
that fit the processor's cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

_SMALL = np.arange(256, dtype=np.uint8)
LOWER = _SMALL + np.where((_SMALL >= 65) & (_SMALL <= 90), 32, 0).astype(np.uint8)
NOT_SPACE = ~((_SMALL == 32) | ((_SMALL >= 9) & (_SMALL <= 13)))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(17, (n - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string or binary column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = column.cast(wide)
    if column.null_count:
        column = column.fill_null(b"" if wide == pa.large_binary() else "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges ``(first, last)`` of texts whose bytes together stay near ``size``."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """``H(0) .. H(len(data))`` over the bytes of one block."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_MULTIPLIER, len(data)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[starts, ends)`` of the block."""
    return (prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any bits of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hash of each word, number of words before each text)`` in one block.

    ``data`` holds the block's bytes, already folded; a word is a longest run
    of bytes that ``is_word`` marks, within one text.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], ends[last] = inside[first + 1], inside[last + 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return mix(range_hash(prefix_hash(data), starts, ends)), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive words, by the run's first word."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out *= np.uint64(_MULTIPLIER)
        out += words[j:j + n]
    return mix(out)
