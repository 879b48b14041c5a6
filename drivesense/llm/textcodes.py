"""Words of Arrow text columns as 64-bit codes, computed on whole batches.

A batch's UTF-8 bytes stay where Arrow put them. Word limits come from a table
of the bytes that belong to words, and a word's code is a polynomial hash taken
from prefix sums, so no step runs per word in Python.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; the temporary arrays take 24 times this.
PIECE = 1 << 19
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def _all_but(excluded) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


#: Words are runs of anything but white space (space, tab to carriage return).
SPACED = _all_but([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
LETTERS_DIGITS = _all_but([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: "Words" are lines.
LINES = _all_but([0x0A])


@functools.lru_cache(maxsize=None)
def _byte_codes(seed: int, fold: bool) -> np.ndarray:
    codes = np.random.Generator(np.random.PCG64(seed)).integers(1, MASK, 256, dtype=np.uint64)
    if fold:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


@functools.lru_cache(maxsize=2)
def powers_of_base(count: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(count, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the limits of its n texts in them (n + 1 offsets).

    A null counts as an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, limits, data = column.buffers()
    limits = np.frombuffer(limits, np.int64 if wide else np.int32)
    limits = limits[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[limits[0]:limits[-1]], limits - limits[0]


def find_words(data: np.ndarray, limits: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (n + 1)."""
    inside = word_bytes[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edge = np.unique(limits[(limits > 0) & (limits < len(data))])
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, limits)


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1, fold: bool = True) -> np.ndarray:
    """A 64-bit code for each span of bytes; ``fold`` takes A-Z as a-z."""
    codes, (powers, inverse) = _byte_codes(seed, fold), powers_of_base()
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = int(np.searchsorted(ends, low + PIECE, "right"))
        if j <= i:  # one span longer than a piece
            total = 0
            for at in range(low, int(ends[i]), PIECE):
                piece = data[at:min(at + PIECE, int(ends[i]))]
                part = int(np.sum(codes[piece] * powers[:len(piece)], dtype=np.uint64))
                total = (total + part * pow(BASE, at - low, 1 << 64)) & MASK
            out[i] = total
            i += 1
            continue
        piece = data[low:int(ends[j - 1])]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(codes[piece] * powers[:len(piece)], out=sums[1:])
        first = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[first]) * inverse[first]
        i = j
    return scramble(out)


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for every run of ``length`` neighbouring codes (len - length + 1 of them)."""
    count = max(0, len(codes) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        out = scramble(out + codes[k:k + count]) if k else codes[:count].copy()
        out *= np.uint64(BASE)
    return scramble(out)
