"""Word shingles of whole Arrow batches as 64-bit hashes, computed with array arithmetic."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Multipliers (odd) of the word hash and of the five places in a shingle.
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
PLACES = np.array(
    [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
    dtype=np.uint64,
)
IS_GAP = np.zeros(256, dtype=bool)
IS_GAP[[9, 10, 11, 12, 13, 32]] = True
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z
BYTE_CODES[IS_GAP] = 0


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All text bytes of a string column and the offset of each row; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-cased word and the position of each row's first word.

    Words are runs of bytes other than space and the controls from tab to carriage return;
    only A-Z are lower-cased. The second array has one entry more than there are rows.
    """
    word = ~IS_GAP[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    # a word also ends where its row ends, though the next row may start without a gap
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    starts[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    room = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(int(BYTE_BASE), room)[: len(data)], out=sums[1:])
    # dividing by the first byte's power makes the hash independent of the word's position
    return mix((sums[end] - sums[begin]) * powers(int(BYTE_BASE_INVERSE), room)[begin]), np.searchsorted(begin, offsets)


def shingle_rows(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    data, offsets = utf8_buffers(column)
    words, first = word_hashes(data, offsets)
    places = PLACES[:size]
    rolled = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled += words[k : k + len(rolled)] * places[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            # the length keeps a short sequence apart from any full shingle
            out.append(mix((words[a:b] * places[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
