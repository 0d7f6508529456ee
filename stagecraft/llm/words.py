"""Hashes of the words and word sequences of many texts at once, with numpy.

A word is a run of bytes other than the ASCII white space. Its hash is a
polynomial over its bytes modulo 2**64, taken from running sums over the whole
buffer, so no Python object is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHIFTS = (np.uint64(30), np.uint64(27), np.uint64(31))
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> _SHIFTS[0])) * _MIXERS[0]
    x = (x ^ (x >> _SHIFTS[1])) * _MIXERS[1]
    return x ^ (x >> _SHIFTS[2])


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (and the end).
    Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (and in all).

    ``gaps`` tells for each of the 256 bytes whether it lies between words.
    """
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64)
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers, out=sums[1:])
    back = np.full(len(data), _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text, the ascending distinct hashes of its sequences of ``size``
    words, ASCII letters lowered. A shorter text is one sequence; one without
    words has none."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, before = find_words(data, offsets)
    words = hash_words(data, starts, ends)
    rolled = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled = mixed(rolled + words[k : k + len(rolled)] + np.uint64(k))
    sets = []
    for a, b in zip(before[:-1], before[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            short = np.zeros(1, dtype=np.uint64)
            for word in words[a:b]:
                short = mixed(short * _BASE + word)
            sets.append(short)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
