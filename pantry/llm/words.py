"""Word hashing over whole Arrow columns, shared by the text operators.

A batch of texts is treated as one run of UTF-8 bytes. Each byte gets a fixed
random 64-bit value and a position weight; the prefix sums of the products give
the polynomial hash of any word by one subtraction, so no word is ever made a
Python string. Texts are worked on in spans of a few megabytes cut at white
space, which bounds memory whatever the length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPAN_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.RandomState(20240117).randint(1, 2**62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# White space is the ASCII kind only: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTER_OR_DIGIT = np.zeros(256, bool)
_LETTER_OR_DIGIT[48:58] = _LETTER_OR_DIGIT[65:91] = _LETTER_OR_DIGIT[97:123] = True
_LETTER_OR_DIGIT[128:] = True

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for n positions."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SPAN_BYTES + 4096)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        up = np.full(size, _BASE)
        down = np.full(size, inverse)
        up[0] = down[0] = 1
        _powers[:] = [np.cumprod(up), np.cumprod(down)]
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n+1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """Words of a batch in order: hash, byte range, and for text i the range first[i]:first[i+1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray, alphanumeric: bool = False) -> Words:
    """Hash the words of every text, with A-Z lower-cased.

    Words are runs without white space, or with `alphanumeric` runs of letters,
    digits and non-ASCII characters, which leaves punctuation out.
    """
    inside = _LETTER_OR_DIGIT[data] if alphanumeric else ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SPAN_BYTES, "right")))
        a, b = int(start[i]), int(end[j - 1])
        up, down = _power_tables(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_VALUES[_LOWER[data[a:b]]] * up[:b - a], out=sums[1:])
        hashes[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * down[start[i:j] - a]
        i = j
    return Words(mix(hashes), start, end, np.searchsorted(start, offsets))


def hash_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word shingles with their n+1 text offsets; a shorter text is one shingle of its words."""
    h, first = words.hashes, words.first
    count = np.diff(first)
    total = np.zeros(len(h), np.uint64)
    texts = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(h)) - first[:-1][texts]
    for k in range(n):
        if k < len(h):
            total[:len(h) - k] = mix(total[:len(h) - k] * _BASE + h[k:] + np.uint64(k + 1))
    keep = place <= np.maximum(count - n, 0)[texts]
    for i in np.flatnonzero((count > 0) & (count < n)):
        value = np.zeros(1, np.uint64)
        for k, word in enumerate(h[first[i]:first[i + 1]]):
            value = mix(value * _BASE + word + np.uint64(k + 1))
        total[first[i]] = mix(value + np.uint64(count[i]))[0]
        keep[first[i] + 1:first[i + 1]] = False
    sizes = np.where(count >= n, count - n + 1, (count > 0).astype(np.int64))
    return total[keep], np.concatenate([[0], np.cumsum(sizes)])
