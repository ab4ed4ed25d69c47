"""Vectorised hashing of the words of many texts at once.

Texts are handled as UTF-8 bytes in NumPy: one pass finds the words (runs of
anything but space and the control characters 9 to 13), a second gives each a
64-bit hash. Long texts are cut at white space, so memory follows the segment
size and not the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 21  # bytes hashed at once
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTES = np.where(_WHITE, 0, np.arange(256) + 1).astype(np.uint64)
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_table(n: int, base: int = _BASE) -> np.ndarray:
    """The first n powers of an odd number modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        out = np.full(max(n, SEGMENT + 1), base, np.uint64)
        out[0] = 1
        have = np.multiply.accumulate(out)
        if n <= SEGMENT + 1:
            _powers[base] = have
    return have[:n]


def _segments(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces of about SEGMENT that end where a word or a text ends."""
    at, n = 0, len(data)
    while at < n:
        to = min(at + SEGMENT, n)
        if to < n:
            text_end = ends[np.searchsorted(ends, to)]
            step = 4096
            while to < text_end:
                white = np.flatnonzero(_WHITE[data[to : min(to + step, text_end)]])
                if len(white):
                    to += int(white[0])
                    break
                to = min(to + step, int(text_end))
        yield at, to
        at = to


def hash_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin.

    The second array has one entry more than there are texts. Null texts have
    no words. With lower, A to Z count as a to z.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    if raw is None or not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    table = _LOWERED if lower else _BYTES
    hashes, starts = [], []
    inverse = pow(_BASE, -1, 1 << 64)
    for a, b in _segments(data, bounds):
        values = table[data[a:b]]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begun = bounds[np.searchsorted(bounds, a) : np.searchsorted(bounds, b)] - a
        first[begun] = inside[begun]
        at = np.flatnonzero(first)
        if len(at):
            sums = np.add.reduceat(values * power_table(b - a), at)
            hashes.append(mix(sums * power_table(b - a, inverse)[at]))
            starts.append(at + a)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of so many consecutive words, by the run's first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, length):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
    return mix(out)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct word runs of each text, one after the other, and where each begins.

    A text with fewer words than the length counts as one run of all its words;
    a text without words has an empty set.
    """
    runs = hash_runs(words, length)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= length:
            one = np.sort(runs[a : b - length + 1])
            sets.append(one[np.concatenate(([True], one[1:] != one[:-1]))] if len(one) > 1 else one)
        else:
            sets.append(hash_runs(words[a:b], b - a) if b > a else words[:0])
    ends = np.cumsum([0, *map(len, sets)])
    return (np.concatenate(sets) if sets else words[:0]), ends
