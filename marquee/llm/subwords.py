"""Hashed word and character features, computed once per distinct word and worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from marquee.llm.wordhash import mix, power_table

CACHED_WORDS = 400_000


class WordCache(dict):
    """Values of words, computed at first use; it starts anew when it is full.

    Text repeats its words, so most look-ups find a value. Words of over 200
    bytes are computed each time.
    """

    def __init__(self, compute: Callable[[bytes | str], object], limit: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: bytes | str) -> object:
        value = self.compute(word)
        if len(word) <= 200:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def word_features(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each word and of its character trigrams, and where each word's begin.

    Trigrams see the word between angle brackets, so beginnings and ends differ.
    """
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 2) - lengths - 2
    place = np.arange(len(data)) - np.repeat(starts, lengths + 2)
    whole = np.add.reduceat(data * power_table(int(lengths.max()) + 2)[place], starts)
    three = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    begins = np.cumsum(lengths + 1) - lengths - 1
    flat = np.empty(int(lengths.sum()) + len(words), np.uint64)
    other = np.ones(len(flat), bool)
    other[begins] = False
    flat[begins] = whole
    flat[other] = three[(place < np.repeat(lengths, lengths + 2))[:-2]]
    return (mix(flat) % np.uint64(buckets)).astype(np.int64), begins


class WordTable:
    """Rows of numbers for words, computed in bulk for those not seen yet.

    ``compute`` turns a list of words into a matrix with a row for each. When
    more than ``limit`` words are held, the table starts anew.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = CACHED_WORDS):
        self.compute, self.limit = compute, limit
        self.index: dict[bytes, int] = {}
        self.values: np.ndarray | None = None

    def rows(self, words: list[bytes]) -> np.ndarray:
        """The row number of each word in ``values``; valid until the next call."""
        fresh = [w for w in dict.fromkeys(words) if w not in self.index]
        if fresh or self.values is None:
            if len(self.index) + len(fresh) > self.limit:
                self.index, fresh = {}, list(dict.fromkeys(words))
            start, made = len(self.index), self.compute(fresh)
            if self.values is None or start + len(fresh) > len(self.values):
                grown = np.empty((max(2 * (start + len(fresh)), 1024), made.shape[1]), made.dtype)
                if start:
                    grown[:start] = self.values[:start]
                self.values = grown
            self.values[start : start + len(fresh)] = made
            self.index.update(zip(fresh, range(start, start + len(fresh)), strict=True))
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
