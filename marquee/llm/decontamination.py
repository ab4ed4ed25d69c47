"""Training documents that hold benchmark items, exact, edited or paraphrased.

Rare word n-grams of the items are seeds: those few items share lead from a
document to the items it may hold. Each hit is then confirmed by a local
alignment (Smith-Waterman) of the item's words with the document's words around
the seed, which tolerates changed, added and lost words.

The benchmark is a fixed set, small beside any corpus; its seeds travel to the
tasks. If it exceeds ``MAX_ITEM_WORDS`` words, it is worked off in parts, one
pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import pieces
from marquee.llm.wordhash import hash_runs, hash_words

SEED, MAX_SHARED = 3, 4
MAX_ITEM_WORDS = 2_000_000
MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in the passage.

    One row of the score matrix per item word. Within a row, gaps along the passage
    are a running maximum, so a row is a few array operations.
    """
    slope = GAP * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(0, np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP))
        row = np.maximum.accumulate(row - slope) + slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
        above = row
    return best, end


class Seeds:
    """Word n-grams that few benchmark items share, sorted by hash, with their items and places."""

    last_bits = np.uint64((1 << 22) - 1)

    def __init__(self, ids: list[int], texts: list[str | None]):
        words, bounds = hash_words(pa.array(texts, pa.string()))
        self.ids = np.array(ids, np.int64)
        self.items = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        grams = [hash_runs(w, min(SEED, max(len(w), 1))) for w in self.items]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else item
        flat = np.concatenate(grams) if grams else words
        _, which, count = np.unique(flat, return_inverse=True, return_counts=True)
        # An item whose n-grams are all common keeps its least common ones.
        rarity = count[which] if len(flat) else which
        least = np.full(len(grams), np.iinfo(np.int64).max)
        np.minimum.at(least, item, rarity)
        keep = np.flatnonzero((rarity <= MAX_SHARED) | (rarity == least[item]))
        keep = keep[np.argsort(flat[keep], kind="stable")]
        self.hashes, self.item, self.place = flat[keep], item[keep], place[keep]
        self.maybe = np.zeros(1 << 22, bool)  # by a hash's last bits: rules out nearly all others at once
        self.maybe[self.hashes & self.last_bits] = True

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position in grams, item, place in the item) of all seeds found."""
        found = np.flatnonzero(self.maybe[grams & self.last_bits])
        first = np.searchsorted(self.hashes, grams[found])
        counts = np.searchsorted(self.hashes, grams[found], "right") - first
        seed = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts - first, counts)
        return np.repeat(found, counts), self.item[seed], self.place[seed]


def matches(seeds: Seeds, words: np.ndarray, bounds: np.ndarray, percent: int) -> Iterator[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, end word) of each item found in texts laid end to end."""
    if not len(seeds.hashes) or not len(words):
        return
    wanted = {min(SEED, len(w)) for w in seeds.items if len(w)}
    at, item, place = (np.concatenate(x) for x in zip(*[seeds.hits(hash_runs(words, n)) for n in wanted], strict=True))
    if not len(at):
        return
    text = np.searchsorted(bounds, at, "right") - 1
    sizes = np.array([len(w) for w in seeds.items])
    # Hits of an item whose implied beginnings lie within half an item of each other are one passage.
    begin = at - place
    order = np.lexsort((begin, item, text))
    text, item, begin = text[order], item[order], begin[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > np.maximum(sizes[item[1:]] // 2, 4))
    starts = np.flatnonzero(fresh)
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(text)], strict=True):
        t, i, size = int(text[a]), int(item[a]), int(sizes[item[a]])
        low, high = max(int(begin[a]) - size // 2 - 2, int(bounds[t])), min(int(begin[b - 1]) + size + size // 2 + 2, int(bounds[t + 1]))
        # No alignment scores more than a match for each item word that the passage has.
        if 100 * np.isin(seeds.items[i], words[low:high]).sum() < percent * size:
            continue
        score, end = align(seeds.items[i], words[low:high])
        share = score / (MATCH * size)
        if 100 * share >= percent and share > best.get((t, i), (0,))[0]:
            best[t, i] = (share, max(low + end - size, low) - int(bounds[t]), low + end - int(bounds[t]))
    for (t, i), found in best.items():
        yield t, i, *found


def find_contamination(docs: DataFrame, benchmark: DataFrame, percent: int = 50) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word), one row per document and item that it holds.

    The score is the alignment's share of a perfect copy's, from ``percent`` up;
    the words are those of the best passage, counted from 0. Letters A to Z count as
    lower case. Null or wordless texts and items match nothing, nor do items
    without id. Repeated rows are reported repeatedly; other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    words = items.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    parts = -(-words // MAX_ITEM_WORDS) or 1
    found = [
        _find(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), percent) for part in range(parts)
    ]
    return reduce(DataFrame.unionByName, found)


def _find(docs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    rows = items.orderBy("item_id", "text").collect()
    seeds = docs.sparkSession.sparkContext.broadcast(Seeds([r.item_id for r in rows], [r.text for r in rows]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids = batch.column("doc_id")
            found = list(matches(seeds.value, *hash_words(batch.column("text")), percent))
            text, item, *rest = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(text, pa.int64())),
                    pa.array(seeds.value.ids[np.array(item, np.int64)]),
                    *(pa.array(x, kind) for x, kind in zip(rest, (pa.float64(), pa.int64(), pa.int64()), strict=True)),
                ],
                names=["doc_id", "item_id", "score", "first_word", "end_word"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, item_id long, score double, first_word long, end_word long"
    )
