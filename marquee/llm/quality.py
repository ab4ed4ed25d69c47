"""Document quality from learned subword embeddings.

Every word, word pair and character trigram has a hashed vector. A document is
the average of its vectors, and a softmax layer turns that into the chance of
good quality. Vectors and layer are learned together by stochastic gradient
descent in NumPy on a bounded labelled sample; Spark scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import pieces
from marquee.llm.labelled import held_out, sample
from marquee.llm.subwords import WordTable, word_features
from marquee.llm.wordhash import mix

BUCKETS, SIZE = 1 << 16, 8


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Buckets of consecutive word pairs; all words that follow themselves share one."""
    out = (mix(hashes[:-1] * np.uint64(31) + hashes[1:]) % np.uint64(BUCKETS)).astype(np.int64)
    out[hashes[:-1] == hashes[1:]] = 0
    return out


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 6, rate: float = 0.3, batch: int = 32) -> dict[str, np.ndarray]:
    """Learn the feature vectors and the softmax layer; without both classes every score is the prior."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    layer = rng.normal(0, 0.1, (SIZE, 2)).astype(np.float32)
    share = float(labels.mean()) if len(labels) else 0.5
    bias = np.log(np.clip([1 - share, share], 1e-3, 1)).astype(np.float32)
    if not 0 < share < 1:
        return {"vectors": vectors * 0, "layer": layer, "bias": bias}
    found = []
    for text in texts:
        words = text.split()
        flat, begins = word_features(words, BUCKETS)
        pairs = _pairs(flat[begins].astype(np.uint64)) if len(words) > 1 else flat[:0]
        found.append(np.concatenate((flat, pairs)))
    used = np.array([k for k, x in enumerate(found) if len(x)])
    seen = np.full(BUCKETS, 1e-6, np.float32)  # sums of squared gradients, for the step size of each vector
    for _ in range(max(epochs, -(-600 * batch // max(len(used), 1)))):
        rng.shuffle(used)
        for at in range(0, len(used), batch):
            rows = used[at : at + batch]
            sizes = np.array([len(found[k]) for k in rows])
            flat = np.concatenate([found[k] for k in rows])
            mean = np.add.reduceat(vectors[flat], np.concatenate(([0], np.cumsum(sizes)[:-1]))) / sizes[:, None]
            logits = mean @ layer + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(rows)), labels[rows].astype(int)] -= 1
            back = (chance @ layer.T / sizes[:, None]).astype(np.float32)
            layer -= rate * mean.T @ chance / len(rows)
            bias -= rate * chance.mean(0)
            which, place = np.unique(flat, return_inverse=True)
            weights = np.repeat(np.arange(len(rows)), sizes)
            counts = np.bincount(place * len(rows) + weights, minlength=len(which) * len(rows))
            step = counts.reshape(len(which), len(rows)).astype(np.float32) @ back
            seen[which] += (step**2).mean(1)
            vectors[which] -= rate * step / np.sqrt(seen[which])[:, None]
    return {"vectors": vectors, "layer": layer, "bias": bias}


class Scorer:
    """Scores texts; as the model is linear in its features, each word adds one number."""

    def __init__(self, model: dict[str, np.ndarray]):
        weight = model["layer"][:, 1] - model["layer"][:, 0]
        self.shift = float(model["bias"][1] - model["bias"][0])
        self.worth = (model["vectors"] @ weight).astype(np.float64)
        self.table = WordTable(self._word_rows)

    def _word_rows(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.empty((0, 3))
        flat, begins = word_features(words, BUCKETS)
        counts = np.diff(np.append(begins, len(flat)))
        return np.column_stack((np.add.reduceat(self.worth[flat], begins), counts, flat[begins]))

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        out = np.empty(len(texts))
        for k, text in enumerate(texts):
            total = count = 0.0
            for part in _parts(text):
                words = part.split()
                if not words:
                    continue
                at = self.table.rows(words)
                rows = self.table.values[at]
                total += rows[:, 0].sum() + self.worth[_pairs(rows[:, 2].astype(np.uint64))].sum()
                count += rows[:, 1].sum() + len(words) - 1
            out[k] = self.shift + (total / count if count else 0)
        return 1 / (1 + np.exp(-np.clip(out, -60, 60)))


def _parts(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text in pieces that end at white space, to bound the memory of long texts."""
    at = 0
    while at < len(text):
        end = at + size
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[at:end]
        at = end


def score_quality(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, score): the chance of good quality for every row; a null or empty text gets the prior's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in pieces(batches):
            texts = batch.column("text").fill_null("").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scorer(texts))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def classify_quality(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> DataFrame:
    """Learn from at most ``rows`` labelled documents outside the held-out third and score all documents.

    Returns doc_id, held_out, score and predicted (1 from 0.5 up). Only texts are
    inputs of the score. A row without doc_id counts as not held out and is scored.
    """
    kept = held_out(3, 1)
    model = fit(*sample(docs.where(~kept), labels, "quality", rows))
    return score_quality(docs, model).select(
        "doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
