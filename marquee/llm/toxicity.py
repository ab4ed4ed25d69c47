"""Toxic text found by a bidirectional gated recurrent network with attention.

A word enters as the mean of the learned vectors of the word itself and of its
character trigrams. Two recurrent passes read a window of words from both ends,
attention weighs their states, and a logistic unit scores the pooled state.
Every text is read in overlapping windows and scored by its worst one.

The network is trained in NumPy on a bounded labelled sample. As its inputs
depend on the word alone, their share of all gates is computed once per
distinct word; only the recurrence runs for every position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.batches import pieces
from marquee.llm.labelled import held_out, sample
from marquee.llm.subwords import WordTable, word_features

WINDOW, STEP = 64, 52
BUCKETS, SIZE, HIDDEN = 1 << 15, 12, 8
WARM_UP = 150
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
Model = dict[str, np.ndarray]


def split_words(text: bytes) -> list[bytes]:
    """Lower-case runs of letters, digits and bytes beyond ASCII."""
    return text.translate(_LETTERS).split()


def windows(n: int) -> np.ndarray:
    """Where the windows over n words begin; the last one reaches the end."""
    return np.arange(0, max(n - WINDOW + STEP, 1), STEP)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def new_model(seed: int = 3) -> Model:
    rng = np.random.default_rng(seed)

    def draw(*shape: int, scale: float = 0.3) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    model = {"vectors": draw(BUCKETS, SIZE, scale=0.01), "query": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    for side in "fb":
        model |= {f"in_{side}": draw(SIZE, 3 * HIDDEN), f"gate_{side}": np.zeros(3 * HIDDEN, np.float32), f"back_{side}": draw(HIDDEN, 3 * HIDDEN)}
    return model


def _word_gates(model: Model, words: np.ndarray) -> np.ndarray:
    """What words add to the gates of both passes. The row after the last is for padding: it keeps the state."""
    gates = np.hstack([words @ model[f"in_{s}"] + model[f"gate_{s}"] for s in "fb"])
    pad = np.zeros((1, 6 * HIDDEN), np.float32)
    pad[0, :HIDDEN] = pad[0, 3 * HIDDEN : 4 * HIDDEN] = 40
    return np.vstack((gates, pad))


def _pass(gates: np.ndarray, rows: np.ndarray, back: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each word, (time, window, hidden); rows is (time, window)."""
    h = np.zeros((rows.shape[1], HIDDEN), np.float32)
    states = np.empty((*rows.shape, HIDDEN), np.float32)
    for t, row in enumerate(rows):
        x, u = gates[row], h @ back
        zr = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((h, z, r, new, u[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        states[t] = h
    return states


def forward(model: Model, gates: np.ndarray, rows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Log-odds of each window; rows (time, window) point into the gates, padding to their last row."""
    logs = {"f": None, "b": None} if keep is None else {"f": [], "b": []}
    ahead = _pass(gates[:, : 3 * HIDDEN], rows, model["back_f"], logs["f"])
    behind = _pass(gates[:, 3 * HIDDEN :], rows[::-1], model["back_b"], logs["b"])[::-1]
    states = np.concatenate((ahead, behind), 2)
    weight = states @ model["query"]
    weight[1:][rows[1:] == len(gates) - 1] = -1e9
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tw,twh->wh", weight, states)
    if keep is not None:
        keep.update(logs, states=states, weight=weight, pooled=pooled)
    return pooled @ model["out"] + model["bias"]


def gradients(model: Model, gates: np.ndarray, rows: np.ndarray, keep: dict, error: np.ndarray) -> tuple[Model, np.ndarray]:
    """Gradients of the weights and of the gates' rows, from the error of each window's log-odds."""
    states, weight, pooled = keep["states"], keep["weight"], keep["pooled"]
    out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * model["out"]
    d_weight = np.einsum("twh,wh->tw", states, d_pooled)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    out["query"] = np.einsum("tw,twh->h", d_score, states)
    d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * model["query"]
    d_gates = np.zeros_like(gates)
    for side, half in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
        back, order = model[f"back_{side}"], range(len(rows))
        d_back, d_h = np.zeros_like(back), np.zeros((rows.shape[1], HIDDEN), np.float32)
        columns = slice(0, 3 * HIDDEN) if side == "f" else slice(3 * HIDDEN, None)
        d_x = np.empty((*rows.shape, 3 * HIDDEN), np.float32)
        for step in reversed(order):
            t = step if side == "f" else len(rows) - 1 - step
            h, z, r, new, u = keep[side][step]
            d_h = d_h + d_states[t][:, half]
            d_new = d_h * (1 - z) * (1 - new**2)
            d_pre = np.hstack((d_h * (h - new) * z * (1 - z), d_new * u * r * (1 - r), d_new))
            d_x[t] = d_pre
            d_u = np.hstack((d_pre[:, : 2 * HIDDEN], d_new * r))
            d_back += h.T @ d_u
            d_h = d_h * z + d_u @ back.T
        out[f"back_{side}"] = d_back
        order_by = np.argsort(rows.ravel(), kind="stable")
        named, first = np.unique(rows.ravel()[order_by], return_index=True)
        d_gates[named, columns] = np.add.reduceat(d_x.reshape(-1, 3 * HIDDEN)[order_by], first)
    return out, d_gates[:-1]


def _window_rows(words: np.ndarray, pad: int) -> np.ndarray:
    """(window, time) rows of a text's word numbers."""
    begins = windows(len(words))
    filled = np.full(int(begins[-1]) + WINDOW, pad)
    filled[: len(words)] = words
    return filled[begins[:, None] + np.arange(WINDOW)]


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.02) -> Model:
    """Train on windows of labelled texts by Adam.

    Every window of a clean text is clean. As a text is judged by its worst window,
    half of the clean ones come from those that score worst. During a short warm-up every window of
    a toxic text counts as toxic; after that only its worst one, as the others may
    be clean. Word vectors take steps in proportion to their gradients, not Adam's
    equal ones, so features that many toxic texts share outgrow those of one text. Without both classes the model scores the prior.
    """
    model, share = new_model(), float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        model["out"][:] = 0
        model["bias"][:] = 4 if share == 1 else -4
        return model
    split = [split_words(t) for t in texts]
    number = {w: k for k, w in enumerate(dict.fromkeys(w for words in split for w in words))}
    flat, begins = word_features(list(number), BUCKETS)
    ends = np.append(begins[1:], len(flat))
    made = [_window_rows(np.array([number[w] for w in words], np.int64), -1) for words in split if words]
    owner = np.repeat(np.flatnonzero([bool(w) for w in split]), [len(x) for x in made])
    rows = np.concatenate(made)
    rng, toxic, largest = np.random.default_rng(5), labels[owner] == 1, 0.0
    clean, bad = np.flatnonzero(~toxic), np.flatnonzero(toxic)
    hard = clean
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.items() if k != "vectors"}
    for step in range(1, steps + 1):
        if step > WARM_UP and step % 25 == 1:
            odds = _score_rows(model, rows[toxic], flat, begins, ends)
            order = np.lexsort((-odds, owner[toxic]))
            bad = np.flatnonzero(toxic)[order[np.unique(owner[toxic][order], return_index=True)[1]]]
        if step > WARM_UP and step % 50 == 1:
            odds = _score_rows(model, rows[clean], flat, begins, ends)
            hard = clean[np.argsort(-odds, kind="stable")[: max(len(clean) // 50, batch)]]
        chosen = np.concatenate((rng.choice(clean, batch // 4), rng.choice(hard, batch // 4), rng.choice(bad, batch // 2)))
        target = np.repeat(np.float32([0, 1]), batch // 2)
        named, at = np.unique(rows[chosen], return_inverse=True)
        at = at.reshape(batch, WINDOW)
        if named[0] == -1:
            named, at = named[1:], np.where(at == 0, len(named) - 1, at - 1)
        words, features, sizes, starts = _mean_vectors(model, named, flat, begins, ends)
        gates, keep = _word_gates(model, words), {}
        odds = forward(model, gates, np.ascontiguousarray(at.T), keep)
        grads, d_gates = gradients(model, gates, at.T, keep, (_sigmoid(odds) - target) / batch)
        d_words = np.zeros_like(words)
        for side, part in (("f", d_gates[:, : 3 * HIDDEN]), ("b", d_gates[:, 3 * HIDDEN :])):
            grads[f"in_{side}"], grads[f"gate_{side}"] = words.T @ part, part.sum(0)
            d_words += part @ model[f"in_{side}"].T
        spread = np.repeat(d_words / sizes[:, None], sizes, axis=0)
        order = np.argsort(features, kind="stable")
        used, first = np.unique(features[order], return_index=True)
        pull = np.add.reduceat(spread[order], first)
        largest = 0.95 * largest + 0.05 * float(np.abs(pull).max())
        model["vectors"][used] -= 4 * rate * pull / (largest + 1e-8)
        for name, grad in grads.items():
            _adam(model, moment, name, grad, rate, step)
    return model


def _adam(model: Model, moment: dict, name: str, grad: np.ndarray, rate: float, step: int) -> None:
    mean, square = moment[name]
    mean += 0.1 * (grad - mean)
    square += 0.01 * (grad**2 - square)
    model[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def _mean_vectors(model: Model, named: np.ndarray, flat: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple:
    sizes = (ends - begins)[named]
    starts = np.cumsum(sizes) - sizes
    features = flat[np.arange(int(sizes.sum())) - np.repeat(starts - begins[named], sizes)]
    return np.add.reduceat(model["vectors"][features], starts) / sizes[:, None].astype(np.float32), features, sizes, starts


def _score_rows(model: Model, rows: np.ndarray, flat: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    gates = _word_gates(model, _mean_vectors(model, np.arange(len(begins)), flat, begins, ends)[0])
    at = np.where(rows < 0, len(begins), rows)
    return np.concatenate([forward(model, gates, np.ascontiguousarray(at[k : k + 2048].T)) for k in range(0, len(at), 2048)])


class Scorer:
    """Scores texts by their worst window."""

    def __init__(self, model: Model):
        self.model = model
        self.table = WordTable(self._gates)

    def _gates(self, words: list[bytes]) -> np.ndarray:
        flat, begins = word_features(words, BUCKETS)
        if not words:
            return np.empty((0, 6 * HIDDEN), np.float32)
        sizes = np.diff(np.append(begins, len(flat)))[:, None].astype(np.float32)
        return _word_gates(self.model, np.add.reduceat(self.model["vectors"][flat], begins) / sizes)[:-1]

    def _odds(self, words: list[bytes], bounds: np.ndarray) -> np.ndarray:
        """Worst log-odds of each text; texts lie one after the other in words."""
        named, at = np.unique(self.table.rows(words), return_inverse=True)
        gates = np.vstack((self.table.values[named], _word_gates(self.model, np.empty((0, SIZE), np.float32))))
        begins = [a + windows(b - a) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        counts = np.array([len(x) for x in begins])
        ends, begins = np.repeat(bounds[1:], counts), np.concatenate(begins)
        padded, odds = np.append(at, len(named)), np.empty(len(begins), np.float32)
        for k in range(0, len(begins), 2048):
            place = begins[k : k + 2048] + np.arange(WINDOW)[:, None]
            odds[k : k + 2048] = forward(self.model, gates, padded[np.where(place < ends[k : k + 2048], place, len(at))])
        return np.maximum.reduceat(odds, np.cumsum(counts) - counts)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        words, bounds = [], [0]
        for text in texts:
            words += split_words(text)
            bounds.append(len(words))
        return _sigmoid(self._odds(words, np.array(bounds))).astype(np.float64) if texts else np.empty(0)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of docs and toxic_score, from 0 to 1; null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = "toxic_score"
    while name in {c.lower() for c in docs.columns}:
        name += "_"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in pieces(batches):
            texts = batch.column("text").fill_null("").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scorer(texts))], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add(name, "double"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> Model:
    """Train on at most ``rows`` labelled documents outside the held-out quarter."""
    return fit(*sample(docs.where(~held_out(4, 2)), labels, "toxic", rows))


def classify_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Train and score: doc_id, held_out, score and predicted (1 from the threshold up) for every row.

    Only texts are inputs of the score. A row without doc_id counts as not held
    out and is scored. Other columns of docs are ignored.
    """
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out(4, 2).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= threshold).cast("int").alias("predicted"),
    )
