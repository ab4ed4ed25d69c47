"""Bounded samples of labelled documents for models that are fitted on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_BYTES = 24_000_000


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept for measuring: crc32 of its id as text leaves this remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _chosen(docs: DataFrame, known: DataFrame, rows: int) -> list[tuple]:
    """(doc_id, y, bytes) of the ``rows`` // 2 documents of each class whose ids hash lowest.

    Only ids and lengths are compared. How many labels a class has tells up to which
    hash its sample can reach, give or take; beyond that no row leaves its task.
    """
    counts = {r.y: r.n for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    order, taken = F.xxhash64("doc_id"), []
    for y, n in sorted(counts.items()):
        reach = min(4 * rows * 2**64 // n, 2**64 - 1) - 2**63
        low = (order <= reach) & F.col("doc_id").isNotNull()
        sizes = docs.where(low & F.col("text").isNotNull()).select("doc_id", F.octet_length("text").alias("bytes"))
        one = sizes.join(known.where((F.col("y") == y) & low), "doc_id").groupBy("doc_id").agg(F.max("bytes").alias("bytes"))
        taken += [(r.doc_id, y, r.bytes) for r in one.orderBy(order, "doc_id").limit(rows // 2).collect()]
    return taken


def sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, size: int = SAMPLE_BYTES) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, half of each class where there are enough.

    Documents are picked by a hash of the id, so the sample is the same on every run.
    Each class takes at most half of ``size`` bytes: a document that no longer fits
    is passed over, so long texts cost others their place but aren't kept out. Null
    labels and null texts are left out; of rows with equal doc_id one counts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(F.col("y").isin(0, 1)).dropDuplicates(["doc_id"])
    left, picked = {0: size // 2, 1: size // 2}, {}
    for doc_id, y, length in _chosen(docs, known, rows):
        if length <= left[y]:
            left[y] -= length
            picked[doc_id] = y
    if not picked:
        return [], np.empty(0, np.float32)
    # At most ``rows`` ids.
    ids = docs.sparkSession.createDataFrame([(k,) for k in picked], docs.select("doc_id").schema)
    found = docs.join(F.broadcast(ids), "doc_id", "left_semi").where(F.col("text").isNotNull())
    texts = {r.doc_id: bytes(r.text) for r in found.select("doc_id", F.col("text").cast("binary").alias("text")).collect()}
    kept = [k for k in picked if k in texts]
    return [texts[k] for k in kept], np.array([picked[k] for k in kept], np.float32)
