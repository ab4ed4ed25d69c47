"""Saved models applied to later data, each against a plain computation in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from marquee.operators.nearest import top_lists, top_products

REG, ALPHA = 0.2, 3.0


def matrix(scores, tags=None):
    """Movie ids, and their largest scores by tag with gaps as 0."""
    wide = scores.toPandas().groupby(["movie_id", "tag_id"]).relevance.max().unstack()
    wide = wide.reindex(columns=wide.columns if tags is None else tags).fillna(0)
    return wide.index.to_numpy(), wide.columns, wide.to_numpy(float)


def test_top_products_equal_sorting_all(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (90, 3)).astype(float)  # small whole numbers: many ties
    barred = [None if i % 4 == 0 else sorted(map(int, rng.choice(120, i % 90, replace=False))) for i in range(90)]
    rows = [(i, v.tolist(), b) for i, (v, b) in enumerate(zip(vectors, barred, strict=True))]
    queries = spark.createDataFrame(rows, "id long, vector array<double>, without array<long>")
    found = {}
    for r in top_products(queries, queries.drop("without"), 7, block_rows=20).collect():
        found.setdefault(r.id, []).append((r.rank, r.target, r.score))
    for i in range(90):
        left = sorted((-vectors[i] @ vectors[j], j) for j in range(90) if j not in (barred[i] or []))[:7]
        assert sorted(found.get(i, [])) == [(n, j, -s) for n, (s, j) in enumerate(left, 1)]
    assert top_products(queries.limit(0), queries, 3).count() == top_products(queries, queries.limit(0), 3).count() == 0


def test_top_lists_equal_sorting_all(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-2, 3, (90, 3)).astype(float)  # small whole numbers: many ties
    barred = [None if i % 4 == 0 else sorted(map(int, rng.choice(120, i, replace=False))) for i in range(90)]
    rows = [(i, v.tolist(), b) for i, (v, b) in enumerate(zip(vectors, barred, strict=True))]
    queries = spark.createDataFrame(rows, "id long, vector array<float>, without array<long>")
    for block_rows, k in ((4, 7), (20, 7), (100, 200)):
        found = {}
        for r in top_lists(queries, queries.drop("without"), k, block_rows).collect():
            found.setdefault(r.id, []).append((-r.score, r.target))
        for i in range(90):
            left = sorted((-vectors[i] @ vectors[j], j) for j in range(90) if j not in (barred[i] or []))[:k]
            assert sorted(found.get(i, [])) == left
    assert top_lists(queries.limit(0), queries, 3).count() == top_lists(queries, queries.limit(0), 3).count() == 0
