"""Pivots against brute force on small rows, including a null key and repeats."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from marquee.operators.reshape import pivot_genome_scores, pivot_table
from marquee.plans import genome
from tests.oracle import duck

ROWS = [(1, 2, 0.5), (1, 10, 0.25), (1, 10, 0.75), (2, 2, None), (3, None, 1.0), (3, 2, 2.0)]


@pytest.mark.parametrize("agg,want", [
    ("sum", {1: {"2": 0.5, "10": 1.0}, 2: {"2": None}, 3: {"2": 2.0, "null": 1.0}}),
    ("max", {1: {"2": 0.5, "10": 0.75}, 2: {"2": None}, 3: {"2": 2.0, "null": 1.0}}),
    ("count", {1: {"2": 1, "10": 2}, 2: {"2": 0}, 3: {"2": 1, "null": 1}}),
])
def test_pivot_aggregates(spark, agg, want):
    df = spark.createDataFrame(ROWS, "movie_id long, tag_id int, relevance double")
    wide = pivot_table(df, "movie_id", "tag_id", "relevance", agg)
    assert wide.columns == ["movie_id", "null", "2", "10"]
    for r in wide.collect():
        expected = want[r["movie_id"]]
        for col in ("null", "2", "10"):
            # A cell with no input row is null for every aggregate.
            assert r[col] == expected.get(col), (agg, r)


def test_filled_matrix_fills_values_only(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (2, 2, 0.25), (None, 1, 0.1)],
                               "movie_id long, tag_id int, relevance double")
    rows = {r["movie_id"]: r for r in pivot_genome_scores(df, agg_func="max").collect()}
    assert rows[1]["2"] == 0.0 and rows[2]["1"] == 0.0 and None in rows


def test_tag_matrix_agrees_with_long_form(spark, sf001):
    wide = genome.tag_matrix(spark, sf001)
    cells = duck(sf001, "SELECT count(DISTINCT movie_id) AS movies, count(DISTINCT tag_id) AS tags, "
                        "sum(r) AS total FROM (SELECT movie_id, tag_id, max(relevance)::DOUBLE AS r "
                        "FROM genome_scores GROUP BY ALL)").iloc[0]
    assert wide.count() == cells["movies"] and len(wide.columns) == cells["tags"] + 1
    value_cols = [c for c in wide.columns if c != "movie_id"]
    total = wide.unpivot(["movie_id"], value_cols, "tag", "r").agg(F.sum("r")).first()[0]
    assert abs(total - cells["total"]) < 1e-6 * max(1.0, cells["total"])
    counts = genome.pivot_wide(spark, sf001)
    assert counts.count() == cells["movies"]
