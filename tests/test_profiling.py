"""Profiling queries against their reference SQL, and the approximate variants
against their error bounds."""

from __future__ import annotations

import pytest

from marquee.plans import profiles
from marquee.reference_sql import reference_sql
from tests.oracle import duck

EXACT = ["user_concentration", "null_patterns", "column_summary", "matrix_density", "user_activity", "item_activity",
         "activity_summary", "activity_histogram", "tail_histogram", "long_tail_share",
         "low_activity", "profile_report", "genome_completeness", "null_counts"]


def test_approx_density_within_bounds(spark, sf001):
    got = profiles.approx_matrix_density(spark, sf001).first()
    want = duck(sf001, reference_sql("matrix_density")).iloc[0]
    assert got["rows"] == want["rows"]
    assert abs(got["users"] - want["users"]) <= 0.05 * want["users"]
    assert abs(got["movies"] - want["movies"]) <= 0.05 * want["movies"]


def test_approx_quartiles_within_rank_bound(spark, sf001):
    got = {r["column"]: r for r in profiles.approx_column_summary(spark, sf001).collect()}
    for col in ("user_id", "movie_id", "rating"):
        values = sorted(duck(sf001, f"SELECT {col}::DOUBLE AS v FROM ratings WHERE {col} IS NOT NULL")["v"])
        m = len(values)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[col][name]
            positions = [i for i, x in enumerate(values) if x == v]
            assert positions, (col, name, v)
            target = q * (m - 1)
            assert min(abs(i - target) for i in positions) <= 0.01 * m


def test_preview_rows_are_input_rows(spark, sf001):
    rows = profiles.preview_rows(spark, sf001).collect()
    assert len(rows) == 5
    all_rows = spark.read.parquet(f"{sf001}/ratings.parquet")
    assert all_rows.intersectAll(spark.createDataFrame(rows, all_rows.schema)).count() == 5
