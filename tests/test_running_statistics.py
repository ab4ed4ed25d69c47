"""Statistics updated from stored sums against a full recomputation."""

from __future__ import annotations

import statistics as st

from marquee import workspace
from marquee.operators.running_statistics import read_statistics, sum_ratings
from marquee.plans.statistics import daily_statistics, update_statistics
from marquee.reference_sql import reference_sql
from tests.oracle import assert_same

SCHEMA = "user_id long, movie_id long, rating float, t string"


def _ratings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("user_id", "movie_id", "rating", "cast(t as timestamp) as rated_at")


def test_stored_tables_match_sql(spark, sf001):
    assert_same(daily_statistics(spark, sf001), sf001, reference_sql("daily_statistics"))


def test_nothing_stored_and_nothing_new(spark):
    none = _ratings(spark, [])
    out = workspace.new_folder(spark, "statistics")
    sum_ratings(none).write.parquet(f"{out}/0")
    assert update_statistics(none, none, f"{out}/0", f"{out}/1").count() == 0
    one = _ratings(spark, [(1, 1, 4.0, "2020-01-05")])
    assert read_statistics(update_statistics(none, one, f"{out}/0", f"{out}/2")).where("changed and n = 1").count() == 2
