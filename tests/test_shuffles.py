"""Ratings and candidate lists are shuffled once on their way through the split and the evaluation."""

from __future__ import annotations

import pytest

from marquee.operators import candidates as C
from marquee.operators import split as S

SIZE = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def large(spark):
    """Plans as they are for tables too large to broadcast."""
    before = spark.conf.get(SIZE)
    spark.conf.set(SIZE, "-1")
    yield
    spark.conf.set(SIZE, before)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_split_shuffles_rows_once(spark, large):
    ratings = spark.createDataFrame([], "user_id long, movie_id long, rating float, rated_at timestamp").repartition(3)
    # The others move counts of a user's days.
    assert shuffles(S.flag_split(ratings)) == 4


def test_unknown_movies_and_users_are_never_seen(spark):
    offered = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (1, None), (None, 5), (2, 5)], "user_id long, movie_id long")
    rated = spark.createDataFrame([(1, 6), (1, 6), (1, None), (None, 5), (2, None)], "user_id long, movie_id long")
    left = sorted(map(tuple, C.exclude_seen(offered, rated).collect()), key=str)
    assert left == sorted([(1, 5), (1, 5), (1, None), (None, 5), (2, 5)], key=str)
