"""Streaming jobs over the rating log as it arrives: per-user and per-movie
rating counts and the current rating per (user, movie)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.columns import ITEM, RATING, RATINGS_SCHEMA, USER
from marquee.operators import latest as L
from marquee.streaming.sinks import batch_limit, read_current, run_to_end, start


def _source(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    return (
        spark.readStream.schema(RATINGS_SCHEMA)
        .options(**batch_limit(files_per_batch))
        .parquet(landing)
    )


def run_activity(spark: SparkSession, landing: str, out: str, checkpoint: str, key: str,
                 files_per_batch: int | None = None) -> None:
    """Count non-null ratings per ``key`` (user_id or movie_id) over everything
    that has landed; rows with a null key are ignored. Stops when caught up."""
    rows = _source(spark, landing, files_per_batch).where(F.col(key).isNotNull())
    run_to_end(start(rows.groupBy(key).agg(F.count(RATING).alias("n")), "update", out, checkpoint))


def current_activity(spark: SparkSession, out: str, key: str) -> DataFrame:
    """The current count per key from the latest batch that changed it."""
    return read_current(spark, out, f"{key} bigint, n bigint", [key])


def run_latest(spark: SparkSession, landing: str, out: str, checkpoint: str,
               files_per_batch: int | None = None) -> None:
    """Keep the latest rating per (user, movie) in the state store; a late row
    replaces the current one only when its time is later."""
    rows = _source(spark, landing, files_per_batch).where(
        F.col(ITEM).isNotNull() & F.col(RATING).isNotNull()
    )
    agg = rows.groupBy(USER, ITEM).agg(F.max(L.order_key()).alias("_best"))
    run_to_end(start(agg, "update", out, checkpoint))


def current_latest(spark: SparkSession, out: str) -> DataFrame:
    """The current rating per (user, movie) kept by the stream."""
    state = read_current(
        spark, out,
        f"{USER} bigint, {ITEM} bigint, _best struct<_has_time:boolean,_time:timestamp,"
        "_rating:float,_orig_time:timestamp>",
        [USER, ITEM],
    )
    return state.select(USER, ITEM, F.col("_best._rating").alias(RATING),
                        F.col("_best._orig_time").alias("rated_at")).to(RATINGS_SCHEMA)
