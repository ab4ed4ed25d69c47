"""Statistics of users and movies, brought up to date with each day's drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import workspace
from marquee.operators import running_statistics as R
from marquee.operators.latest import latest_ratings
from marquee.plans.ingest import ingest_drops
from marquee.sources import tables


def update_statistics(current: DataFrame, arrived: DataFrame, stored: str, updated: str) -> DataFrame:
    """Add clean new ratings to the sums stored under ``stored``; write them to ``updated`` and return them.

    ``current`` holds the ratings that the stored sums cover. The stored sums stay as
    they are, so a stopped run can be repeated.
    """
    spark = current.sparkSession
    changes = workspace.materialize(R.changed_ratings(current, arrived), "changed-ratings")
    workspace.write_whole(R.add_changes(spark.read.parquet(stored), changes), updated)
    return spark.read.parquet(updated)


def daily_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation and latest time per user and movie after the drops, and which of them changed."""
    out = workspace.new_folder(spark, "statistics")
    current = workspace.materialize(latest_ratings(tables.ratings(spark, folder)), "current-ratings")
    R.sum_ratings(current).write.parquet(f"{out}/before")
    clean = ingest_drops(tables.rating_files(spark, folder), f"{out}/ingest")["clean"]
    return R.read_statistics(update_statistics(current, clean, f"{out}/before", f"{out}/after"))
