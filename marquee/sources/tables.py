"""Read the stored tables of the rating service by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("ratings", "rating_files", "movies", "genome_scores", "genome_tags")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` as a DataFrame; columns keep their stored types."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The rating log: user_id, movie_id, rating, rated_at."""
    return read_table(spark, folder, "ratings")


def rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV rating drops, one row per delivered text line."""
    return read_table(spark, folder, "rating_files")


def genome_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Movie-by-tag relevance scores in long form."""
    return read_table(spark, folder, "genome_scores")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    """The movie catalog: movie_id, title, genres."""
    return read_table(spark, folder, "movies")


def genome_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The tag vocabulary: tag_id, tag."""
    return read_table(spark, folder, "genome_tags")
