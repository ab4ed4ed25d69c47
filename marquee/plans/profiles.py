"""Profiling jobs over the stored rating log and tag-score matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import workspace
from marquee.operators import month_sketches as M
from marquee.operators import profiling as P
from marquee.operators.reshape import pivot_table
from marquee.sources import tables


def null_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-log rows per combination of null columns."""
    return P.null_patterns(tables.ratings(spark, folder))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, moments, extremes and exact quartiles of each numeric rating column."""
    return P.column_summary(tables.ratings(spark, folder))


def approx_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The column summary with approximate quartiles."""
    return P.column_summary(tables.ratings(spark, folder), exact=False)


def matrix_density(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct users and movies, and the filled share of the matrix."""
    return P.matrix_density(tables.ratings(spark, folder))


def approx_matrix_density(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix density from approximate distinct counts."""
    return P.matrix_density(tables.ratings(spark, folder), approximate=True)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null ratings per user, least active first."""
    return P.user_activity(tables.ratings(spark, folder))


def item_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null ratings per movie, least rated first."""
    return P.item_activity(tables.ratings(spark, folder))


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of ratings per user and per movie."""
    return P.activity_summary(tables.ratings(spark, folder))


def activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin histograms of ratings per user and per movie."""
    return P.activity_histogram(tables.ratings(spark, folder), 50)


def tail_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of the low-activity movies and users."""
    return P.tail_histogram(tables.ratings(spark, folder))


def long_tail_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rated movies with fewer than 5 and 10 ratings."""
    return P.long_tail_share(tables.ratings(spark, folder))


def low_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The low-activity movies and users themselves."""
    return P.low_activity(tables.ratings(spark, folder))


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The rating-log profile as (metric, value) rows."""
    return P.profile_report(tables.ratings(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A handful of arbitrary rating rows, e.g. as an input example stored with a model."""
    return tables.ratings(spark, folder).limit(5)


def genome_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of the movie-by-tag score matrix."""
    return P.genome_completeness(tables.genome_scores(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per tag of the wide movie-by-tag matrix."""
    return P.null_counts(tables.genome_scores(spark, folder))


def pivot_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, how many ratings it received at each star value: the wide pivot
    with the count aggregate, one column per distinct rating value."""
    ratings = tables.ratings(spark, folder).where("movie_id IS NOT NULL AND rating IS NOT NULL")
    return pivot_table(ratings, "movie_id", "rating", "user_id", "count")


def user_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the rating log held by the most active 0.1 %, 1 % and 10 % of users."""
    return P.user_concentration(tables.ratings(spark, folder))


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """How the rating log develops by month: ratings, active and new users and movies."""
    return P.monthly_activity(tables.ratings(spark, folder))


def density_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """How dense the rating matrix is over every range of months, from written monthly summaries."""
    summaries = M.add_months(tables.ratings(spark, folder), workspace.new_folder(spark, "month-summaries"))
    return M.density_by_range(summaries)
