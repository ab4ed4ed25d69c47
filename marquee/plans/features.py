"""Ranking-stage feature jobs: global statistics, user and movie statistics,
shrunk biases, expected ratings and residual weights, all fitted on train."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import workspace
from marquee.operators import features as Fe
from marquee.plans.evaluation import write_split, written_split
from marquee.operators import split as S
from marquee.sources import tables

K_SHRINKAGE = 5.0
C_PRIOR = 50.0
REG = 10.0


def _train(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows read back from a written split: every feature reads train many times."""
    return written_split(spark, folder)[0]


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null train ratings."""
    return Fe.global_mean(_train(spark, folder))


def global_std(spark: SparkSession, folder: str) -> DataFrame:
    """Sample deviation of the non-null train ratings."""
    return Fe.global_std(_train(spark, folder))


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user train statistics with the deviation shrunk toward the global one."""
    return Fe.user_features(_train(spark, folder), K_SHRINKAGE)


def item_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie train statistics with the Bayesian mean."""
    return Fe.item_features(_train(spark, folder), C_PRIOR)


def item_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Regularised movie bias on train."""
    return Fe.item_bias(_train(spark, folder), REG)


def user_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Regularised user bias on train after removing movie biases."""
    train = _train(spark, folder)
    return Fe.user_bias(train, Fe.item_bias(train, REG), REG)


def expected_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline expected rating of every train row with a movie."""
    return Fe.bias_tables(_train(spark, folder), K_SHRINKAGE, C_PRIOR, REG)["expected_rating"]


def residual_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Signed residual weight of every train row with both biases."""
    return Fe.bias_tables(_train(spark, folder), K_SHRINKAGE, C_PRIOR, REG)["residual_weights"]


def write_feature_tables(train: DataFrame, out: str) -> dict[str, DataFrame]:
    """Compute every feature table from ``train`` and write each under ``out``.

    The global statistics are computed once and written first, so every table
    reads the same mu and sigma; returns the tables read back.
    """
    spark = train.sparkSession
    stats_path = f"{out}/global_stats"
    Fe.global_stats(train).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    users = Fe.user_features(train, K_SHRINKAGE, stats)
    items = Fe.item_features(train, C_PRIOR, stats)
    ib = Fe.item_bias(train, REG, stats)
    ib.write.mode("overwrite").parquet(f"{out}/item_bias")
    ib = spark.read.parquet(f"{out}/item_bias")
    items.join(ib, "movie_id", "left").write.mode("overwrite").parquet(f"{out}/item_features")
    users.write.mode("overwrite").parquet(f"{out}/user_features")
    users = spark.read.parquet(f"{out}/user_features")
    ub = Fe.user_bias(train, ib, REG, stats)
    ub.write.mode("overwrite").parquet(f"{out}/user_bias")
    ub = spark.read.parquet(f"{out}/user_bias")
    weights = Fe.residual_weights(Fe.expected_rating(train, ub, ib, stats), users)
    weights.write.mode("overwrite").parquet(f"{out}/residual_weights")
    names = ["global_stats", "item_bias", "item_features", "user_features", "user_bias",
             "residual_weights"]
    return {name: spark.read.parquet(f"{out}/{name}") for name in names}


def ranking_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log, write every ranking feature table fitted on train, and
    return the residual weights read back."""
    flagged = write_split(tables.ratings(spark, folder))
    out = workspace.new_folder(spark, "ranking-features")
    written = write_feature_tables(S.train_part(flagged), out)
    return written["residual_weights"]
