"""Retrieval jobs: ALS fits, candidate generation, model round trips, the
hyper-parameter sweep and the end-to-end retrieval stage.

Every job writes the split once and reads it back for all uses, keeps the id
index in the shared folder, and fits ALS on complete train rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.operators import als as A
from marquee.operators import metrics as M
from marquee.operators import split as S
from marquee.operators.latest import latest_ratings
from marquee.plans.evaluation import ranked_popular, write_split
from marquee.sources import tables

K = 100


@dataclass
class Retrieval:
    """A fitted retrieval stage: the written split, the id index and the model."""

    train: DataFrame
    test: DataFrame
    index: DataFrame
    model: ALSModel


def fit_retrieval(ratings: DataFrame, settings: dict | None = None,
                  index_path: str | None = None) -> Retrieval:
    """Split ``ratings`` (written once), index ids and fit ALS on complete train rows."""
    spark = ratings.sparkSession
    flagged = write_split(ratings)
    train, test = S.train_part(flagged), S.test_part(flagged)
    index = A.id_index(ratings, index_path or workspace.new_folder(spark, "id-index"))
    indexed = workspace.materialize(A.to_indexed(train, index), "indexed-train")
    model = A.fit_als(indexed, **(settings or {}))
    return Retrieval(train, test, index, model)


def shared_index(spark: SparkSession, folder: str) -> str:
    """Path of the id index that every fit over the tables of ``folder`` uses."""
    return workspace.lasting_folder(spark, "id-index", folder)


def _fit(spark: SparkSession, folder: str, settings: dict | None = None) -> Retrieval:
    return fit_retrieval(tables.ratings(spark, folder), settings, shared_index(spark, folder))


def dense_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """The 32-bit id index of users and movies, written once and reused by every fit."""
    return A.id_index(tables.ratings(spark, folder), shared_index(spark, folder))


def als_implicit(spark: SparkSession, folder: str) -> DataFrame:
    """Implicit ALS with the chosen settings; the user and movie factor tables."""
    fit = _fit(spark, folder)
    return A.factor_tables(fit.model, fit.index)


def als_explicit(spark: SparkSession, folder: str) -> DataFrame:
    """Explicit-rating ALS with non-negative factors; the factor tables."""
    settings = {"implicitPrefs": False, "nonnegative": True}
    fit = _fit(spark, folder, settings)
    return A.factor_tables(fit.model, fit.index)


def als_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """At most 100 unseen, ranked ALS candidates per user."""
    fit = _fit(spark, folder)
    return A.als_candidates(fit.model, fit.index, fit.train, K)


def als_candidates_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 100 unseen, ranked ALS candidates per user where the catalog allows."""
    fit = _fit(spark, folder)
    return A.als_candidates_backfill(fit.model, fit.index, fit.train, K)


def entry_top10_unseen(spark: SparkSession, folder: str, settings: dict | None = None) -> DataFrame:
    """Which ten unseen movies each user should be offered: split, fit, and retrieve
    ten beyond those seen, so that heavy users get theirs too."""
    fit = _fit(spark, folder, settings)
    return A.als_candidates_backfill(fit.model, fit.index, fit.train, 10)


def als_fit_on_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Implicit ALS fitted on every train row and on the latest train row per
    (user, movie), each scored on the same relevant hold-out.

    One row per input ('all_rows', 'latest_per_pair') with the number of fitted
    rows and the ranking metrics at 100. The latest-per-pair fit bounds each
    user's rows by the catalog, so no solve depends on one heavy account's
    repeats; this table shows what that costs in ranking quality.
    """
    ratings = tables.ratings(spark, folder)
    flagged = write_split(ratings)
    train, test = S.train_part(flagged), S.test_part(flagged)
    relevant = S.relevant_holdout(test)
    index = A.id_index(ratings, shared_index(spark, folder))
    rows = None
    for label, fit_rows in (("all_rows", train), ("latest_per_pair", latest_ratings(train))):
        indexed = workspace.materialize(A.to_indexed(fit_rows, index), f"indexed-{label}")
        model = A.fit_als(indexed)
        cands = workspace.materialize(A.als_candidates(model, index, train, K), f"cands-{label}")
        row = M.ranking_metrics(cands, relevant, K).select(
            F.lit(label).alias("input"), F.lit(indexed.count()).alias("fitted_rows"), "*"
        )
        row = workspace.materialize(row, f"metrics-{label}")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def candidate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog and long-tail coverage of the final ALS top 10 per user."""
    fit = _fit(spark, folder)
    top = A.als_candidates(fit.model, fit.index, fit.train, K).where(F.col("rank") <= 10)
    return M.catalog_coverage(top, tables.movies(spark, folder), fit.train)


def als_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted model, load it back and score every user's top 100 with both.

    Returns (user_id, movie_id, saved_score, loaded_score); the two columns agree
    exactly when the round trip preserved the model.
    """
    fit = _fit(spark, folder)
    path = workspace.new_folder(spark, "als-model")
    fit.model.write().overwrite().save(path)
    loaded = ALSModel.load(path)
    saved = A.recommend(fit.model, fit.index, K).withColumnRenamed("score", "saved_score")
    again = A.recommend(loaded, fit.index, K).withColumnRenamed("score", "loaded_score")
    return saved.join(again, ["user_id", "movie_id"], "full")


SWEEP_GRID = [
    {"rank": 10, "alpha": 1.0, "regParam": 0.2},
    {"rank": 10, "alpha": 3.0, "regParam": 0.2},
    {"rank": 50, "alpha": 3.0, "regParam": 0.05},
    {"rank": 50, "alpha": 3.0, "regParam": 0.2},
]


def als_sweep(spark: SparkSession, folder: str, grid: list[dict] | None = None) -> DataFrame:
    """Evaluate a grid of ALS settings, one row per setting ranked by NDCG at 100.

    Tuning never looks at the test hold-out: the split is written once, train is
    split again by time, each setting is fitted on the earlier slice and scored
    against the relevant rows of the later (validation) slice.
    """
    ratings = tables.ratings(spark, folder)
    flagged = write_split(ratings)
    train = S.train_part(flagged)
    sliced = workspace.materialize(S.validation_split(train), "validation-split")
    fit_part = sliced.where(F.col("slice") == "fit").drop("slice")
    valid = sliced.where(F.col("slice") == "validation").drop("slice")
    relevant = S.relevant_holdout(valid)
    index = A.id_index(ratings, shared_index(spark, folder))
    indexed = workspace.materialize(A.to_indexed(fit_part, index), "indexed-fit")
    rows = None
    for i, settings in enumerate(grid or SWEEP_GRID):
        model = A.fit_als(indexed, **settings)
        cands = workspace.materialize(A.als_candidates(model, index, fit_part, K), f"sweep-{i}")
        params = {**A.IMPLICIT_SETTINGS, **settings}
        row = M.ranking_metrics(cands, relevant, K).select(
            F.lit(i + 1).alias("setting"),
            F.lit(int(params["rank"])).alias("rank"),
            F.lit(float(params["alpha"])).alias("alpha"),
            F.lit(float(params["regParam"])).alias("reg_param"),
            F.lit(int(params["maxIter"])).alias("max_iter"),
            "*",
        )
        row = workspace.materialize(row, f"sweep-metrics-{i}")
        rows = row if rows is None else rows.unionByName(row)
    return rows.orderBy(F.col("ndcg_at_100").desc_nulls_last(), "setting")


def retrieval_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The retrieval stage end to end: split, relevant hold-out, implicit ALS,
    top-100 unseen candidates, ranking metrics; writes train, relevant test,
    candidates and metrics under ``out`` and returns the metrics row."""
    out = out or workspace.new_folder(spark, "retrieval")
    fit = fit_retrieval(tables.ratings(spark, folder), index_path=shared_index(spark, folder))
    fit.train.write.mode("overwrite").parquet(f"{out}/train")
    S.relevant_holdout(fit.test).write.mode("overwrite").parquet(f"{out}/relevant_test")
    A.als_candidates(fit.model, fit.index, fit.train, K).write.mode("overwrite").parquet(
        f"{out}/candidates"
    )
    fit.model.write().overwrite().save(f"{out}/model")
    cands = spark.read.parquet(f"{out}/candidates")
    relevant = spark.read.parquet(f"{out}/relevant_test")
    M.ranking_metrics(cands, relevant, K).write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def planted_preference_check(planted: DataFrame) -> DataFrame:
    """Retrieval on ratings with a known answer: users prefer their own group's movies.

    ``planted`` holds complete ratings plus ``user_group`` and ``movie_group``.
    Returns the share of top-10 candidates from the user's own group and the
    NDCG at 100 of ALS and of the popularity baseline on the same split.
    """
    groups = planted.select("movie_id", "movie_group").distinct()
    user_groups = planted.select("user_id", "user_group").distinct()
    ratings = planted.select("user_id", "movie_id", "rating", "rated_at")
    fit = fit_retrieval(ratings)
    relevant = S.relevant_holdout(fit.test)
    als = workspace.materialize(A.als_candidates(fit.model, fit.index, fit.train, K), "planted-als")
    pop = workspace.materialize(ranked_popular(fit.train, K), "planted-popular")
    own = (
        als.where(F.col("rank") <= 10)
        .join(user_groups, "user_id")
        .join(groups, "movie_id")
        .agg(F.avg((F.col("user_group") == F.col("movie_group")).cast("double")).alias("own_group_share"))
    )
    ndcg_als = M.ranking_metrics(als, relevant, K).select("ndcg_at_100").scalar()
    ndcg_pop = M.ranking_metrics(pop, relevant, K).select("ndcg_at_100").scalar()
    return own.select("own_group_share", ndcg_als.alias("ndcg_als"), ndcg_pop.alias("ndcg_popular"))

