"""Collaborative-filtering retrieval with MLlib ALS.

ALS needs 32-bit ids, while user and movie ids here are 64-bit. A dense index
table maps every id to 0..m-1 per kind; it is written once and extended, never
renumbered, so a model and its mapped results stay valid across runs.

Retrieval takes each user's top k movies by factor dot product and removes
pairs seen in train, leaving at most k candidates. The backfill variant passes
over seen movies while it looks for the top k, so they cannot shorten a list
that the catalog can fill.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.columns import ITEM, RATING, SCORE, USER
from marquee.functions.ordering import dense_index
from marquee.operators.candidates import exclude_seen, rank_candidates
from marquee.operators.nearest import top_lists
from marquee.workspace import path_exists, write_whole

# The retrieval settings chosen for the rating log: implicit feedback with
# confidence 1 + alpha * r, rank 50, 10 iterations, regParam 0.2, seed 2026.
IMPLICIT_SETTINGS = {
    "rank": 50,
    "maxIter": 10,
    "regParam": 0.2,
    "alpha": 3.0,
    "implicitPrefs": True,
    "nonnegative": False,
    "coldStartStrategy": "drop",
    "seed": 2026,
}

USER_IDX = "user_idx"
ITEM_IDX = "item_idx"


def _ids(ratings: DataFrame) -> DataFrame:
    users = ratings.select(F.lit("user").alias("kind"), F.col(USER).alias("id"))
    movies = ratings.select(F.lit("movie").alias("kind"), F.col(ITEM).alias("id"))
    return users.unionByName(movies).where(F.col("id").isNotNull())


def build_id_index(ratings: DataFrame) -> DataFrame:
    """(kind, id, idx): per kind, the distinct non-null ids numbered 0..m-1."""
    return dense_index(_ids(ratings), "id", ["kind"])


def _missing_ids(index: DataFrame, ratings: DataFrame) -> DataFrame:
    return _ids(ratings).join(index.select("kind", "id"), ["kind", "id"], "left_anti")


def extend_id_index(index: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rows to append to ``index`` for ids it lacks, numbered after its largest idx."""
    fresh = dense_index(_missing_ids(index, ratings), "id", ["kind"])
    # One row per kind ('user', 'movie').
    tops = index.groupBy("kind").agg((F.max("idx") + 1).alias("_base"))
    return fresh.join(F.broadcast(tops), "kind", "left").select(
        "kind", "id", (F.col("idx") + F.coalesce(F.col("_base"), F.lit(0))).cast("int").alias("idx")
    )


def id_index(ratings: DataFrame, path: str) -> DataFrame:
    """The persisted index at ``path``: read it, append ids it lacks, and return it.

    The first run writes the whole index; later runs only append, so an id keeps
    its idx for good. An index folder that has lost its files raises an error, as
    new numbers would not fit the models saved with the old ones.
    """
    spark = ratings.sparkSession
    if not path_exists(spark, path):
        write_whole(build_id_index(ratings), path)
        return spark.read.parquet(path)
    index = spark.read.parquet(path)
    if _missing_ids(index, ratings).isEmpty():
        return index
    extend_id_index(index, ratings).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _kind(index: DataFrame, kind: str, id_name: str, idx_name: str) -> DataFrame:
    return index.where(F.col("kind") == kind).select(
        F.col("id").alias(id_name), F.col("idx").alias(idx_name)
    )


def to_indexed(ratings: DataFrame, index: DataFrame) -> DataFrame:
    """Complete rating rows (no null id or rating) with 32-bit user and movie indices."""
    complete = ratings.where(
        F.col(USER).isNotNull() & F.col(ITEM).isNotNull() & F.col(RATING).isNotNull()
    )
    return (
        complete.select(USER, ITEM, F.col(RATING).cast("float").alias(RATING))
        .join(_kind(index, "user", USER, USER_IDX), USER)
        .join(_kind(index, "movie", ITEM, ITEM_IDX), ITEM)
        .select(USER_IDX, ITEM_IDX, RATING)
    )


def fit_als(indexed: DataFrame, **settings) -> ALSModel:
    """Fit ALS on indexed ratings; ``settings`` override IMPLICIT_SETTINGS.

    Users and movies are dealt into as many blocks as the session runs tasks at
    once, ten at least; ``numUserBlocks`` and ``numItemBlocks`` override that.
    Movie factors are checkpointed in each iteration (MLlib's default is every
    tenth), upon which the shuffled factors of earlier ones leave the disk.
    """
    blocks = max(10, indexed.sparkSession.sparkContext.defaultParallelism)
    params = {"numUserBlocks": blocks, "numItemBlocks": blocks, "checkpointInterval": 1, **IMPLICIT_SETTINGS, **settings}
    als = ALS(userCol=USER_IDX, itemCol=ITEM_IDX, ratingCol=RATING, **params)
    return als.fit(indexed)


def factor_tables(model: ALSModel, index: DataFrame) -> DataFrame:
    """(kind, id, factors) for every user and movie of the model, original ids."""
    users = model.userFactors.join(
        _kind(index, "user", "_id", "id"), "id"
    ).select(F.lit("user").alias("kind"), F.col("_id").alias("id"), "features")
    movies = model.itemFactors.join(
        _kind(index, "movie", "_id", "id"), "id"
    ).select(F.lit("movie").alias("kind"), F.col("_id").alias("id"), "features")
    return users.unionByName(movies).withColumnRenamed("features", "factors")


def recommend(model: ALSModel, index: DataFrame, k: int, seen: DataFrame | None = None) -> DataFrame:
    """Each model user's top ``k`` movies by score: (user_id, movie_id, score).

    Pairs of ``seen``, if given, are passed over, so that a user gets ``k`` others.
    Equal scores go to the smaller movie id.
    """
    users = model.userFactors.join(_kind(index, "user", "_id", "id"), "id").select(F.col("_id").alias("id"), F.col("features").alias("vector"))
    movies = model.itemFactors.join(_kind(index, "movie", "_id", "id"), "id").select(F.col("_id").alias("id"), F.col("features").alias("vector"))
    if seen is None:
        users = users.withColumn("without", F.lit(None).cast("array<long>"))
    else:
        # Distinct first, so a user's list is no longer than the catalog.
        pairs = seen.where(F.col(ITEM).isNotNull()).select(USER, ITEM).distinct()
        users = users.join(pairs.groupBy(F.col(USER).alias("id")).agg(F.collect_list(ITEM).alias("without")), "id", "left")
    return top_lists(users, movies, k).select(
        F.col("id").alias(USER), F.col("target").alias(ITEM), F.col("score").cast("double").alias(SCORE)
    )


def als_candidates(model: ALSModel, index: DataFrame, train: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` by score, minus pairs seen in train, ranked: at most ``k`` per user."""
    return rank_candidates(exclude_seen(recommend(model, index, k), train))


def als_candidates_backfill(model: ALSModel, index: DataFrame, train: DataFrame,
                            k: int = 100) -> DataFrame:
    """Exactly ``k`` unseen candidates per user where the catalog allows, however long their history."""
    return rank_candidates(recommend(model, index, k, seen=train))
