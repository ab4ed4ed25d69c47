"""Split, candidate and evaluation jobs over the stored rating log.

The popularity baseline (the 100 most-rated train movies for every train user)
stands in for model output wherever a job needs candidates without fitting a
model, so its results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.operators import candidates as C
from marquee.operators import metrics as M
from marquee.operators import split as S
from marquee.sources import tables
from marquee.sources.csv_files import NO_GENRES, genre_list


def _split(spark: SparkSession, folder: str, threshold: float = 0.8):
    return S.chronological_split(tables.ratings(spark, folder), threshold)


def split_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train part of the per-user chronological split of the rating log at 0.8."""
    return _split(spark, folder)[0]


def split_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test part of the per-user chronological split of the rating log at 0.8."""
    return _split(spark, folder)[1]


def relevant_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows rated 4 or more: the movies evaluation counts as relevant."""
    return S.relevant_holdout(_split(spark, folder)[1])


def split_share(spark: SparkSession, folder: str) -> DataFrame:
    """Achieved train share of the split and the number of users without a test row."""
    return S.split_share(tables.ratings(spark, folder))


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows labelled 'fit' or 'validation' by a second chronological split."""
    return S.validation_split(split_train(spark, folder))


def popular_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most-rated train movies offered to every train user."""
    return C.popular_candidates(written_split(spark, folder)[0], 100)


def exclude_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity candidates minus the pairs each user already rated in train."""
    train = written_split(spark, folder)[0]
    return C.exclude_seen(C.popular_candidates(train, 100), train)


def ranked_popular(train: DataFrame, k: int = 100) -> DataFrame:
    """Unseen popularity candidates, ranked: the stand-in for model output."""
    return C.rank_candidates(C.exclude_seen(C.popular_candidates(train, k), train))


def rank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen popularity candidates ranked by score, then movie id."""
    return ranked_popular(written_split(spark, folder)[0])


def top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The final ten candidates per user, ranked 1 to 10."""
    return C.top_n(rank_candidates(spark, folder), 10)


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """Flatten nested per-user (movie_id, score) lists kept in column ``recommendations``."""
    return C.flatten_recommendations(nested, "recommendations")


def written_split(spark: SparkSession, folder: str):
    """(train, test) read back from one written split, for jobs that use them
    several times (scalar subqueries are planned apart and would recompute it)."""
    flagged = write_split(tables.ratings(spark, folder))
    return S.train_part(flagged), S.test_part(flagged)


def _ranked_and_relevant(spark: SparkSession, folder: str):
    train, test = written_split(spark, folder)
    return ranked_popular(train), S.relevant_holdout(test), test


def eval_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per evaluated user, the ranked predicted movies and the relevant movies."""
    ranked, relevant, _ = _ranked_and_relevant(spark, folder)
    return M.eval_lists(ranked, relevant)


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user precision at 100 of the popularity candidates."""
    ranked, relevant, _ = _ranked_and_relevant(spark, folder)
    return M.precision_at_k(ranked, relevant, 100)


def recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user recall at 100 of the popularity candidates."""
    ranked, relevant, _ = _ranked_and_relevant(spark, folder)
    return M.recall_at_k(ranked, relevant, 100)


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user NDCG at 100 of the popularity candidates."""
    ranked, relevant, _ = _ranked_and_relevant(spark, folder)
    return M.ndcg_at_k(ranked, relevant, 100)


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user average precision of the popularity candidates."""
    ranked, relevant, _ = _ranked_and_relevant(spark, folder)
    return M.average_precision(ranked, relevant)


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean precision, recall, NDCG at 100 and MAP over evaluated users, and their count."""
    ranked, relevant, _ = _ranked_and_relevant(spark, folder)
    return M.ranking_metrics(ranked, relevant, 100)


def evaluated_users(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have candidates, relevant movies, both, and any test row."""
    ranked, relevant, test = _ranked_and_relevant(spark, folder)
    return M.evaluated_users(ranked, relevant, test)


def write_split(ratings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Flag the split once and write it to the shared folder; later stages read
    the written table instead of recomputing the split."""
    return workspace.materialize(S.flag_split(ratings, threshold), "split")


def _contents(df: DataFrame) -> list[Column]:
    """Row count and an order-free digest of the rows."""
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return [F.count(F.lit(1)).alias("rows"), digest.alias("digest")]


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing what is there, and return it read back.

    Raises RuntimeError if the rows read back are not those written.
    """
    written = Observation()
    df.observe(written, *_contents(df)).write.mode("overwrite").parquet(path)
    back = df.sparkSession.read.parquet(path)
    if back.agg(*_contents(back)).first().asDict() != written.get:
        raise RuntimeError(f"{path} does not hold the rows written to it")
    return back


def write_stage_tables(ratings: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write what later stages need (train, relevant_test and the ranked popularity
    candidates) as Parquet folders under ``out``; each is returned read back."""
    flagged = write_split(ratings)
    train, test = S.train_part(flagged), S.test_part(flagged)
    train = write_stage(train, f"{out}/train")
    return {
        "train": train,
        "relevant_test": write_stage(S.relevant_holdout(test), f"{out}/relevant_test"),
        "candidates": write_stage(ranked_popular(train), f"{out}/candidates"),
    }


def popularity_baseline_eval(spark: SparkSession, folder: str) -> DataFrame:
    """The most-rated-movies baseline, end to end on the chronological hold-out."""
    stage = write_stage_tables(tables.ratings(spark, folder), workspace.new_folder(spark, "popularity-baseline"))
    return M.ranking_metrics(stage["candidates"], stage["relevant_test"], 100)


def parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Hand train, the relevant hold-out and the candidates to the next stage as
    Parquet, each checked when read back; returns train."""
    return write_stage_tables(tables.ratings(spark, folder), workspace.new_folder(spark, "stage-tables"))["train"]


def segmented_eval(spark: SparkSession, folder: str) -> DataFrame:
    """The popularity baseline per user category: for which tastes retrieval works and for which it fails."""
    train, test = written_split(spark, folder)
    genres = tables.movies(spark, folder).select("movie_id", genre_list(F.col("genres")).alias("genres"))
    return M.metrics_by_category(
        ranked_popular(train), S.relevant_holdout(test), M.favourite_genres(train, genres), NO_GENRES
    )
