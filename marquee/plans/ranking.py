"""The ranking stage: features for each user's candidates, a boosted-tree
ranker trained on a validation slice of train, and the final top 10."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.operators import als as A
from marquee.operators import candidates as C
from marquee.operators import content as Co
from marquee.operators import features as Fe
from marquee.operators import ranker as R
from marquee.operators import split as S
from marquee.plans import genome
from marquee.plans.evaluation import write_split
from marquee.plans.features import C_PRIOR, K_SHRINKAGE, REG
from marquee.sources import tables

K = 100


def candidate_feature_table(train: DataFrame, ranked: DataFrame, embeddings: DataFrame) -> DataFrame:
    """The ranker's feature rows for ``ranked`` candidates, every feature fitted on ``train``."""
    feats = Fe.bias_tables(train, K_SHRINKAGE, C_PRIOR, REG)
    profiles = workspace.materialize(
        Co.user_profiles(feats["residual_weights"], embeddings, genome.EMBEDDING_K), "profiles"
    )
    matched = Co.profile_cosine(ranked, profiles, embeddings, genome.EMBEDDING_K)
    return Co.candidate_features(matched, feats["user_features"], feats["user_bias"],
                                 feats["item_features"], feats["item_bias"])


def _als_ranked(train: DataFrame, ratings: DataFrame, index_path: str, label: str,
                save_to: str | None = None) -> DataFrame:
    index = A.id_index(ratings, index_path)
    indexed = workspace.materialize(A.to_indexed(train, index), f"indexed-{label}")
    model = A.fit_als(indexed)
    if save_to:
        model.write().overwrite().save(save_to)
    return workspace.materialize(A.als_candidates(model, index, train, K), f"candidates-{label}")


def ranking_stage(ratings: DataFrame, genome_scores: DataFrame, out: str) -> dict[str, DataFrame]:
    """Train the ranker on the validation slice and score the serving candidates.

    Writes under ``out``: embeddings, labelled training features, serving
    features, scores, the final top 10 and the retrieval and ranking models;
    returns scores and top 10.
    """
    spark = ratings.sparkSession
    flagged = write_split(ratings)
    train = S.train_part(flagged)
    sliced = workspace.materialize(S.validation_split(train), "validation-split")
    fit_part = sliced.where(F.col("slice") == "fit").drop("slice")
    valid = sliced.where(F.col("slice") == "validation").drop("slice")
    emb = genome.build_item_embeddings(genome_scores, f"{out}/item_embeddings")
    index_path = f"{out}/id_index"

    fit_ranked = _als_ranked(fit_part, ratings, index_path, "fit")
    labelled = R.label_candidates(
        candidate_feature_table(fit_part, fit_ranked, emb), S.relevant_holdout(valid)
    )
    labelled = R.with_known_taste(labelled, valid)
    labelled.write.mode("overwrite").parquet(f"{out}/training_features")
    model = R.train_ranker(spark.read.parquet(f"{out}/training_features"))
    model.write().overwrite().save(f"{out}/ranker")

    serve_ranked = _als_ranked(train, ratings, index_path, "serve", f"{out}/retrieval")
    candidate_feature_table(train, serve_ranked, emb).write.mode("overwrite").parquet(
        f"{out}/serving_features"
    )
    scores = R.score_candidates(model, spark.read.parquet(f"{out}/serving_features"))
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    C.top_n(scores, 10).write.mode("overwrite").parquet(f"{out}/top10")
    return {"scores": scores, "top10": spark.read.parquet(f"{out}/top10")}


def rerank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Ranker scores for every ALS candidate of every user."""
    out = workspace.new_folder(spark, "ranking")
    stage = ranking_stage(tables.ratings(spark, folder), tables.genome_scores(spark, folder), out)
    return stage["scores"]


def rerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """The final reranked top 10 per user."""
    out = workspace.new_folder(spark, "ranking")
    stage = ranking_stage(tables.ratings(spark, folder), tables.genome_scores(spark, folder), out)
    return stage["top10"]
