"""Tag-vector and content-embedding jobs over the stored tag scores."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from marquee import workspace
from marquee.operators import genome as G
from marquee.operators import reshape as R
from marquee.sources import tables

EMBEDDING_K = 45


def assemble_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One dense tag vector per movie in ascending tag order, gaps as 0."""
    return G.assemble_vectors(tables.genome_scores(spark, folder))


def standardize_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Tag vectors scaled to zero mean and unit sample deviation per tag."""
    return G.standardize_vectors(assemble_vectors(spark, folder))


def center_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Tag vectors with each tag's mean subtracted."""
    return G.center_vectors(assemble_vectors(spark, folder))


def normalize_l2(spark: SparkSession, folder: str) -> DataFrame:
    """Tag vectors scaled to unit Euclidean length."""
    return G.normalize_vectors(assemble_vectors(spark, folder), 2)


def normalize_l1(spark: SparkSession, folder: str) -> DataFrame:
    """Tag vectors scaled so their absolute values sum to one."""
    return G.normalize_vectors(assemble_vectors(spark, folder), 1)


def normalize_p(spark: SparkSession, folder: str) -> DataFrame:
    """Tag vectors at unit length under the 3-norm and under the largest-entry norm."""
    return G.normalize_columns(assemble_vectors(spark, folder), {"normed_3": 3, "normed_max": float("inf")})


def _centered(spark: SparkSession, folder: str) -> DataFrame:
    return workspace.materialize(center_vectors(spark, folder), "centered-vectors")


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Share and running total of variance for every principal component."""
    centered = _centered(spark, folder)
    return G.variance_table(spark, G.fit_components(centered, "centered", EMBEDDING_K))


def pca_choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest component count reaching 70 % and 90 % of the variance."""
    return G.choose_k(pca_variance(spark, folder), (0.7, 0.9))


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised tag vectors projected onto their top 45 principal components."""
    scaled = workspace.materialize(standardize_vectors(spark, folder), "scaled-vectors")
    comps = G.fit_components(scaled, "scaled", EMBEDDING_K)
    return G.project(scaled, "scaled", comps, "pca")


def build_item_embeddings(genome: DataFrame, out: str, k: int = EMBEDDING_K) -> DataFrame:
    """Fill, pack, centre and project the tag scores; write the model and the embeddings.

    ``out/model`` keeps what scoring new movies needs: the tag order, the
    per-dimension means, the oriented components and every variance share.
    ``out/embeddings`` holds (movie_id, embedding). Returns the embeddings read back.
    """
    spark = genome.sparkSession
    vocab = G.tag_vocabulary(genome)
    vectors = G.assemble_vectors(genome, vocab)
    vectors.write.mode("overwrite").parquet(f"{out}/vectors")
    vectors = spark.read.parquet(f"{out}/vectors")
    centered, means = G.centering(vectors)
    centered.write.mode("overwrite").parquet(f"{out}/centered")
    centered = spark.read.parquet(f"{out}/centered")
    comps = G.fit_components(centered, "centered", k)
    model_rows = [
        (j + 1, [float(x) for x in comps.matrix[:, j]], float(comps.shares[j])) for j in range(comps.k)
    ]
    spark.createDataFrame(model_rows, "component int, loadings array<double>, share double") \
        .write.mode("overwrite").parquet(f"{out}/model/components")
    spark.createDataFrame([(i + 1, t) for i, t in enumerate(vocab)], "position int, tag_id int") \
        .write.mode("overwrite").parquet(f"{out}/model/tag_order")
    spark.createDataFrame([(i + 1, float(m)) for i, m in enumerate(means)], "position int, mean double") \
        .write.mode("overwrite").parquet(f"{out}/model/means")
    G.variance_table(spark, comps).write.mode("overwrite").parquet(f"{out}/model/variance")
    spark.createDataFrame([(json.dumps({"k": comps.k, "dimensions": len(vocab)}),)], "info string") \
        .write.mode("overwrite").parquet(f"{out}/model/info")
    G.project(centered, "centered", comps, "embedding").write.mode("overwrite").parquet(
        f"{out}/embeddings"
    )
    return spark.read.parquet(f"{out}/embeddings")


def item_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """45-dimensional movie embeddings, written with their model."""
    out = workspace.new_folder(spark, "item-embeddings")
    return build_item_embeddings(tables.genome_scores(spark, folder), out)


def pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The movie-by-tag matrix, one column per tag, missing cells null."""
    return R.pivot_table(tables.genome_scores(spark, folder), "movie_id", "tag_id", "relevance", "max")


def tag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The movie-by-tag matrix with missing cells filled with 0."""
    return R.pivot_genome_scores(tables.genome_scores(spark, folder), agg_func="max")
