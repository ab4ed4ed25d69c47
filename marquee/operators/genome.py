"""Movie tag vectors and PCA content embeddings.

The long-form tag scores are packed into one dense vector per movie in
ascending tag order (missing cells 0). The tag vocabulary is the only thing
read to the driver; its size is checked. Scaling and PCA are MLlib fits whose
statistics are tree-aggregated over the movies; the covariance is d x d for d
tags, so the driver-side eigendecomposition grows with the vocabulary, never
with the number of movies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.columns import ITEM

MAX_VOCABULARY = 100_000
# Components whose share of the variance is below this are numerically zero.
ZERO_SHARE = 1e-12


def tag_vocabulary(genome: DataFrame) -> list[int]:
    """Sorted distinct tag ids (the vector layout), checked against MAX_VOCABULARY."""
    tags = genome.where(F.col("tag_id").isNotNull()).select("tag_id").distinct()
    head = tags.orderBy("tag_id").limit(MAX_VOCABULARY + 1).collect()
    if len(head) > MAX_VOCABULARY:
        raise ValueError(f"more than {MAX_VOCABULARY} distinct tags; vectors would not fit")
    return [int(r["tag_id"]) for r in head]


def assemble_vectors(genome: DataFrame, vocabulary: list[int] | None = None,
                     output_col: str = "features") -> DataFrame:
    """One row per movie with its tag scores as ``array<double>`` in vocabulary order.

    Each tag is mapped to its vector position through a broadcast of the
    vocabulary (bounded by MAX_VOCABULARY). Rows are hash-partitioned by movie
    once; the per-cell and per-movie aggregates reuse that partitioning.
    Repeated cells keep their largest score; absent or null cells become 0.
    """
    spark = genome.sparkSession
    vocab = tag_vocabulary(genome) if vocabulary is None else vocabulary
    positions = spark.createDataFrame(list(enumerate(vocab)), "_pos int, tag_id int")
    cells = (
        genome.join(F.broadcast(positions), "tag_id")
        .repartition(ITEM)
        .groupBy(ITEM, "_pos")
        .agg(F.max(F.col("relevance").cast("double")).alias("_r"))
    )
    d = len(vocab)
    packed = cells.groupBy(ITEM).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_r"))).alias("_cells")
    )
    # The cells are sorted by position; a position's value sits at its index
    # minus the number of missing positions before it, so each lookup is O(1)
    # plus a scan of the (few) missing positions.
    present = F.transform("_cells", lambda c: c["_pos"])
    values = F.transform("_cells", lambda c: c["_r"])
    missing = F.array_except(F.sequence(F.lit(0), F.lit(d - 1)), present)
    staged = packed.select(ITEM, values.alias("_v"), missing.alias("_miss"))

    def cell(i):
        shift = F.size(F.filter("_miss", lambda x: x < i))
        value = F.try_element_at("_v", i - shift + 1)
        return F.when(F.array_contains("_miss", i), F.lit(0.0)).otherwise(F.coalesce(value, F.lit(0.0)))

    return staged.select(ITEM, F.transform(F.sequence(F.lit(0), F.lit(d - 1)), cell).alias(output_col))


def _scale(vectors: DataFrame, input_col: str, output_col: str, with_mean: bool,
           with_std: bool) -> DataFrame:
    return _fit_scale(vectors, input_col, output_col, with_mean, with_std)[0]


def _fit_scale(vectors, input_col, output_col, with_mean, with_std):
    vec = vectors.select(ITEM, array_to_vector(F.col(input_col)).alias("_v"))
    model = StandardScaler(withMean=with_mean, withStd=with_std, inputCol="_v",
                           outputCol="_s").fit(vec)
    out = model.transform(vec).select(ITEM, vector_to_array(F.col("_s")).alias(output_col))
    return out, model


def centering(vectors: DataFrame, input_col: str = "features",
              output_col: str = "centered") -> tuple[DataFrame, np.ndarray]:
    """Centred vectors and the per-dimension means that were subtracted."""
    out, model = _fit_scale(vectors, input_col, output_col, True, False)
    return out, np.asarray(model.mean.toArray(), dtype=float)


def standardize_vectors(vectors: DataFrame, input_col: str = "features",
                        output_col: str = "scaled") -> DataFrame:
    """(x - mean) / sample deviation per dimension; a constant dimension becomes 0."""
    return _scale(vectors, input_col, output_col, True, True)


def center_vectors(vectors: DataFrame, input_col: str = "features",
                   output_col: str = "centered") -> DataFrame:
    """x - mean per dimension, not scaled."""
    return _scale(vectors, input_col, output_col, True, False)


def _norm(x: Column, p: float) -> Column:
    if not p >= 1:
        raise ValueError(f"p must be 1 or more, not {p}")
    if p == float("inf"):
        return F.aggregate(x, F.lit(0.0), lambda acc, v: F.greatest(acc, F.abs(v)))
    if p == 1:
        return F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.abs(v))
    if p != 2:
        return F.pow(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.pow(F.abs(v), F.lit(float(p)))), F.lit(1 / p))
    return F.sqrt(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v))


def _divided(x: Column, by: Column) -> Column:
    return F.transform(x, lambda v: v / by)


def normalize_columns(vectors: DataFrame, norms: dict[str, float], input_col: str = "features") -> DataFrame:
    """movie_id and, for each entry of ``norms``, a column with x divided by that p-norm."""
    sized = vectors.select(ITEM, input_col, *[_norm(F.col(input_col), p).alias(f"_{c}") for c, p in norms.items()])
    lengths = {c: F.nullif(F.col(f"_{c}"), F.lit(0.0)) for c in norms}
    scaled = [_divided(F.col(input_col), n) for n in lengths.values()]
    return sized.select(
        ITEM, *[F.when(F.col(f"_{c}") > 0, x).otherwise(F.col(input_col)).alias(c) for c, x in zip(norms, scaled, strict=True)]
    )


def normalize_vectors(vectors: DataFrame, p: float = 2, input_col: str = "features",
                      output_col: str = "normed") -> DataFrame:
    """x divided by its p-norm (p from 1 to infinity); a zero vector stays zero.

    The norm is computed once per row in its own projection, then each element
    is divided by it.
    """
    with_norm = vectors.select(ITEM, input_col, _norm(F.col(input_col), p).alias("_norm"))
    return with_norm.select(
        ITEM,
        F.when(F.col("_norm") > 0, F.transform(input_col, lambda v: v / F.col("_norm")))
        .otherwise(F.col(input_col))
        .alias(output_col),
    )


@dataclass
class Components:
    """Principal components of a set of centred vectors, oriented deterministically.

    ``matrix`` is d x k with unit columns in order of descending eigenvalue;
    each column's entry of largest absolute value is positive (lowest index on
    ties). ``signs`` holds +1 or -1 per column relative to the fitted model, or
    0 for a component with no variance. ``shares`` holds every component's
    share of the total variance (length d).
    """

    matrix: np.ndarray
    signs: np.ndarray
    shares: np.ndarray
    model: object = None

    @property
    def k(self) -> int:
        return self.matrix.shape[1]


def fit_components(vectors: DataFrame, input_col: str, k: int) -> Components:
    """Fit PCA on already centred (or standardised) vectors; all d variance shares
    are kept, the first ``k`` components are oriented and returned."""
    vec = vectors.select(array_to_vector(F.col(input_col)).alias("_v"))
    d = len(vectors.select(input_col).first()[0])
    model = PCA(k=d, inputCol="_v", outputCol="_p").fit(vec)
    shares = np.clip(np.asarray(model.explainedVariance.toArray(), dtype=float), 0.0, None)
    total = shares.sum()
    shares = shares / total if total > 0 else shares
    raw = np.asarray(model.pc.toArray(), dtype=float)[:, : min(k, d)]
    signs = np.ones(raw.shape[1])
    for j in range(raw.shape[1]):
        i = int(np.argmax(np.abs(raw[:, j])))
        if raw[i, j] < 0:
            signs[j] = -1.0
        if shares[j] <= ZERO_SHARE:
            signs[j] = 0.0
    matrix = raw * np.where(signs == 0, 1.0, signs)
    return Components(matrix, signs, shares, model)


def project(vectors: DataFrame, input_col: str, comps: Components, output_col: str) -> DataFrame:
    """Dot products of each vector with the oriented components, computed by the
    fitted MLlib model; coordinates on zero-variance components are 0."""
    vec = vectors.select(ITEM, array_to_vector(F.col(input_col)).alias("_v"))
    coords = vector_to_array(F.col("_p"))
    signs = [float(x) for x in comps.signs]
    return comps.model.transform(vec).select(
        ITEM,
        F.array(*[coords[j] * F.lit(signs[j]) + F.lit(0.0) for j in range(comps.k)]).alias(output_col),
    )


def variance_table(spark, comps: Components) -> DataFrame:
    """(component, share, cumulative) for every component; d rows."""
    cumulative = np.cumsum(comps.shares)
    rows = [(i + 1, float(s), float(c)) for i, (s, c) in enumerate(zip(comps.shares, cumulative))]
    return spark.createDataFrame(rows, "component int, share double, cumulative double")


def choose_k(variance: DataFrame, thresholds=(0.7, 0.9)) -> DataFrame:
    """Per threshold t, the smallest component count whose cumulative share reaches t."""
    rows = [
        variance.where(F.col("cumulative") >= F.lit(float(t))).agg(
            F.lit(float(t)).alias("threshold"), F.min("component").cast("int").alias("k")
        )
        for t in thresholds
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
