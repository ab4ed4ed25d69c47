"""Candidate lists: the popularity baseline, flattening, seen-pair removal,
ranking with a fixed tie-break and the final short list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.columns import ITEM, RANK, SCORE, USER


def most_rated(train: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` movies with the most train rows (every row counts), ties to the smaller id.

    Planned as a distributed top-k (per-partition top k, then one merge of at
    most k rows per partition), so its size is bounded by ``k``.
    """
    counts = (
        train.where(F.col(ITEM).isNotNull())
        .groupBy(ITEM)
        .agg(F.count(F.lit(1)).cast("double").alias(SCORE))
    )
    return counts.orderBy(F.col(SCORE).desc(), F.col(ITEM).asc()).limit(k)


def popular_candidates(train: DataFrame, k: int = 100) -> DataFrame:
    """Offer every train user the ``k`` most-rated train movies, scored by their count.

    Seen pairs are kept; :func:`exclude_seen` removes them. The top-k list is
    packed into one value of at most ``k`` elements, evaluated once as a scalar
    subquery and expanded for each user.
    """
    top = most_rated(train, k).agg(
        F.collect_list(F.struct(F.col(ITEM), F.col(SCORE))).alias("_top")
    )
    users = train.select(USER).distinct()
    return users.select(USER, F.inline(top.scalar()))


def flatten_recommendations(nested: DataFrame, list_col: str = "recommendations") -> DataFrame:
    """One row per list element with its 1-based position ``pos``.

    The list holds structs with ``movie_id`` and ``score`` fields (model
    output). Empty or null lists and null elements give no rows.
    """
    exploded = nested.select(USER, F.posexplode(list_col).alias("_pos", "_rec"))
    return exploded.where(F.col("_rec").isNotNull()).select(
        USER,
        F.col(f"_rec.{ITEM}").alias(ITEM),
        F.col(f"_rec.{SCORE}").cast("double").alias(SCORE),
        (F.col("_pos") + 1).cast("int").alias("pos"),
    )


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Candidate rows whose (user, movie) pair does not occur in ``seen``.

    A seen row with a null rating still counts as seen. Columns are unchanged
    and nothing else is deduplicated. Each user's distinct seen movies, at most the
    catalog, are gathered and meet the candidates by user. Candidates mostly lie
    together by user already and are ranked by user next, so they need no shuffle.
    """
    lists = seen.groupBy(F.col(USER).alias("_user")).agg(F.collect_set(ITEM).alias("_seen"))
    found = F.coalesce(F.array_contains("_seen", F.col(ITEM)), F.lit(False))
    return candidates.join(lists, F.col(USER) == F.col("_user"), "left").where(~found).select(*candidates.columns)


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``rank``: 1.. per user by score descending, then movie id ascending.

    Carrying the rank keeps list order explicit across later shuffles. Each
    user's window holds only that user's candidate list, whose length the
    retrieval step bounds.
    """
    order = Window.partitionBy(USER).orderBy(F.col(SCORE).desc(), F.col(ITEM).asc())
    return candidates.withColumn(RANK, F.row_number().over(order).cast("int"))


def top_n(scored: DataFrame, n: int = 10) -> DataFrame:
    """Per user the ``n`` rows with the highest score, ties to the smaller movie id,
    ranked 1..n. The filter on ``row_number`` lets Spark limit each group
    before the shuffle."""
    order = Window.partitionBy(USER).orderBy(F.col(SCORE).desc(), F.col(ITEM).asc())
    return (
        scored.select(USER, ITEM, SCORE)
        .withColumn(RANK, F.row_number().over(order).cast("int"))
        .where(F.col(RANK) <= n)
    )
