"""Statistics per user and movie that new ratings update without a look at the old ones.

Stored are sums over current ratings: their number, total, total of squares and
latest time. A rating that replaces another adds the difference of both, so one
correction never counts twice, and keys without a change keep their stored row.
Half-star ratings add up exactly, in whatever order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.columns import ITEM, RATING, TIME, USER
from marquee.operators.latest import latest_ratings

KEY = ["kind", "id"]
_SUMS = ["n", "total", "squares"]


def _by_key(rows: DataFrame) -> DataFrame:
    """Sums per user and per movie of rows with n, total, squares and rated_at."""
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in (("user", USER), ("movie", ITEM))])
    return (
        rows.select(F.explode(keys).alias("key"), *_SUMS, TIME)
        .groupBy("key.kind", "key.id")
        .agg(*[F.sum(c).alias(c) for c in _SUMS], F.max(TIME).alias("last_rated_at"))
    )


def sum_ratings(current: DataFrame) -> DataFrame:
    """(kind, id, n, total, squares, last_rated_at) over a table with one rating per user and movie."""
    r = F.col(RATING).cast("double")
    return _by_key(current.select(USER, ITEM, TIME, F.lit(1).alias("n"), r.alias("total"), (r * r).alias("squares")))


def changed_ratings(current: DataFrame, arrived: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, rated_at, old_rating): the pairs that ``arrived`` adds or changes.

    A new rating replaces one that isn't later. One that repeats the current rating
    and time changes nothing. old_rating is null for new pairs.
    """
    pair = [USER, ITEM]
    new = latest_ratings(arrived)
    # Only pairs that arrived are looked up; a small delivery is sent to the large table, not the other way round.
    old = current.join(new.select(*pair), pair, "left_semi").select(
        *pair, F.col(RATING).alias("old_rating"), F.col(TIME).alias("old_time")
    )
    newer = F.col("old_time").isNull() | (F.col(TIME) > F.col("old_time"))
    corrected = (F.col(TIME) == F.col("old_time")) & (F.col(RATING) != F.col("old_rating"))
    changed = F.when(F.col(TIME).isNull(), F.col("old_time").isNull() & (F.col(RATING) != F.col("old_rating"))).otherwise(newer | corrected)
    return new.join(old, pair, "left").where(F.col("old_rating").isNull() | changed).drop("old_time")


def add_changes(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored sums with :func:`changed_ratings` added, and ``changed``: whether the key had any.

    The latest time only ever grows, as no rating is replaced by an earlier one.
    """
    r, old = F.col(RATING).cast("double"), F.coalesce(F.col("old_rating").cast("double"), F.lit(0.0))
    added = _by_key(changes.select(
        USER, ITEM, TIME, F.col("old_rating").isNull().cast("int").alias("n"),
        (r - old).alias("total"), (r * r - old * old).alias("squares"),
    ))
    more = added.select(*KEY, *[F.col(c).alias(f"_{c}") for c in (*_SUMS, "last_rated_at")])
    return sums.select(*KEY, *_SUMS, "last_rated_at").join(more, KEY, "full").select(
        *KEY,
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in _SUMS],
        F.greatest("last_rated_at", "_last_rated_at").alias("last_rated_at"),
        F.col("_n").isNotNull().alias("changed"),
    )


def read_statistics(sums: DataFrame) -> DataFrame:
    """The sums' means and sample deviations (0 for a single rating) in place of their totals."""
    n = F.col("n").cast("double")
    spread = F.greatest(n * F.col("squares") - F.col("total") * F.col("total"), F.lit(0.0))
    kept = [c for c in sums.columns if c not in (*KEY, *_SUMS)]
    return sums.select(
        *KEY, "n", (F.col("total") / n).alias("mean_rating"),
        F.when(n > 1, F.sqrt(spread / (n * (n - 1)))).otherwise(0.0).alias("std_rating"), *kept,
    )
