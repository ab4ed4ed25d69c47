"""Profiles of the rating log and the tag-score matrix.

Every statistic is an aggregate over the whole table; exact quartiles come
from distributed order statistics (:mod:`marquee.functions.ordering`), never
from a sort in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.columns import ITEM, RATING, TIME, USER
from marquee.functions.binning import equal_width_histogram
from marquee.functions.ordering import exact_quantiles, value_positions
from marquee.functions.scalars import row_value

SUMMARY_COLUMNS = (USER, ITEM, RATING)
QUARTILES = (0.25, 0.5, 0.75)


def null_patterns(ratings: DataFrame) -> DataFrame:
    """Rows per combination of null flags of the four rating-log columns."""
    flags = [F.col(c).isNull().alias(f"{c}_null") for c in (USER, ITEM, RATING, TIME)]
    return ratings.select(*flags).groupBy(*[f"{c}_null" for c in (USER, ITEM, RATING, TIME)]).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _long_form(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """(label, value) rows: each listed column's values as doubles."""
    packed = F.array(
        *[F.struct(F.lit(c).alias(label), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(F.inline(packed))


def describe(values: DataFrame, group_col: str, groups: Sequence[str], exact: bool = True,
             accuracy: int = 10_000) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max of ``value`` per group.

    ``groups`` lists the groups to report, so a group with no values still gets
    a row (count 0, other statistics null).
    """
    v = F.col("value")
    basic = values.groupBy(group_col).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    if exact:
        quarts = exact_quantiles(values, "value", QUARTILES, [group_col]).select(
            group_col, F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
        )
    else:
        quarts = values.groupBy(group_col).agg(
            F.percentile_approx(v, list(QUARTILES), accuracy).alias("_q")
        ).select(group_col, *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])
    spark = values.sparkSession
    wanted = spark.createDataFrame([(g,) for g in groups], f"{group_col} string")
    return (
        wanted.join(basic, group_col, "left")
        .join(quarts, group_col, "left")
        .select(
            group_col,
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def column_summary(ratings: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS,
                   exact: bool = True) -> DataFrame:
    """Describe each numeric column; quartiles exact or approximate (rank error 1e-4 * m)."""
    return describe(_long_form(ratings, columns, "column"), "column", columns, exact)


def user_activity(ratings: DataFrame) -> DataFrame:
    """Non-null ratings per user (0 when all are null), ordered by n, then user."""
    return (
        ratings.groupBy(USER)
        .agg(F.count(RATING).alias("n"))
        .orderBy(F.col("n").asc(), F.col(USER).asc())
    )


def item_activity(ratings: DataFrame) -> DataFrame:
    """Non-null ratings per movie id, null ids ignored, ordered by n, then movie."""
    return (
        ratings.where(F.col(ITEM).isNotNull())
        .groupBy(ITEM)
        .agg(F.count(RATING).alias("n"))
        .orderBy(F.col("n").asc(), F.col(ITEM).asc())
    )


def _activity_long(ratings: DataFrame) -> DataFrame:
    """(entity, id, n) for users and movies."""
    users = ratings.groupBy(USER).agg(F.count(RATING).alias("n")).select(
        F.lit("user").alias("entity"), F.col(USER).alias("id"), "n"
    )
    items = (
        ratings.where(F.col(ITEM).isNotNull())
        .groupBy(ITEM)
        .agg(F.count(RATING).alias("n"))
        .select(F.lit("movie").alias("entity"), F.col(ITEM).alias("id"), "n")
    )
    return users.unionByName(items)


def activity_summary(ratings: DataFrame) -> DataFrame:
    """Distribution of ratings per user and per movie (rows 'user' and 'movie')."""
    values = _activity_long(ratings).select("entity", F.col("n").cast("double").alias("value"))
    return describe(values, "entity", ("user", "movie"))


def activity_histogram(ratings: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ratings per user and per movie, every bin reported."""
    return equal_width_histogram(_activity_long(ratings), "entity", "n", bins)


def tail_histogram(ratings: DataFrame, movie_bound: int = 10, movie_bins: int = 9,
                   user_bound: int = 40, user_bins: int = 10) -> DataFrame:
    """Histograms of the low-activity tail: movies below ``movie_bound`` ratings and
    users below ``user_bound``; an entity with no such rows gives no rows."""
    act = _activity_long(ratings)
    movies = equal_width_histogram(
        act.where((F.col("entity") == "movie") & (F.col("n") < movie_bound)), "entity", "n", movie_bins
    )
    users = equal_width_histogram(
        act.where((F.col("entity") == "user") & (F.col("n") < user_bound)), "entity", "n", user_bins
    )
    return movies.unionByName(users)


def long_tail_share(ratings: DataFrame, bounds: Sequence[int] = (5, 10)) -> DataFrame:
    """Share of rated movies with strictly fewer than each bound of ratings."""
    counts = item_activity(ratings)
    return counts.agg(
        F.count(F.lit(1)).alias("movies"),
        *[F.avg((F.col("n") < b).cast("double")).alias(f"share_lt_{b}") for b in bounds],
    )


def low_activity(ratings: DataFrame, movie_bound: int = 10, user_bound: int = 40) -> DataFrame:
    """The tail itself: movies with fewer than ``movie_bound`` ratings and users with
    fewer than ``user_bound``, ordered by entity, n, id."""
    act = _activity_long(ratings)
    tail = act.where(
        ((F.col("entity") == "movie") & (F.col("n") < movie_bound))
        | ((F.col("entity") == "user") & (F.col("n") < user_bound))
    )
    return tail.orderBy("entity", "n", "id")


def matrix_density(ratings: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """rows, distinct users, distinct non-null movies and 100 * rows / (users * movies).

    With ``approximate`` the distinct counts are HyperLogLog++ estimates with
    relative standard deviation ``rsd``.
    """
    if approximate:
        users = F.approx_count_distinct(USER, rsd)
        movies = F.approx_count_distinct(ITEM, rsd)
    else:
        users = F.count_distinct(USER)
        movies = F.count_distinct(ITEM)
    counts = ratings.agg(
        F.count(F.lit(1)).alias("rows"), users.alias("users"), movies.alias("movies")
    )
    denom = F.col("users").cast("double") * F.col("movies").cast("double")
    return counts.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.col("users").cast("bigint").alias("users"),
        F.col("movies").cast("bigint").alias("movies"),
        F.when(denom > 0, F.lit(100.0) * F.col("rows") / denom).alias("density_pct"),
    )


def profile_report(ratings: DataFrame) -> DataFrame:
    """One row per metric name with a double value: size, distinct users and
    movies, density, null counts, activity range, rating moments, long-tail
    shares and the first and last rating time in epoch seconds."""
    r = F.col(RATING).cast("double")
    totals = ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(USER).alias("users"),
        F.count_distinct(ITEM).alias("movies"),
        F.count_if(F.col(ITEM).isNull()).alias("null_movie_id"),
        F.count_if(F.col(RATING).isNull()).alias("null_rating"),
        F.count_if(F.col(TIME).isNull()).alias("null_rated_at"),
        F.avg(r).alias("mean_rating"),
        F.stddev_samp(r).alias("std_rating"),
        F.min(F.unix_seconds(F.col(TIME))).alias("first_rated_at"),
        F.max(F.unix_seconds(F.col(TIME))).alias("last_rated_at"),
    )
    per_user = ratings.groupBy(USER).agg(F.count(RATING).alias("n")).agg(
        F.min("n").alias("min_user_ratings"), F.max("n").alias("max_user_ratings")
    )
    tail = long_tail_share(ratings).select(
        F.col("share_lt_5").alias("share_movies_lt_5"), F.col("share_lt_10").alias("share_movies_lt_10")
    )
    extra = row_value(per_user)
    shares = row_value(tail)
    wide = totals.select(
        "*",
        extra["min_user_ratings"].alias("min_user_ratings"),
        extra["max_user_ratings"].alias("max_user_ratings"),
        shares["share_movies_lt_5"].alias("share_movies_lt_5"),
        shares["share_movies_lt_10"].alias("share_movies_lt_10"),
    )
    denom = F.col("users").cast("double") * F.col("movies").cast("double")
    wide = wide.withColumn(
        "density_pct", F.when(denom > 0, F.lit(100.0) * F.col("rows") / denom)
    )
    names = [
        "rows", "users", "movies", "density_pct", "null_movie_id", "null_rating", "null_rated_at",
        "min_user_ratings", "max_user_ratings", "mean_rating", "std_rating",
        "share_movies_lt_5", "share_movies_lt_10", "first_rated_at", "last_rated_at",
    ]
    packed = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                       for n in names])
    return wide.select(F.inline(packed))


def genome_completeness(genome: DataFrame) -> DataFrame:
    """movies, tags, cells with a non-null score, missing cells, repeated rows, null scores."""
    rel = F.col("relevance")
    totals = genome.agg(
        F.count_distinct(ITEM).alias("movies"),
        F.count_distinct("tag_id").alias("tags"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(rel.isNull()).alias("null_relevance"),
    )
    present = genome.where(rel.isNotNull()).select(ITEM, "tag_id").distinct().agg(
        F.count(F.lit(1)).alias("cells_present")
    ).scalar()
    distinct_rows = genome.distinct().agg(F.count(F.lit(1)).alias("_distinct")).scalar()
    return totals.select(
        "*", present.alias("cells_present"), distinct_rows.alias("_distinct")
    ).select(
        F.col("movies").cast("bigint"),
        F.col("tags").cast("bigint"),
        F.col("cells_present").cast("bigint"),
        (F.col("movies") * F.col("tags") - F.col("cells_present")).cast("bigint").alias("cells_missing"),
        (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        F.col("null_relevance").cast("bigint"),
    )


def null_counts(genome: DataFrame) -> DataFrame:
    """Per tag of the wide movie-by-tag matrix: how many movies lack a score for it.

    Counted from the long form (movies minus movies with a non-null score), so
    the 1,128-column matrix is never built.
    """
    movies = genome.agg(F.count_distinct(ITEM).alias("_movies")).scalar()
    per_tag = genome.groupBy("tag_id").agg(
        F.count_distinct(F.when(F.col("relevance").isNotNull(), F.col(ITEM))).alias("_have")
    )
    return per_tag.select("tag_id", (movies - F.col("_have")).cast("bigint").alias("null_cells"))


def user_concentration(ratings: DataFrame, fractions: Sequence[float] = (0.001, 0.01, 0.1)) -> DataFrame:
    """Share of all rating-log rows held by the most active users.

    For each fraction f, the top ceil(f * users) users by row count (ties do not
    change the sum) and the share of rows they hold. Users are ranked through
    distributed positions of their counts, never sorted in one task.
    """
    per_user = ratings.groupBy(USER).agg(F.count(F.lit(1)).alias("n"))
    # Positions of -n give, per distinct count, how many users have a larger one.
    pos = value_positions(per_user.select((-F.col("n")).alias("_neg")), "_neg")
    totals = row_value(per_user.agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("rows")))
    parts = []
    for f in fractions:
        top = F.ceil(totals["users"] * F.lit(float(f)))
        taken = F.greatest(F.lit(0), F.least(F.col("_n"), top - F.col("_before")))
        parts.append(
            pos.agg(F.sum(taken * (-F.col("_neg"))).alias("rows_in_top")).select(
                F.lit(float(f)).alias("fraction"),
                top.cast("bigint").alias("users_in_top"),
                F.coalesce(F.col("rows_in_top"), F.lit(0)).cast("bigint").alias("rows_in_top"),
                (F.col("rows_in_top") / totals["rows"]).alias("share"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC month with a dated row: ratings, active and new users and movies, mean rating.

    A user or movie is new in the month of its first dated row. Every id is
    reduced to the set of its months first, so only those are counted.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(TIME) / 86400).cast("int"))
    dated = ratings.where(F.col(TIME).isNotNull()).withColumn("month", F.trunc(day, "month"))
    out = dated.groupBy("month").agg(F.count(F.lit(1)).alias("ratings"), F.avg(RATING).alias("mean_rating"))
    for key, name in ((USER, "users"), (ITEM, "movies")):
        months = dated.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("month").alias("_months"))
        active = months.select(F.explode("_months").alias("month"), F.array_min("_months").alias("_first"))
        counts = active.groupBy("month").agg(
            F.count(F.lit(1)).alias(name), F.count_if(F.col("month") == F.col("_first")).alias(f"new_{name}")
        )
        out = out.join(counts, "month", "left")
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("users", "movies", "new_users", "new_movies")]
    return out.select("month", "ratings", *counted, "mean_rating")
