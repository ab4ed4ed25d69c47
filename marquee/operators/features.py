"""User, item and bias features fitted on train ratings.

r is a rating, n a user's or movie's count of non-null ratings, rbar their
mean and s their sample deviation; mu and sigma are the mean and sample
deviation of all non-null train ratings. Every feature is fitted on train only.

Global values live in one-row DataFrames read as scalar subqueries, so no
value is collected to the driver by the caller and the plan stays lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.columns import ITEM, RATING, TIME, USER
from marquee.functions.scalars import row_value

_SECONDS_PER_DAY = 86_400


def global_stats(train: DataFrame) -> DataFrame:
    """One row: ``mu`` (mean), ``sigma`` (sample deviation, null below two ratings)
    and ``last_at`` (latest rated_at of any row, ratings null or not)."""
    r = F.col(RATING).cast("double")
    return train.agg(
        F.avg(r).alias("mu"), F.stddev_samp(r).alias("sigma"), F.max(TIME).alias("last_at")
    )


def global_mean(train: DataFrame) -> DataFrame:
    """One row: ``mu``, the mean of the non-null train ratings."""
    return global_stats(train).select("mu")


def global_std(train: DataFrame) -> DataFrame:
    """One row: ``sigma``, the sample deviation of the non-null train ratings."""
    return global_stats(train).select("sigma")


def _utc_day(ts: F.Column) -> F.Column:
    """Calendar day number in UTC, independent of the session time zone."""
    return F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY))


def user_features(train: DataFrame, k_shrinkage: float, stats: DataFrame | None = None) -> DataFrame:
    """Per user: mean, count, sample deviation (0 below two ratings), ln(1 + n),
    calendar days from the user's latest rating to the input's latest rating,
    and the deviation shrunk toward sigma: (n * s + k * sigma) / (n + k)."""
    stats = global_stats(train) if stats is None else stats
    r = F.col(RATING).cast("double")
    per_user = train.groupBy(USER).agg(
        F.avg(r).alias("user_avg_rating"),
        F.count(r).alias("user_rating_count"),
        F.stddev_samp(r).alias("_s"),
        F.max(TIME).alias("_last"),
    )
    n = F.col("user_rating_count")
    std = F.when(n >= 2, F.col("_s")).otherwise(F.lit(0.0))
    g = row_value(stats.select("sigma", "last_at"))
    return per_user.select(
        USER,
        "user_avg_rating",
        "user_rating_count",
        std.alias("user_rating_std"),
        F.log1p(n).alias("user_log_count"),
        (_utc_day(g["last_at"]) - _utc_day(F.col("_last"))).cast("int")
        .alias("days_since_last_activity"),
        ((n * std + F.lit(float(k_shrinkage)) * g["sigma"]) / (n + F.lit(float(k_shrinkage))))
        .alias("user_bayes_std"),
    )


def _item_counts(train: DataFrame) -> DataFrame:
    r = F.col(RATING).cast("double")
    return (
        train.where(F.col(ITEM).isNotNull())
        .groupBy(ITEM)
        .agg(F.avg(r).alias("_rbar"), F.count(r).alias("_n"))
    )


def item_features(train: DataFrame, c_prior: float = 50.0, stats: DataFrame | None = None) -> DataFrame:
    """Per movie: mean, count, Bayesian mean (C * mu + n * rbar) / (C + n) and ln(1 + n)."""
    stats = global_stats(train) if stats is None else stats
    n = F.col("_n")
    c = F.lit(float(c_prior))
    mu = row_value(stats.select("mu"))["mu"]
    return _item_counts(train).select(
        ITEM,
        F.col("_rbar").alias("item_avg_rating"),
        n.alias("item_rating_count"),
        ((c * mu + n * F.col("_rbar")) / (c + n)).alias("item_bayesian_avg"),
        F.log1p(n).alias("item_log_count"),
    )


def item_bias(train: DataFrame, reg: float = 10.0, stats: DataFrame | None = None) -> DataFrame:
    """b_i = n * (rbar - mu) / (lambda + n); null for a movie without ratings."""
    stats = global_stats(train) if stats is None else stats
    n = F.col("_n")
    mu = row_value(stats.select("mu"))["mu"]
    return _item_counts(train).select(
        ITEM, (n * (F.col("_rbar") - mu) / (F.lit(float(reg)) + n)).alias("item_bias")
    )


def user_bias(
    train: DataFrame, item_biases: DataFrame, reg: float = 10.0, stats: DataFrame | None = None
) -> DataFrame:
    """b_u = (n * (rbar - mu) - S) / (lambda + n), where S sums the item bias over
    all of the user's train rows (rows with a null rating included; a null or
    missing bias adds 0).

    S is a sum over rows, so rows are first counted per (user, movie); that
    pre-aggregation shrinks repeated ratings before the join on movie.
    """
    stats = global_stats(train) if stats is None else stats
    r = F.col(RATING).cast("double")
    per_user = train.groupBy(USER).agg(F.avg(r).alias("_rbar"), F.count(r).alias("_n"))
    pair_counts = (
        train.where(F.col(ITEM).isNotNull()).groupBy(USER, ITEM).agg(F.count(F.lit(1)).alias("_m"))
    )
    bias_sums = (
        pair_counts.join(item_biases, ITEM)
        .groupBy(USER)
        .agg(F.sum(F.col("_m") * F.col("item_bias")).alias("_s"))
    )
    n = F.col("_n")
    mu = row_value(stats.select("mu"))["mu"]
    return per_user.join(bias_sums, USER, "left").select(
        USER,
        ((n * (F.col("_rbar") - mu) - F.coalesce(F.col("_s"), F.lit(0.0)))
         / (F.lit(float(reg)) + n)).alias("user_bias"),
    )


def expected_rating(
    train: DataFrame, user_biases: DataFrame, item_biases: DataFrame, stats: DataFrame | None = None
) -> DataFrame:
    """mu + b_u + b_i for every train row with a movie id; not clipped.

    Both bias tables hold one row per key, so the joins never multiply rows;
    adaptive execution splits a popular movie's or a heavy user's partition.
    """
    stats = global_stats(train) if stats is None else stats
    mu = row_value(stats.select("mu"))["mu"]
    return (
        train.where(F.col(ITEM).isNotNull())
        .select(USER, ITEM, RATING)
        .join(user_biases, USER)
        .join(item_biases, ITEM)
        .select(
            USER,
            ITEM,
            RATING,
            "user_bias",
            "item_bias",
            (mu + F.col("user_bias") + F.col("item_bias")).alias("expected_rating"),
        )
    )


def residual_weights(
    expected: DataFrame, user_feats: DataFrame, tau: float = 1.0, epsilon: float = 1e-6
) -> DataFrame:
    """tanh((r - expected) / (tau * user_bayes_std + epsilon)), signed within [-1, 1]."""
    joined = expected.join(user_feats.select(USER, "user_bayes_std"), USER)
    return joined.select(
        USER,
        ITEM,
        F.tanh(
            (F.col(RATING).cast("double") - F.col("expected_rating"))
            / (F.lit(float(tau)) * F.col("user_bayes_std") + F.lit(float(epsilon)))
        ).alias("weight"),
    )


def bias_tables(
    train: DataFrame,
    k_shrinkage: float = 5.0,
    c_prior: float = 50.0,
    reg: float = 10.0,
    tau: float = 1.0,
    epsilon: float = 1e-6,
) -> dict[str, DataFrame]:
    """Every feature table of the ranking stage from one train table, sharing one
    global-statistics row and one lambda for both biases."""
    stats = global_stats(train)
    users = user_features(train, k_shrinkage, stats)
    items = item_features(train, c_prior, stats)
    ib = item_bias(train, reg, stats)
    ub = user_bias(train, ib, reg, stats)
    expected = expected_rating(train, ub, ib, stats)
    weights = residual_weights(expected, users, tau, epsilon)
    return {
        "global_stats": stats,
        "user_features": users,
        "item_features": items,
        "item_bias": ib,
        "user_bias": ub,
        "expected_rating": expected,
        "residual_weights": weights,
    }
