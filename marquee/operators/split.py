"""Per-user chronological train/test split.

For each user the rows are ordered by time, nulls first, and a row's rank is
1 plus the number of the user's rows with a strictly earlier time, so tied
times share a rank and land on the same side. With n rows per user the row's
position is p = (rank - 1) / (n - 1), or 0 for a single row; train keeps
p <= threshold and test the rest.

A plain ``percent_rank`` window partitioned by user puts every row of a user
into one task. One account may hold a large share of the log, so the rank is
built from days instead:

1. rows are counted per (user, day), with map-side partial aggregation; a running
   sum over each user's days gives the rows before each day;
2. the rows meet these few counts on (user, day), which is the only time that
   they are shuffled;
3. a rank within (user, day), where they now lie together, gives the rows before
   each instant of its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.columns import TIME, USER

# Instant key: microseconds since the epoch, with null times mapped below any
# real time so that they sort first and tie with each other.
_NULL_INSTANT = -(2**62)
_MICROS_PER_DAY = 86_400 * 1_000_000

_FLAG = "_in_train"


def _instant(time_col: str) -> Column:
    return F.coalesce(F.unix_micros(F.col(time_col)), F.lit(_NULL_INSTANT))


def flag_split(
    df: DataFrame, threshold: float = 0.8, user_col: str = USER, time_col: str = TIME
) -> DataFrame:
    """Every input row plus a boolean ``_in_train``: p <= threshold; the columns are otherwise unchanged.

    Persist or write this table once when both sides are used, then filter it twice.
    """
    day = F.floor(_instant(time_col) / F.lit(_MICROS_PER_DAY))
    per_day = df.groupBy(F.col(user_col).alias("_user"), day.alias("_day")).agg(F.count(F.lit(1)).alias("_cd"))
    by_user = Window.partitionBy("_user")
    earlier_days = by_user.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = per_day.select(
        "_user",
        "_day",
        F.coalesce(F.sum("_cd").over(earlier_days), F.lit(0)).alias("_before_day"),
        F.sum("_cd").over(by_user).alias("_n"),
    )
    within_day = Window.partitionBy("_user", "_day").orderBy(_instant(time_col))
    rank = F.col("_before_day") + F.rank().over(within_day)
    p = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (rank - 1).cast("double") / (F.col("_n") - 1).cast("double")
    )
    met = df.join(days, (F.col(user_col) == F.col("_user")) & (day == F.col("_day")))
    return met.select(*df.columns, (p <= F.lit(float(threshold))).alias(_FLAG))


def train_part(flagged: DataFrame) -> DataFrame:
    """The train rows of a flagged split, with the input's columns."""
    return flagged.where(F.col(_FLAG)).drop(_FLAG)


def test_part(flagged: DataFrame) -> DataFrame:
    """The test rows of a flagged split, with the input's columns."""
    return flagged.where(~F.col(_FLAG)).drop(_FLAG)


def chronological_split(
    df: DataFrame, threshold: float = 0.8, user_col: str = USER, time_col: str = TIME
) -> tuple[DataFrame, DataFrame]:
    """(train, test) with the input's columns; together they are the input as a multiset."""
    flagged = flag_split(df, threshold, user_col, time_col)
    return train_part(flagged), test_part(flagged)


def split_train(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each user's earliest rows up to the threshold position."""
    return chronological_split(df, threshold)[0]


def split_test(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each user's rows after the threshold position."""
    return chronological_split(df, threshold)[1]


def relevant_holdout(test: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Test rows that count as relevant: rating at least ``min_rating`` (null is not)."""
    return test.where(F.col("rating") >= F.lit(min_rating))


def validation_split(train: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Train rows with ``slice`` = 'fit' or 'validation' by the same chronological rule.

    Tuning and ranker labels use the validation slice, so they never touch the
    test hold-out.
    """
    flagged = flag_split(train, threshold)
    return flagged.select(
        *train.columns,
        F.when(F.col(_FLAG), F.lit("fit")).otherwise(F.lit("validation")).alias("slice"),
    )


def split_share(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Achieved train share of the split, and how many users end up with no test row."""
    per_user = flag_split(df.select(USER, TIME), threshold).groupBy(USER).agg(
        F.count_if(F.col(_FLAG)).alias("_train"), F.count_if(~F.col(_FLAG)).alias("_test")
    )
    return per_user.agg(
        F.coalesce(F.sum("_train"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.sum("_test"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.count_if(F.col("_test") == 0).cast("bigint").alias("users_without_test"),
    ).select(
        "train_rows",
        "test_rows",
        F.when(
            (F.col("train_rows") + F.col("test_rows")) > 0,
            F.col("train_rows") / (F.col("train_rows") + F.col("test_rows")),
        ).alias("train_share"),
        "users_without_test",
    )
