"""Density of the rating matrix over any range of months, from stored monthly summaries.

A summary holds a month's number of rows and sketches of its users and movies.
Sketches merge without counting anyone twice, so a range of months is answered from
its summaries alone. They estimate distinct counts within about 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.columns import ITEM, TIME, USER
from marquee.workspace import path_exists

#: Sketches of 2**14 registers, 16 KB at most: a relative standard error of 0.8 %.
REGISTERS_LOG2 = 14


def summarize_months(ratings: DataFrame) -> DataFrame:
    """(month, rows, users, movies) per UTC month with a dated row; users and movies are sketches."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(TIME) / 86400).cast("int"))
    dated = ratings.where(F.col(TIME).isNotNull()).select(F.trunc(day, "month").alias("month"), USER, ITEM)
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(USER, REGISTERS_LOG2).alias("users"),
        F.hll_sketch_agg(ITEM, REGISTERS_LOG2).alias("movies"),
    )


def add_months(ratings: DataFrame, path: str) -> DataFrame:
    """Append summaries of the months that ``path`` lacks, and return all of them read back.

    Summaries already there stay as they are; remove one to have it made anew after
    late ratings.
    """
    spark = ratings.sparkSession
    made = summarize_months(ratings)
    if path_exists(spark, path):
        made = made.join(F.broadcast(spark.read.parquet(path).select("month")), "month", "left_anti")
    made.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def density_by_range(summaries: DataFrame) -> DataFrame:
    """(from_month, to_month, rows, users, movies, density_pct) for every pair of summarised months in order.

    Per first month, the following summaries are merged one after the other, so each
    range costs one merge. density_pct is null for a range without movies.
    """
    # One date per month.
    starts = F.array(*[F.lit(r.month) for r in summaries.select("month").collect()]).cast("array<date>")
    spread = summaries.withColumn("from_month", F.explode(F.filter(starts, lambda m: m <= F.col("month"))))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spread.select(
        "from_month", F.col("month").alias("to_month"), F.sum("rows").over(so_far).alias("rows"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).alias(c) for c in ("users", "movies")],
    )
    cells = F.nullif(F.col("users").cast("double") * F.col("movies"), F.lit(0.0))
    return merged.withColumn("density_pct", 100 * F.col("rows") / cells)
