"""Equal-width histograms with every bin reported, empty ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(values: DataFrame, group_col: str, value_col: str, bins: int) -> DataFrame:
    """Bins 1..B per group between the group's smallest and largest value.

    Edges are e_i = lo + i * (hi - lo) / B with e_B = hi; bin b holds
    e_(b-1) <= v < e_b and the last bin also holds v = hi. When lo = hi the
    range is widened to lo - 0.5 .. hi + 0.5. Output: group, bin, lo, hi, count.
    The bounds table has one row per group; adaptive execution broadcasts it
    when its measured size is small.
    """
    v = F.col(value_col).cast("double")
    raw = values.where(F.col(value_col).isNotNull()).groupBy(group_col).agg(
        F.min(v).alias("_min"), F.max(v).alias("_max")
    )
    same = F.col("_min") == F.col("_max")
    bounds = raw.select(
        group_col,
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )
    b = F.lit(bins)
    binned = values.where(F.col(value_col).isNotNull()).join(bounds, group_col).select(
        group_col,
        F.least(b, F.floor((v - F.col("_lo")) * b / (F.col("_hi") - F.col("_lo"))).cast("int") + 1)
        .alias("bin"),
    )
    counts = binned.groupBy(group_col, "bin").agg(F.count(F.lit(1)).alias("count"))

    def edge(i):
        return F.col("_lo") + (i * (F.col("_hi") - F.col("_lo"))) / b

    all_bins = bounds.select(
        group_col, "_lo", "_hi", F.explode(F.sequence(F.lit(1), b)).alias("bin")
    ).select(
        group_col,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("lo"),
        F.when(F.col("bin") == b, F.col("_hi")).otherwise(edge(F.col("bin"))).alias("hi"),
    )
    return all_bins.join(counts, [group_col, "bin"], "left").select(
        group_col, "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
