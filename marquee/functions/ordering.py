"""Global positions of values without a single-partition sort.

An exact quantile or a dense index needs each value's position in the global
sorted order. A window with no partition key would pull every row into one
task; instead the distinct values are range-partitioned, each partition
numbers its own values, and a tiny table of per-partition totals supplies the
offset of each partition. The range-partitioned table is written to the
shared folder once, so both uses see the same partition contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import workspace


def value_positions(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    count_col: str | None = None,
    num_partitions: int | None = None,
    distinct_only: bool = False,
) -> DataFrame:
    """Distinct non-null values per group with ``_n`` (their row count, the sum of
    ``count_col``, or 1 with ``distinct_only``) and ``_before``: the number of
    the group's rows with a smaller value, i.e. the value's first 0-based
    position in sorted order."""
    groups = list(group_cols)
    weight = F.col(count_col) if count_col else F.lit(1)
    size = F.max(F.lit(1)) if distinct_only else F.sum(weight)
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*groups, value_col)
        .agg(size.cast("bigint").alias("_n"))
    )
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, *groups, value_col).withColumn(
        "_pid", F.spark_partition_id()
    )
    local_order = Window.partitionBy("_pid", *groups).orderBy(value_col)
    local = ranged.withColumn(
        "_local",
        F.coalesce(
            F.sum("_n").over(local_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    local = workspace.materialize(local, "positions")
    totals = local.groupBy("_pid", *groups).agg(F.sum("_n").alias("_tot"))
    before = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    offsets = totals.select(
        "_pid",
        *groups,
        F.coalesce(F.sum("_tot").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"),
    )
    # One row per (partition, group); adaptive execution broadcasts it when its
    # measured size allows, and shuffles it otherwise.
    return local.join(offsets, ["_pid", *groups]).select(
        *groups, value_col, "_n", (F.col("_off") + F.col("_local")).cast("bigint").alias("_before")
    )


def _covers(p):
    """The distinct value whose run of positions includes position ``p``."""
    return (F.col("_before") <= p) & (p < F.col("_before") + F.col("_n"))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Per group, quantiles by linear interpolation between order statistics.

    With m sorted values x_0..x_(m-1), quantile q is x_f + (x_(f+1) - x_f) * g,
    where f and g are the integer and fractional parts of (m - 1) * q. Output
    columns are ``q0``, ``q1``, ... in the order of ``quantiles``.
    """
    groups = list(group_cols)
    pos = value_positions(df, value_col, groups)
    sizes = pos.groupBy(*groups).agg(F.sum("_n").alias("_m"))
    if groups:
        joined = pos.join(sizes, groups)
    else:
        joined = pos.withColumn("_m", sizes.scalar())
    v = F.col(value_col).cast("double")
    aggs = []
    for i, q in enumerate(quantiles):
        h = (F.col("_m") - 1).cast("double") * F.lit(float(q))
        f = F.floor(h)
        f1 = F.least(f + 1, F.col("_m") - 1)
        covers = _covers
        aggs += [
            F.max(F.when(covers(f), v)).alias(f"_lo{i}"),
            F.max(F.when(covers(f1), v)).alias(f"_hi{i}"),
            F.max(h - f).alias(f"_g{i}"),
        ]
    picked = joined.groupBy(*groups).agg(*aggs)
    return picked.select(
        *groups,
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_g{i}")).alias(f"q{i}")
            for i in range(len(quantiles))
        ],
    )


def dense_index(ids: DataFrame, id_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group, number the distinct non-null ids 0..m-1 in ascending order (``idx``)."""
    pos = value_positions(ids.select(*group_cols, id_col), id_col, group_cols, distinct_only=True)
    return pos.select(*group_cols, id_col, F.col("_before").cast("int").alias("idx"))
