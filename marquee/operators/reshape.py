"""Long-to-wide pivots.

The column values become column names, so they are read to the driver once;
their number is checked against ``MAX_PIVOT_VALUES`` (Spark's own limit for
discovered pivot values). Rows are grouped by the index column with partial
aggregation, so the wide table is built in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PIVOT_VALUES = 10_000

AGGREGATES = {
    "first": lambda c: F.first(c),
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "countDistinct": F.count_distinct,
}


def pivot_values(df: DataFrame, column_col: str) -> list:
    """Sorted distinct values of ``column_col`` (null included), checked for size."""
    head = (
        df.select(column_col).distinct().orderBy(F.col(column_col).asc_nulls_first())
        .limit(MAX_PIVOT_VALUES + 1).collect()
    )
    if len(head) > MAX_PIVOT_VALUES:
        raise ValueError(f"more than {MAX_PIVOT_VALUES} pivot values in {column_col}")
    return [r[0] for r in head]


def pivot_table(df: DataFrame, index_col: str, column_col: str, value_col: str,
                agg_func: str = "first", values: list | None = None) -> DataFrame:
    """One row per index value, one column per column value holding the aggregate
    of ``value_col``; absent cells are null. Columns follow value order."""
    if agg_func not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg_func!r}; choose from {sorted(AGGREGATES)}")
    vals = pivot_values(df, column_col) if values is None else values
    return df.groupBy(index_col).pivot(column_col, vals).agg(AGGREGATES[agg_func](F.col(value_col)))


def pivot_genome_scores(genome: DataFrame, index_col: str = "movie_id", column_col: str = "tag_id",
                        value_col: str = "relevance", agg_func: str = "first",
                        fill_value: float = 0.0) -> DataFrame:
    """The movie-by-tag matrix with missing cells filled; only value columns are filled."""
    wide = pivot_table(genome, index_col, column_col, value_col, agg_func)
    value_cols = [c for c in wide.columns if c != index_col]
    return wide.fillna(fill_value, subset=value_cols)
