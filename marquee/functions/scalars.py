"""One-row results used as values in other plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_value(one_row: DataFrame) -> Column:
    """The single row of ``one_row`` as a struct-valued scalar subquery.

    Spark evaluates the subquery once and uses its value as a constant, so a
    global statistic reaches every row without a join. Fields are read with
    ``row_value(df)["name"]``.
    """
    return one_row.select(F.struct(*one_row.columns)).scalar()
