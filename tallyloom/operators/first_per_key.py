"""First row per key by an explicit order column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, for each ``key``, the whole row with the lowest ``order_col``.

    Rows are never ordered in Spark, so "first" needs an order column; here
    it is the delivery line number.  Rows with a null key are dropped, since
    a null key can never be looked up.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).asc_nulls_last())
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
