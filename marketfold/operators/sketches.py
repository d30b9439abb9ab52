"""Frequent values of a column from a bounded-memory sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The sketch misses a value's count by at most this many rows per tracked item.
ERROR_FACTOR = 3.5


def heavy_hitters(df: DataFrame, column: str, k: int, error_share: float = 0.0005) -> DataFrame:
    """``(value, n_approx)`` of the ``k`` most frequent non-NULL values, each
    count within ``error_share`` of the row count of the truth."""
    tracked = max(4 * k, int(ERROR_FACTOR / error_share) + 1)
    values = df.select(F.col(column).cast("string").alias("value")).where("value is not null")
    top = values.agg(F.expr(f"approx_top_k(value, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("value"), F.col("t.count").alias("n_approx")
    )


def top_k_approx(df: DataFrame, column: str, top: int = 10, error_share: float = 0.0005) -> DataFrame:
    """The ``top`` most frequent values with estimated counts, each within
    ``error_share`` of the row count of the truth."""
    found = heavy_hitters(df, column, top, error_share)
    return found.orderBy(F.col("n_approx").desc(), F.col("value")).limit(top)
