"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, numbered 1..k.

    `order` must be a total order (end it with a unique key) so the result is repeatable.
    Spark plans the `row_number() <= k` filter with a partial group limit on each map task
    before the shuffle, so a group holding most of the rows still sends only k rows per
    task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall, numbered 1..k. The limit runs as a per-task top-k merged
    in one task, so only k rows per task move; numbering happens on those k rows only."""
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))
