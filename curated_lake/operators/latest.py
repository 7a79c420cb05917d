"""Latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: list[str], values: list[str], *more: Column) -> DataFrame:
    """One row per key: the row with the greatest `order` columns (compared left to right),
    carrying `values`, and `more` aggregates over all rows of the key, by their names.

    Runs as a single grouped `max` over a struct, which Spark aggregates partially before
    the shuffle: a key that holds a large share of the rows shrinks to one row per map
    task, so no task ever holds all of a hot key's rows. Rows equal in every order column
    are expected to be equal in the value columns too; otherwise the greatest value wins.
    """
    best = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_best")
    return df.groupBy(*keys).agg(best, *more).select("*", *[F.col(f"_best.{c}").alias(c) for c in order + values]).drop("_best")
