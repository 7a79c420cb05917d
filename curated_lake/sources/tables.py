"""Delivered source tables.

A source folder holds one Parquet table per delivered source (`title_basics`,
`title_ratings`, `rating_deliveries`), every data field as delivered text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TITLE_BASICS = "title_basics"
TITLE_RATINGS = "title_ratings"
RATING_DELIVERIES = "rating_deliveries"


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered source table with its delivered column names."""
    return spark.read.parquet(source_path(source_dir, name))
