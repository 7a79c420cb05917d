"""The film reports as they stood at the end of each month of deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.plans.common import delivered, raw
from curated_lake.plans.deliveries import merge_deliveries, ratings_table, refreshed_merged_rows
from curated_lake.plans.reports import film_reports
from curated_lake.session import run_dir
from curated_lake.sources.tables import RATING_DELIVERIES, TITLE_BASICS, TITLE_RATINGS

HISTORY_SCHEMA = "report string, label string, value double, month date"


def delivery_months(deliveries: DataFrame) -> list[dt.date]:
    """The first day of every month that has a delivery; one value per calendar month."""
    return [r[0] for r in deliveries.select(F.trunc("deliveryDate", "month").alias("month")).distinct().orderBy("month").collect()]


def write_month(basics_raw: DataFrame, ratings: DataFrame, deliveries: DataFrame, month: dt.date, history: str) -> None:
    """Write one month's reports into its own partition of `history`, replacing only that.

    Deliveries dated up to the month's last day count, whenever they landed. The merged
    rows are written first, since all three reports read them.
    """
    spark = basics_raw.sparkSession
    known = deliveries.where(F.col("deliveryDate") <= F.last_day(F.lit(month)))
    path = f"{run_dir(spark, 'report_month')}/merged"
    refreshed_merged_rows(basics_raw, merge_deliveries(ratings_table(ratings), known)).write.parquet(path)
    film_reports(spark.read.parquet(path)).write.mode("overwrite").parquet(f"{history}/month={month}")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(history).select("month", "report", "label", "value")


def backfill_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre, year and runtime reports for every past month, to show how they moved."""
    basics = raw(spark, source_dir, TITLE_BASICS)
    ratings, deliveries = delivered(spark, source_dir, TITLE_RATINGS), delivered(spark, source_dir, RATING_DELIVERIES)
    months = delivery_months(deliveries)
    if not months:
        return spark.createDataFrame([], HISTORY_SCHEMA).select("month", "report", "label", "value")
    history = f"{run_dir(spark, 'report_history')}/reports"
    for month in months:
        write_month(basics, ratings, deliveries, month, history)
    return read_history(spark, history)
