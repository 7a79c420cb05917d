"""Busy titles whose deliveries have stopped, known while delivery lines stream in.

A title falls silent after a delivery day if it was busy up to that day and has no delivery
for some time after it. Whether that time has passed depends on the newest delivery of any
title, so a silence begins without a line of its own; and a late line can fill it again.
Each batch therefore stores, for the titles it names, every day after which they paused.
Readers drop the pauses that the newest delivery day hasn't outlasted yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.streaming import versions
from curated_lake.streaming.deliveries import delivery_stream, run_stream

#: Distinct delivery days within BUSY_DAYS that make a title busy, and days without any
#: delivery that make it silent.
BUSY_DELIVERIES, BUSY_DAYS, SILENT_DAYS = 3, 30, 30


def pauses(days: Column, busy_deliveries: int, busy_days: int, silent_days: int) -> Column:
    """`last_delivery, deliveries, resumed` of each pause in a sorted array of delivery days."""
    with_next = F.transform(days, lambda day, at: F.struct(day.alias("day"), F.get(days, at + 1).alias("next")))
    ends = F.filter(with_next, lambda d: d["next"].isNull() | (d["next"] > F.date_add(d["day"], silent_days)))
    recent = lambda last: F.filter(days, lambda day: (day > F.date_sub(last, busy_days)) & (day <= last))
    found = F.transform(
        ends, lambda d: F.struct(d["day"].alias("last_delivery"), F.size(recent(d["day"])).cast("bigint").alias("deliveries"), d["next"].alias("resumed"))
    )
    return F.filter(found, lambda pause: pause["deliveries"] >= busy_deliveries)


def newest_state(changes: DataFrame) -> DataFrame:
    """Each title's pauses as of the last batch that named it."""
    newest = changes.groupBy("tconst").agg(F.max_by(F.struct("newest_day", "pauses", "batch"), "batch").alias("state"))
    return newest.select("tconst", "state.*")


def silent_titles(spark: SparkSession, table_root: str, silent_days: int = SILENT_DAYS) -> DataFrame:
    """The silences known by now; may be read at any time while lines stream in."""
    state = newest_state(versions.read_changes(spark, table_root))
    newest_day = state.agg(F.max("newest_day")).first()[0]
    silences = state.select("tconst", F.inline("pauses"))
    return silences.where(F.date_add("last_delivery", silent_days) <= F.lit(newest_day))


def stream_silent(
    spark: SparkSession,
    inbox: str,
    table_root: str,
    checkpoint: str,
    busy_deliveries: int = BUSY_DELIVERIES,
    busy_days: int = BUSY_DAYS,
    silent_days: int = SILENT_DAYS,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep the silences of all titles up to date as lines stream in, in any order.

    Spark's state store holds each title's distinct delivery days. Repeated and corrected
    lines add nothing to them, and a replayed batch replaces what it wrote before.
    """
    days = delivery_stream(spark, inbox, files_per_batch).groupBy("tconst").agg(F.array_sort(F.collect_set("deliveryDate")).alias("days"))

    def write(batch: DataFrame, batch_id: int) -> None:
        found = pauses(F.col("days"), busy_deliveries, busy_days, silent_days)
        changes = batch.select("tconst", F.array_max("days").alias("newest_day"), found.alias("pauses"), F.lit(batch_id).cast("bigint").alias("batch"))
        versions.write_changes(changes, table_root, batch_id, newest_state)

    run_stream(days.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update"))
    return silent_titles(spark, table_root, silent_days)
