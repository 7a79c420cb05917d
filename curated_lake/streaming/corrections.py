"""Corrected delivery lines paired with the lines they replace, by joining the stream with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.functions.parsing import parse_int, parse_rating
from curated_lake.streaming.deliveries import delivery_stream, run_stream

#: Longest time between a line and its correction.
CORRECTION_HOURS = 120
#: How far lines may arrive out of their landing order; lines beyond that may go unpaired.
DISORDER = "1 day"


def stream_corrections(
    spark: SparkSession,
    inbox: str,
    output: str,
    checkpoint: str,
    hours: int = CORRECTION_HOURS,
    disorder: str = DISORDER,
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> DataFrame:
    """Each correction that landed within `hours` of the line it replaces, with both values.

    A correction is a line whose title and delivery day another line had before; it replaces
    the latest of those. The stream is joined with itself on both, within the time bound, so
    Spark forgets lines once no correction can reach them. A line that was corrected twice
    meets both corrections; readers keep each correction's latest partner, which also makes
    one row of copies.

    The join keeps four state files a partition and batch. `state_partitions` sets how many
    partitions it has, from the first start on; the session's shuffle partitions by default.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", state_partitions or spark.conf.get("spark.sql.shuffle.partitions"))

    def lines(prefix: str) -> DataFrame:
        # Landing times have no zone. Read as UTC they are instants, as watermarks need.
        instant = F.concat(F.col("landedAt").cast("string"), F.lit("Z")).cast("timestamp")
        arrived = delivery_stream(session, inbox, files_per_batch).withColumn("time", instant).withWatermark("time", disorder)
        return arrived.select([F.col(c).alias(f"{prefix}_{c}") for c in arrived.columns])

    pairs = lines("old").join(
        lines("new"),
        F.expr(f"""
            old_tconst = new_tconst AND old_deliveryDate = new_deliveryDate
            AND new_landedAt > old_landedAt AND new_landedAt <= old_landedAt + INTERVAL '{hours}' HOUR
            AND new_time > old_time AND new_time <= old_time + INTERVAL '{hours + 24}' HOUR
        """),  # The last line lets Spark forget old lines; its day to spare covers clock changes.
    )
    run_stream(pairs.drop("old_time", "new_time").writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append"))
    replaced = F.max(F.struct("old_landedAt", "old_averageRating", "old_numVotes", "new_averageRating", "new_numVotes")).alias("pair")
    return (
        spark.read.schema(pairs.drop("old_time", "new_time").schema)
        .parquet(output)
        .groupBy("new_tconst", "new_deliveryDate", "new_landedAt")
        .agg(replaced)
        .select("new_tconst", "new_deliveryDate", "new_landedAt", "pair.*")
        .select(
            F.col("new_tconst").alias("tconst"),
            F.col("new_deliveryDate").alias("deliverydate"),
            F.col("new_landedAt").alias("landedat"),
            F.col("old_landedAt").alias("replaced_landedat"),
            parse_rating("old_averageRating").alias("old_averagerating"),
            parse_int("old_numVotes").alias("old_numvotes"),
            parse_rating("new_averageRating").alias("averagerating"),
            parse_int("new_numVotes").alias("numvotes"),
        )
    )
