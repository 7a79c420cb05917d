"""Streaming jobs over delivery lines.

Each `stream_*` function starts its query with an available-now trigger, waits until
everything in the inbox has been processed, and returns the resulting table read back
from the sink. Called again with the same checkpoint after more files arrive, it resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from curated_lake.functions.parsing import parse_int, parse_rating
from curated_lake.plans.deliveries import DELIVERY_COLUMNS, is_late
from curated_lake.plans.store_refresh import apply_deliveries, create_store
from curated_lake.sources.files import path_exists
from curated_lake.sources.title_store import TitleStore
from curated_lake.streaming import versions

DELIVERY_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.StringType()),
    T.StructField("numVotes", T.StringType()),
    T.StructField("deliveryDate", T.DateType()),
    T.StructField("landedAt", T.TimestampNTZType()),
])

# How long a daily window stays open for late lines, counted in delivery days.
WINDOW_LATENESS_ALLOWANCE = "3 days"


# Files that a batch takes where its size is not given by their number.
BATCH_BYTES = 128 << 20


def delivery_stream(spark: SparkSession, inbox: str, files_per_batch: int | None = 1) -> DataFrame:
    """Delivery lines from Parquet files in `inbox`, oldest file first.

    Without `files_per_batch` a batch takes as many files as make up `BATCH_BYTES`. A batch
    has a cost of its own, so small files that have piled up are better taken together.
    """
    size = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(DELIVERY_SCHEMA).option(*size).parquet(inbox)


def run_stream(writer: DataStreamWriter) -> None:
    """Process everything that has arrived, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_land(spark: SparkSession, inbox: str, landing: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Land each distinct whole line once, partitioned by deliveryDate.

    However late a line or its repeat arrives, each batch leaves out the lines that
    earlier batches landed for the same delivery days. A replayed batch replaces what it
    wrote before, so restarts neither lose nor repeat a line.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*DELIVERY_COLUMNS).distinct()
        if path_exists(spark, landing):
            # At most one value per delivery day; they limit the partitions read.
            days = [r[0] for r in batch.select("deliveryDate").distinct().collect()]
            schema = T.StructType([*DELIVERY_SCHEMA.fields, T.StructField("batch", T.LongType())])
            landed = spark.read.schema(schema).parquet(landing).where((F.col("batch") < batch_id) & F.col("deliveryDate").isin(days))
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"landed.{c}")) for c in DELIVERY_COLUMNS]
            new = new.alias("new").join(landed.alias("landed"), same, "left_anti")
        (
            new.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("deliveryDate", "batch")
            .parquet(landing)
        )

    run_stream(delivery_stream(spark, inbox, files_per_batch).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint))
    return spark.read.parquet(landing).select(*DELIVERY_COLUMNS)


def stream_latest(spark: SparkSession, inbox: str, table_root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep each title's latest delivered line as lines stream in.

    Spark's state store keeps the greatest (deliveryDate, landedAt) line per title, and each
    batch writes only the titles it changed. The newest line of a title over all batches
    is its latest one, so a batch costs what it changes, whatever the table has grown to.
    """

    def latest(lines: DataFrame) -> DataFrame:
        best = F.max(F.struct("deliveryDate", "landedAt", "averageRating", "numVotes")).alias("b")
        return lines.groupBy("tconst").agg(best).select("tconst", "b.deliveryDate", "b.landedAt", "b.averageRating", "b.numVotes")

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write_changes(batch, table_root, batch_id, latest)

    updates = latest(delivery_stream(spark, inbox, files_per_batch))
    run_stream(updates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update"))
    return latest(versions.read_changes(spark, table_root)).select(
        "tconst",
        parse_rating("averageRating").alias("averagerating"),
        parse_int("numVotes").alias("numvotes"),
        F.col("deliveryDate").alias("deliverydate"),
        F.col("landedAt").alias("landedat"),
    )


def stream_route_late(
    spark: SparkSession, inbox: str, landing: str, quarantine: str, checkpoint_root: str, files_per_batch: int = 1
) -> DataFrame:
    """Send on-time lines to landing and late lines to a quarantine, each line decided
    from its own dates. Two queries share the source, each with its own checkpoint and
    exactly-once file sink; returns both tables with a `late` flag."""
    for path, late, name in ((landing, False, "landing"), (quarantine, True, "quarantine")):
        routed = delivery_stream(spark, inbox, files_per_batch).where(is_late() == F.lit(late))
        run_stream(
            routed.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .outputMode("append")
        )
    on_time = spark.read.parquet(landing).select(*DELIVERY_COLUMNS).withColumn("late", F.lit(False))
    late = spark.read.parquet(quarantine).select(*DELIVERY_COLUMNS).withColumn("late", F.lit(True))
    return on_time.unionByName(late)


def stream_daily_counts(spark: SparkSession, inbox: str, partials: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Running per-day line, title and late-line counts.

    Each batch writes its per-(day, title) counts into its own `batch=<id>` partition,
    replaced if the batch is replayed; the running counts sum those partials, so a
    restart never counts a line twice. Late lines count toward their own day.
    """

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy("deliveryDate", "tconst")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(is_late(), True)).alias("late_lines"))
            .write.mode("overwrite")
            .parquet(f"{partials}/batch={batch_id}")
        )

    run_stream(delivery_stream(spark, inbox, files_per_batch).writeStream.foreachBatch(write_partial).option("checkpointLocation", checkpoint))
    return daily_counts(spark.read.parquet(partials))


def daily_counts(partials: DataFrame) -> DataFrame:
    per_title = partials.groupBy("deliveryDate", "tconst").agg(F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))
    return per_title.groupBy(F.col("deliveryDate").alias("deliverydate")).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("titles"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
    )


def stream_windowed_counts(
    spark: SparkSession,
    inbox: str,
    output: str,
    checkpoint: str,
    allowance: str = WINDOW_LATENESS_ALLOWANCE,
    files_per_batch: int = 1,
) -> DataFrame:
    """Per-day line counts, one event-time window per deliveryDate in any time zone.

    A window is emitted once the watermark (the newest delivery day seen, less the
    allowance) passes its day; lines for a day whose window has closed are dropped.
    Windows still open when the inbox runs dry are emitted by a later run. Counts are
    lines and approximate distinct titles (streaming aggregation allows no exact one).
    """
    events = delivery_stream(spark, inbox, files_per_batch).withColumn("event_time", F.col("deliveryDate").cast("timestamp"))
    counts = (
        events.withWatermark("event_time", allowance)
        .groupBy("event_time", "deliveryDate")
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("tconst", 0.01).alias("titles"))
        .select(F.col("deliveryDate").alias("deliverydate"), "lines", "titles")
    )
    run_stream(counts.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(output)


def stream_refresh(
    spark: SparkSession,
    inbox: str,
    basics_raw: DataFrame,
    ratings: DataFrame,
    store_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply streamed deliveries to a stored curated table batch by batch.

    The store is made from the titles and the ratings file if it is not there yet. A batch
    writes the titles it changes and notes its number in the same commit, so a batch that
    is replayed after a stop is left out if it counted already. Returns the curated movies.
    """
    store = TitleStore(spark, store_path)
    if store.head().version < 0:
        create_store(spark, store_path, basics_raw, ratings)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.head().note.get("batch", -1):
            apply_deliveries(store, batch, basics_raw, {"batch": batch_id})

    run_stream(delivery_stream(spark, inbox, files_per_batch).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return store.read("movies")
