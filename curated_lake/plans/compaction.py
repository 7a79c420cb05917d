"""Merging the many small files that arriving deliveries leave in a landing partition.

The merged files are written beside the table first, with a plan that names the files they
replace. Then each partition is swapped: its folder is moved out of the table and the merged
files are moved in. Every step can be repeated, so a run that was stopped is finished by the
next one from its plan, and no line is lost or doubled. The replaced files are kept in the
table's hidden work folder until its owner removes them.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.sources.files import list_files, list_subdirs, move, path_exists, read_text, write_text

#: A merged file is about this large at most.
FILE_BYTES = 128 << 20
#: Hidden from Spark's readers by its name.
WORK = "_compaction"
#: Merged lines count as landed before every batch of a stream, so a batch that is replayed
#: finds its own lines there and leaves them out.
MERGED_BATCH = -1


def partition_files(table: DataFrame) -> dict[str, list[str]]:
    """The files that a read of the table covers, by the name of their day's folder."""
    files = defaultdict(list)
    for path in table.inputFiles():
        folder, name = re.search(r"/(deliveryDate=[^/]*)/(.*)$", unquote(path)).groups()
        files[folder].append(name)
    return files


def swap(spark: SparkSession, landing: str, work: str, folder: str, merged_from: list[str]) -> None:
    """Put a partition's merged files in the place of those they were made from."""
    live, merged, replaced = f"{landing}/{folder}", f"{work}/merged/{folder}", f"{work}/replaced/{folder}"
    if not path_exists(spark, replaced):
        move(spark, live, replaced)
    for name in list_files(spark, merged):
        move(spark, f"{merged}/{name}", f"{live}/{name}")
    # Files that arrived after the partition was read go back.
    for name in list_files(spark, replaced).keys() - set(merged_from):
        move(spark, f"{replaced}/{name}", f"{live}/{name}")


def finish(spark: SparkSession, landing: str, work: str) -> None:
    """Carry out a plan from wherever it stands."""
    for folder, merged_from in json.loads(read_text(spark, f"{work}/plan.json")).items():
        swap(spark, landing, work, folder, merged_from)
    write_text(spark, f"{work}/done.json", "{}")


def compact_landing(spark: SparkSession, landing: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge each day of a table partitioned by `deliveryDate` into as few files as fit.

    The table may be divided further by `batch`, as the landing stream leaves it.

    Runs that were stopped are finished first. Partitions that already have as few files as
    their size needs stay untouched, and so does one without a date. Returns for each day
    the number of files `files_before` and `files_after`.
    """
    landing = landing.rstrip("/")
    for run in list_subdirs(spark, f"{landing}/{WORK}"):
        work = f"{landing}/{WORK}/{run}"
        if path_exists(spark, f"{work}/plan.json") and not path_exists(spark, f"{work}/done.json"):
            finish(spark, landing, work)

    table = spark.read.parquet(landing)
    before, splits = partition_files(table), {}
    for folder, names in before.items():
        sizes = list_files(spark, f"{landing}/{folder}")
        wanted = max(1, math.ceil(sum(sizes[n] for n in names) / file_bytes))
        if len(names) > wanted and folder.startswith("deliveryDate=2"):
            splits[folder] = wanted
    if splits:
        work = f"{landing}/{WORK}/{uuid.uuid4().hex}"
        write_merged(table, splits, f"{work}/merged")
        write_text(spark, f"{work}/plan.json", json.dumps({folder: before[folder] for folder in splits}))
        finish(spark, landing, work)
    after = partition_files(spark.read.parquet(landing))
    rows = [(folder.split("=")[1], len(names), len(after[folder])) for folder, names in before.items()]
    return spark.createDataFrame(rows, "day string, files_before bigint, files_after bigint").select(
        F.try_to_date("day").alias("deliverydate"), "files_before", "files_after"
    )


def write_merged(table: DataFrame, splits: dict[str, int], path: str) -> None:
    """Write the partitions named in `splits`, each into that many files."""
    first, places = 0, []
    for folder, files in splits.items():
        places.append((folder.split("=")[1], first, files))
        first += files
    # One short row for each partition folder, so they can go to every task.
    placed = table.sparkSession.createDataFrame(places, "day string, first int, files int").withColumn("deliveryDate", F.to_date("day")).drop("day")
    file = F.col("first") + F.pmod(F.xxhash64(*table.columns), F.col("files")).cast("int")
    rows = table.join(F.broadcast(placed), "deliveryDate").withColumn("_file", file)
    folders = ["deliveryDate"]
    if "batch" in table.columns:
        rows, folders = rows.withColumn("batch", F.lit(MERGED_BATCH)), ["deliveryDate", "batch"]
    rows.repartitionById(first, "_file").select(table.columns).write.partitionBy(*folders).parquet(path)


def compact_and_count(spark: SparkSession, landing: str) -> DataFrame:
    """Compact a landing table and count each day's lines as they read back."""
    report = compact_landing(spark, landing)
    lines = spark.read.parquet(landing).groupBy(F.col("deliveryDate").alias("deliverydate")).agg(F.count("*").alias("lines"))
    return lines.join(report, "deliverydate").select("deliverydate", "lines", "files_before", "files_after")
