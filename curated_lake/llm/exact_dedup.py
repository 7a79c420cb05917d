"""Exact deduplication by a tree merge of sorted digest runs.

Every text is reduced to a digest. The digests are dealt into runs; each run keeps, per
digest, the smallest id and the number of documents. Runs are then merged in rounds, a
fixed number of neighbouring runs into one, until a single logical run is left. A merge puts
equal digests side by side in sorted order, smallest id first, and keeps the first. Each level holds at most one row per digest and run, so however many copies a text has, no
task gathers them, neither on the way up nor when the result is handed back down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curated_lake.llm.common import DOCUMENTS, id_and_text, read_table, stored, workspace

#: Runs merged into one per round; a power of two, so rounds follow a binomial tree.
FAN_IN = 4

#: A run of white space that is not already one plain space.
UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

KEY = ["digest", "fingerprint"]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark, for every row of `docs`, which document of its group of equal texts stays.

    Texts are equal when they are identical after each run of ASCII white space became one
    space; a null text counts as empty. The smallest id of a group stays. Rows that repeat
    an id are one document and share its decision; a null id loses against any other. An
    empty table gives an empty result.

    Returns `id, keep_id, group_size, kept, text_sha256`.
    """
    spark = docs.sparkSession
    path = workspace(spark, "exact_dedup")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rounds = 1
    while FAN_IN**rounds < tasks:
        rounds += 1

    text = F.regexp_replace("text", UNEVEN_SPACE, " ")
    digests = stored(
        id_and_text(docs, id_col, text_col)
        .select("id", text.alias("text"))
        .select(
            "id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            # A second, independent hash confirms each match of digests.
            F.xxhash64("text", F.octet_length("text")).alias("fingerprint"),
            F.pmod(F.xxhash64("id"), F.lit(FAN_IN**rounds)).alias("run"),
        ),
        path("digests"),
    )
    first_runs = digests.groupBy("run", *KEY).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    merged = first_runs
    for _ in range(rounds):
        neighbours = Window.partitionBy("run", *KEY)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .select("run", *KEY, "keep_id", F.row_number().over(neighbours.orderBy(F.col("keep_id").asc_nulls_last())).alias("place"),
                    F.sum("group_size").over(neighbours).alias("group_size"))
            .where("place = 1").drop("place")
        )
    groups = merged.where("group_size > 1").drop("run")
    handed_down = first_runs.select("run", *KEY).join(groups, KEY)
    found = digests.join(handed_down, ["run", *KEY], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        "id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies of which, over the whole documents table."""
    return mark_copies(read_table(spark, source_dir, DOCUMENTS)).withColumnRenamed("id", "doc_id")
