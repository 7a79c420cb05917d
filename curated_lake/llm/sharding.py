"""Sharding by a two-pass external shuffle.

Pass one scatters the rows over buckets of bounded size, by seeded hashes of their ids and
texts. Pass two draws a random order for each bucket with a Fisher-Yates shuffle of its
places and writes its rows there. The number of buckets follows the measured size of the
table. Only a bucket's places are held in memory; its rows are sorted, which can spill.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curated_lake.llm.common import DOCUMENTS, read_table, workspace

BUCKET_BYTES = 16 << 20
SEED = 20_240_229


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with the key is highest.

    It depends on the key and the number of shards alone, and one more shard takes rows
    only into itself.
    """
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def size_of(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write every row of `docs` to `path/shard=N` in random order and read the shards back.

    Returns `shard, slot, row`: `slot` numbers the rows of a shard from 0 without gaps, and
    `row` holds all columns of `docs`, of any type, so their names cannot clash. Rows with
    equal ids, and rows with a null id, go to the same shard, but not to the same bucket
    unless their texts are equal too. An empty table writes no rows.
    """
    spark = docs.sparkSession
    key, text = docs[id_col], docs[text_col]
    total = docs.agg(F.sum(size_of(text))).first()[0] or 0
    buckets = max(1, math.ceil(total / (shards * bucket_bytes)))
    draw = F.xxhash64(key, text, F.lit(~seed))
    place = [shard_of(key, shards, seed).alias("shard"), F.pmod(draw, F.lit(buckets)).alias("bucket")]

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    orders = (
        docs.select(*place).groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
        .select("shard", "bucket", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
        .select("shard", "bucket", "start", F.shuffle(F.sequence(F.lit(0), F.col("rows").cast("int") - 1), F.lit(seed)).alias("places"))
    )
    # Numbering a bucket's rows by their hashes lets a repeated task draw the same order again.
    numbered = docs.select(*place, draw.alias("draw"), F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "shard", "bucket", "row", F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("draw")).alias("number"))
    shuffled = numbered.join(orders, ["shard", "bucket"]).select(
        "shard", (F.col("start") + F.get("places", F.col("number") - 1)).alias("slot"), "row")
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(shuffled.schema).parquet(path)


def sharded_documents(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Shard the documents by id, and tell where each would lie with one shard more."""
    docs = read_table(spark, source_dir, DOCUMENTS)
    written = write_shards(docs, workspace(spark, "sharding")("shards"), shards)
    text = F.col("row.text")
    return written.select(
        F.col("row.doc_id").alias("doc_id"),
        size_of(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        shard_of(F.col("row.doc_id"), shards + 1, SEED).alias("grown_shard"),
    )
