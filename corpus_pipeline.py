"""From a documents table to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns the same columns,
but for the last, which returns token pieces and their places in the sequences. A decision
about a text reaches exactly the rows that hold it: stages tell rows apart by themselves,
not by `doc_id`, which may be null or repeated. An empty table passes through every stage.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.llm import decontamination, exact_dedup, packing, quality, similarity_join
from curated_lake.llm.common import DOCUMENTS, read_table, stored, workspace

#: Row numbers sent to every task at most; beyond that they are joined by a shuffle.
SENT_ROWS = 1 << 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    If no document is labelled as good, nothing can be learned and all are kept.
    """
    labels = read_table(spark, source_dir, "labels")
    model = quality.train(docs, labels.where(~quality.held_out(F.col("doc_id"))))
    if not quality.is_trained(model):
        warnings.warn("no document is labelled as good; the quality classifier keeps all", stacklevel=2)
        return docs
    rows = numbered_rows(docs)
    return without(rows, quality.score(rows, model, "number").where(F.col("score") < quality.KEEP_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the row with the smallest number of each group of equal texts."""
    rows = numbered_rows(docs)
    return without(rows, exact_dedup.mark_copies(rows, "number").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the row with the smallest number of each group of near copies."""
    rows = numbered_rows(docs)
    return without(rows, similarity_join.join_similar(rows, "number").where("id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = numbered_rows(docs)
    return without(rows, decontamination.find_benchmark_text(rows, read_table(spark, source_dir, "benchmark"), "number").where(F.size("spans") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack these into sequences."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


def numbered_rows(docs: DataFrame) -> DataFrame:
    """`number, text, row`: every row with a number that no other row has.

    That is its `doc_id` wherever ids are whole. If one is null or repeated, rows are
    numbered in their order, and stored so that the numbers last.
    """
    columns = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row")
    rows = lambda number: docs.select(number.alias("number"), docs["text"], columns)
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows(docs["doc_id"])
    return stored(rows(F.monotonically_increasing_id()), workspace(docs.sparkSession, "numbered")("rows"))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of `rows` but those dropped; their numbers go to every task while few."""
    path = workspace(rows.sparkSession, "dropped")("numbers")
    dropped = stored(dropped.select(F.col("id").alias("number")), path)
    few = dropped.count() <= SENT_ROWS
    kept = rows.join(F.broadcast(dropped) if few else dropped, "number", "left_anti")
    return kept.select("row.*", "text")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the documents table, writing what each one keeps."""
    path = workspace(spark, "corpus_pipeline")
    docs = read_table(spark, source_dir, DOCUMENTS)
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, source_dir), path(f"stage-{number}"))
    return docs
