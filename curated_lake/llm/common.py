"""Helpers shared by the corpus operators: reading tables, storing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curated_lake.session import run_dir

DOCUMENTS = "documents"

#: Texts that a worker holds as Python objects at once.
BATCH_ROWS = 2048

#: Bytes of rows that Spark sends to a worker at once. A batch lies in the memory of both the
#: executor and the worker, more than once while it grows.
BATCH_BYTES = 4 << 20

#: Maps A-Z to a-z and leaves every other byte of UTF-8 text alone.
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within it, jobs send rows to Python workers in batches of up to `BATCH_BYTES`."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a fresh path and read it back, which cuts its lineage.

    The path lies in the cluster's shared folder, so the rows survive lost executors and
    later steps do not compute them again.
    """
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def workspace(spark: SparkSession, name: str) -> Callable[[str], str]:
    """Paths for the intermediate tables of one run of an operator."""
    root = run_dir(spark, name)
    return lambda part: f"{root}/{part}"


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only `id` and `text` (null becomes empty), whatever else the table holds."""
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def map_texts(df: DataFrame, function: Callable[[list, list[str]], dict[str, list]], columns: str, keep_id: bool = True, rows: int = BATCH_ROWS) -> DataFrame:
    """Apply `function(ids, texts) -> columns` to batches of up to `rows` of an `id, text` table.

    `columns` names the result's columns as DDL; `id` comes before them, in the type it has
    in `df`, unless `keep_id` is false. A batch may give more or fewer rows than it has.
    The function gets row numbers as ids, and the ids that it returns are looked up by them:
    ids may be whole rows, which would take much memory as Python objects.
    """
    added = StructType.fromDDL(columns).fields
    schema = StructType([df.schema["id"], *added] if keep_id else added)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, rows) for whole in batches for at in range(0, whole.num_rows, rows)):
            numbers = list(range(batch.num_rows))
            found = function(numbers, batch.column(1).to_pylist())
            if keep_id:
                ids = batch.column(0)
                found["id"] = ids if found["id"] is numbers else ids.take(pa.array(found["id"], type=pa.int32()))
            columns = [found[f.name] if f.name == "id" and keep_id else pa.array(found[f.name], type=f.type) for f in arrow_schema]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
        # The worker stays for other tasks, so it gives back what this one has freed.
        pa.default_memory_pool().release_unused()

    return df.select("id", "text").mapInArrow(run, schema)
