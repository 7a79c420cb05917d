"""Delimited text in and out of the lake.

Tab-separated files (the delivered sources and the landing zone) are read and written with
quoting turned off: a title may start with an unmatched `"`, and with quoting on it would
swallow the following fields. A tab or line break inside a value cannot be represented
then, so the TSV writer fails on such a value instead of shifting columns.

Comma-separated files (raw and curated zones) quote values holding commas or quotes and
escape a quote by doubling it; their writers fail on a line break. Writers never trim values.

The landing zone is this library's own tab-separated dialect: quoted like the CSV files,
so that a null and an empty text stay apart and a landed copy reads back exactly.

Readers of delivered files return text columns, and an empty field reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TSV = {"sep": "\t", "quote": "", "escape": ""}
_CSV = {"sep": ",", "quote": '"', "escape": '"'}
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# The CSV writers put a null as an empty unquoted field and an empty string as `""`.
# Reading with a null marker that no value holds (the NUL character) keeps the two apart.
_EXACT_NULLS = "\u0000"


def read_tsv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Tab-separated text with a header line; every column a string. `path` may be a
    folder, a file or a glob, and `.gz` files are decompressed on read (one task each)."""
    return spark.read.options(**_TSV, header="true", mode=mode).csv(path)


def _reject_breakers(df: DataFrame, breakers: str = "[\t\r\n]", what: str = "tab or line break") -> DataFrame:
    """Fail the write on a value that would break a line; checked as rows are written."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            bad = c.rlike(breakers)
            c = F.when(bad, F.raise_error(F.lit(f"{what} in column {field.name}"))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _reject_line_breaks(df: DataFrame) -> DataFrame:
    """Readers split CSV files at line breaks, quoted or not, so that large files can be shared."""
    return _reject_breakers(df, "[\r\n]", "line break")


def write_tsv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite `path` with tab-separated text and a header line in every part file."""
    writer = _reject_breakers(df).write.mode("overwrite").options(
        **_TSV, **_KEEP_SPACES, header="true", nullValue="", emptyValue=""
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


_LANDING_TSV = {"sep": "\t", "quote": '"', "escape": '"'}


def write_landing_tsv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with the landing dialect: tab-separated, header in every part,
    values with quotes quoted, an empty text written as `""` and a null as nothing."""
    _reject_breakers(df).write.mode("overwrite").options(**_LANDING_TSV, **_KEEP_SPACES, header="true").csv(path)


def read_landing_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read landing-dialect files back with every value, null and empty text as written."""
    return spark.read.options(**_LANDING_TSV, header="true", nullValue=_EXACT_NULLS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, null_value: str | None = None
) -> DataFrame:
    """Comma-separated text with a header, columns bound by name. With a schema, a header
    that does not match it fails instead of binding columns by position."""
    reader = spark.read.options(**_CSV, header="true")
    reader = reader.option("nullValue", _EXACT_NULLS if null_value is None else null_value)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated text with a header, column types inferred from the values.
    Inference costs one extra pass over the files."""
    return spark.read.options(**_CSV, header="true", inferSchema="true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with comma-separated text and a header line."""
    _reject_line_breaks(df).write.mode("overwrite").options(**_CSV, **_KEEP_SPACES, header="true").csv(path)


def write_headerless_csv(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Overwrite `path` with comma-separated text in the schema's column order and no
    header, for readers that bind columns by position."""
    _reject_line_breaks(df.select(*schema.names)).write.mode("overwrite").options(**_CSV, **_KEEP_SPACES, header="false").csv(path)


def read_headerless_csv(
    spark: SparkSession, path: str, schema: T.StructType, null_value: str | None = None
) -> DataFrame:
    reader = spark.read.options(**_CSV, header="false").schema(schema)
    reader = reader.option("nullValue", _EXACT_NULLS if null_value is None else null_value)
    return reader.csv(path)


def write_report(df: DataFrame, path: str, order: list, columns: list[str] | None = None) -> None:
    """Overwrite `path` with one ordered CSV file with a header.

    For aggregates only: the rows pass through one task, so the input must be a report
    whose size is bounded by its number of groups, never a row-level table.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order)
    if columns is not None:
        ordered = ordered.select(*columns)
    ordered.write.mode("overwrite").options(**_CSV, **_KEEP_SPACES, header="true").csv(path)
