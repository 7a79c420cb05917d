"""Publishing curated files as SQL tables.

Tables are data-source tables over the files' own locations (no copy), created in the
session catalog, which works with or without a Hive metastore. `CREATE TABLE IF NOT
EXISTS` would silently keep an old definition, so an existing table is compared with the
requested columns and location and a mismatch is an error. After files are rewritten the
table is refreshed, and partitioned tables have their partitions recovered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class CatalogMismatch(RuntimeError):
    """A table of that name exists with other columns or another location."""


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def publish_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: T.StructType,
    location: str,
    fmt: str = "csv",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Register (or verify) `database.name` over the files at `location`; returns its name.

    The table's columns come from `schema`; for a partitioned table, partition columns
    must be the last columns of the schema.
    """
    create_database(spark, database)
    table = f"{_quote(database)}.{_quote(name)}"
    if spark.catalog.tableExists(f"{database}.{name}"):
        existing = spark.table(table).schema
        same_columns = [(f.name.lower(), f.dataType) for f in existing.fields] == [(f.name.lower(), f.dataType) for f in schema.fields]
        same_place = _qualified(spark, table_location(spark, table) or "") == _qualified(spark, location)
        if not (same_columns and same_place):
            raise CatalogMismatch(f"table {database}.{name} exists with other columns or location")
    else:
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        opts = ", ".join(f"{_sql_string(k)} {_sql_string(v)}" for k, v in (options or {}).items())
        parts = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING {fmt}"
            + (f" OPTIONS ({opts})" if opts else "")
            + parts
            + f" LOCATION {_sql_string(location)}"
        )
    refresh_table(spark, table, partitioned=bool(partition_by))
    return f"{database}.{name}"


def point_table_at(spark: SparkSession, database: str, name: str, location: str) -> None:
    """Make `database.name` show the Parquet files at `location`, in place of earlier ones.

    The files must have the columns of an existing table.
    """
    schema = spark.read.parquet(location).schema
    if spark.catalog.tableExists(f"{database}.{name}"):
        table = f"{_quote(database)}.{_quote(name)}"
        if [(f.name, f.dataType) for f in spark.table(table).schema] != [(f.name, f.dataType) for f in schema]:
            raise CatalogMismatch(f"table {database}.{name} exists with other columns")
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_string(location)}")
    publish_table(spark, database, name, schema, location, fmt="parquet")


def refresh_table(spark: SparkSession, table: str, partitioned: bool = False) -> None:
    """Make readers see the current files: list the partitions that exist now, and only
    those, and drop cached file listings."""
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def table_rows(spark: SparkSession, table: str, label: str) -> DataFrame:
    """(table_name, rows) of a full read of the table."""
    from pyspark.sql import functions as F

    return spark.table(table).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(label).alias("table_name"), "rows")
