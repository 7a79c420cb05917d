"""The lake's stages: landing, raw, curated, reports and publishing, and the full refresh.

Landing copies each delivered source into tab-separated text with its delivered header,
in a quoted dialect that keeps every value, null and empty text as delivered.
Raw converts landed text to CSV with lower-cased column names. Curated writes the typed
movie table and the genre bridge as headerless CSV, which the published tables read by
column position. Every stage overwrites its outputs, so a rerun, or a rerun after
a stop part way, gives the same files as one clean run.

Row counts are taken with `observe` while a stage writes, so counting costs no extra pass.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curated_lake.operators.cleaning import lowercase_columns, require_columns
from curated_lake.plans import catalog
from curated_lake.plans.common import EXPECTED_COLUMNS, delivered
from curated_lake.plans.films import (
    BRIDGE_SCHEMA,
    CURATED_SCHEMA,
    curated_movies,
    genre_bridge,
    merged_rows,
    write_bridge,
    write_curated,
)
from curated_lake.plans.reports import read_reports, write_reports
from curated_lake.session import run_dir
from curated_lake.sources.delimited import read_csv, read_landing_tsv, read_tsv, write_csv, write_landing_tsv
from curated_lake.sources.files import path_exists
from curated_lake.sources.tables import RATING_DELIVERIES, TITLE_BASICS, TITLE_RATINGS, source_path

# Raw-zone table written for each landed source.
RAW_TABLES = {TITLE_BASICS: "basics_raw", TITLE_RATINGS: "ratings_raw"}
#: Files that a release year has at most in the columnar copy.
FILES_PER_YEAR = 4
LANDING_DAY = dt.date(2026, 3, 15)

LANDING_SUMMARY = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("landed", T.BooleanType()),
    T.StructField("rows", T.LongType()),
])
RAW_SUMMARY = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_names", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
])
OUTPUT_COUNTS = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("rows", T.LongType()),
])


class MissingStageInput(FileNotFoundError):
    """A stage's input is absent; the run stops here."""


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _read_source(spark: SparkSession, path: str) -> DataFrame:
    """A delivered source: Parquet tables as they are, anything else as TSV with a header."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_tsv(spark, path)


# --- landing ------------------------------------------------------------------------------

def land_sources(spark: SparkSession, sources: dict[str, str], landing_root: str, partitions: int | None = None) -> DataFrame:
    """Copy each source into `landing_root/<name>` as TSV with its delivered header.

    A missing source is reported (landed false, rows null) with a warning and skipped; the
    others still land. A source that lacks a required column stops the landing before any
    file is replaced. Compressed TSV sources are read directly; since a gzip file is one
    task, `partitions` spreads the rows over that many tasks before writing.
    """
    found = {name: _read_source(spark, path) for name, path in sources.items() if path_exists(spark, path)}
    for name, df in found.items():
        if name in EXPECTED_COLUMNS:
            require_columns(df, EXPECTED_COLUMNS[name], name)
    summary = []
    for name, path in sources.items():
        if name not in found:
            warnings.warn(f"source {name} is missing at {path}; skipped", stacklevel=2)
            summary.append((name, False, None))
            continue
        df = found[name].select([F.col(f"`{c}`").cast("string") for c in found[name].columns])
        if partitions:
            df = df.repartition(partitions)
        counted, obs = _counted(df)
        write_landing_tsv(counted, f"{landing_root}/{name}")
        summary.append((name, True, obs.get["rows"]))
    return spark.createDataFrame(summary, LANDING_SUMMARY)


def read_landed(spark: SparkSession, landing_root: str, name: str) -> DataFrame:
    path = f"{landing_root}/{name}"
    if not path_exists(spark, path):
        raise MissingStageInput(f"landed input missing: {path}")
    df = read_landing_tsv(spark, path)
    require_columns(df, EXPECTED_COLUMNS[name], name)
    return df


def _film_sources(source_dir: str) -> dict[str, str]:
    return {name: source_path(source_dir, name) for name in (TITLE_BASICS, TITLE_RATINGS)}


def land_title_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the titles and ratings sources; one summary row per source."""
    return land_sources(spark, _film_sources(source_dir), f"{run_dir(spark, 'lake')}/landing")


def land_compressed(spark: SparkSession, sources: dict[str, str], landing_root: str, partitions: int | None = None) -> DataFrame:
    """Land gzip-compressed TSV sources (paths or globs of `.tsv.gz` files) without
    unpacking them first, spreading rows over many tasks after decompression."""
    parts = partitions or spark.sparkContext.defaultParallelism
    return land_sources(spark, sources, landing_root, partitions=parts)


# --- raw ----------------------------------------------------------------------------------

def stage_raw(spark: SparkSession, landing_root: str, raw_root: str) -> DataFrame:
    """Convert each landed source to CSV with lower-cased names under `raw_root`.
    A missing landed input stops the stage with an error naming its path."""
    summary = []
    for name, table in RAW_TABLES.items():
        df = lowercase_columns(read_landed(spark, landing_root, name))
        counted, obs = _counted(df)
        write_csv(counted, f"{raw_root}/{table}")
        summary.append((table, df.columns, obs.get["rows"]))
    return spark.createDataFrame(summary, RAW_SUMMARY)


def read_raw(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    path = f"{raw_root}/{table}"
    if not path_exists(spark, path):
        raise MissingStageInput(f"raw input missing: {path}")
    return read_csv(spark, path)


def stage_raw_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both sources, then write the raw zone; one summary row per raw table."""
    root = run_dir(spark, "lake")
    land_sources(spark, _film_sources(source_dir), f"{root}/landing")
    return stage_raw(spark, f"{root}/landing", f"{root}/raw")


# --- curated --------------------------------------------------------------------------------

def stage_curated(spark: SparkSession, raw_root: str, curated_root: str) -> dict[str, int]:
    """Write movies_curated, generos and the merged rows (curated plus genres, Parquet).

    The join runs once: its result is written as the merged table, and the curated table,
    the bridge and later the reports are read from it. This cuts the lineage, so a lost
    executor recomputes from the written table, not from the sources.
    """
    basics = read_raw(spark, raw_root, "basics_raw")
    ratings = read_raw(spark, raw_root, "ratings_raw")
    merged_path = f"{curated_root}/_merged"
    merged_rows(basics, ratings).write.mode("overwrite").parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    counts = {}
    curated, obs = _counted(curated_movies(merged))
    write_curated(curated, f"{curated_root}/movies_curated")
    counts["movies_curated"] = obs.get["rows"]
    bridge, obs = _counted(genre_bridge(merged))
    write_bridge(bridge, f"{curated_root}/generos")
    counts["generos"] = obs.get["rows"]
    return counts


def read_merged(spark: SparkSession, curated_root: str) -> DataFrame:
    return spark.read.parquet(f"{curated_root}/_merged")


# --- publishing -----------------------------------------------------------------------------

# CSV options of the published tables; in the bridge the no-value token reads as null.
MOVIES_TABLE_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "nullValue": "\u0000"}
GENRES_TABLE_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "nullValue": "\\N"}


def publish(spark: SparkSession, database: str, curated_root: str) -> dict[str, str]:
    """Publish movies_curated and generos over the curated files; returns table names."""
    movies = catalog.publish_table(spark, database, "movies_curated", CURATED_SCHEMA, f"{curated_root}/movies_curated", options=MOVIES_TABLE_OPTIONS)
    genres = catalog.publish_table(spark, database, "generos", BRIDGE_SCHEMA, f"{curated_root}/generos", options=GENRES_TABLE_OPTIONS)
    return {"movies_curated": movies, "generos": genres}


def _fresh_database() -> str:
    return f"curated_{uuid.uuid4().hex[:10]}"


def _build_curated(spark: SparkSession, source_dir: str) -> str:
    root = run_dir(spark, "lake")
    land_sources(spark, _film_sources(source_dir), f"{root}/landing")
    stage_raw(spark, f"{root}/landing", f"{root}/raw")
    stage_curated(spark, f"{root}/raw", f"{root}/curated")
    return f"{root}/curated"


def publish_curated_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the curated files, publish them as SQL tables, and count a full read of each."""
    tables = publish(spark, _fresh_database(), _build_curated(spark, source_dir))
    return catalog.table_rows(spark, tables["movies_curated"], "movies_curated").unionByName(
        catalog.table_rows(spark, tables["generos"], "generos")
    )


# The serving query over the published tables: each movie row with its genre rows.
PUBLISHED_JOIN_SQL = """
SELECT m.tconst, m.primarytitle, m.startyear, m.averagerating, m.numvotes, g.genero
FROM {movies} m JOIN {genres} g ON m.tconst = g.tconst
"""


def query_published_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL over the published tables: curated movie rows joined with their bridge rows."""
    tables = publish(spark, _fresh_database(), _build_curated(spark, source_dir))
    return spark.sql(PUBLISHED_JOIN_SQL.format(movies=tables["movies_curated"], genres=tables["generos"]))


# --- full refresh ---------------------------------------------------------------------------

def full_refresh(spark: SparkSession, sources: dict[str, str], lake_root: str, database: str) -> DataFrame:
    """Run landing, raw, curated, bridge, reports and publishing in order, overwriting
    every output; returns the rows each output holds. A stage whose input is missing
    raises, so no later stage runs and no success is reported."""
    for name, path in sources.items():
        # An older landed copy must not stand in for a source that did not arrive.
        if not path_exists(spark, path):
            raise MissingStageInput(f"source {name} is missing at {path}")
    counts: list[tuple[str, int]] = []
    landing = land_sources(spark, sources, f"{lake_root}/landing").collect()
    counts += [(f"landing_{r['source']}", r["rows"]) for r in landing]
    raw = stage_raw(spark, f"{lake_root}/landing", f"{lake_root}/raw").collect()
    counts += [(r["table_name"], r["rows"]) for r in raw]
    curated = stage_curated(spark, f"{lake_root}/raw", f"{lake_root}/curated")
    counts += list(curated.items())
    merged = read_merged(spark, f"{lake_root}/curated")
    paths = write_reports(spark, merged, f"{lake_root}/analytics")
    reports = read_reports(spark, paths).groupBy("report").count().collect()
    report_rows = {r["report"]: r["count"] for r in reports}
    counts += [(name, report_rows.get(name, 0)) for name in ("rating_by_genre", "votes_by_year", "runtime_profile")]
    publish(spark, database, f"{lake_root}/curated")
    return spark.createDataFrame(counts, OUTPUT_COUNTS)


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One full refresh of the film lake into a fresh lake folder and database."""
    return full_refresh(spark, _film_sources(source_dir), run_dir(spark, "lake"), _fresh_database())


# --- columnar copy and delivery landing -----------------------------------------------------

def publish_by_year(spark: SparkSession, curated: DataFrame, location: str, database: str) -> str:
    """Write curated movies as Parquet with one folder per startyear, replacing every
    partition, and publish it as a partitioned table with all partitions visible."""
    # A year's rows go to a few tasks, so a large year is split and a small one has few files.
    spread = curated.repartition("startyear", F.pmod(F.xxhash64("tconst"), F.lit(FILES_PER_YEAR)))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("startyear").parquet(location)
    schema = T.StructType([f for f in CURATED_SCHEMA.fields if f.name != "startyear"] + [CURATED_SCHEMA["startyear"]])
    return catalog.publish_table(spark, database, "movies_by_year", schema, location, fmt="parquet", partition_by=["startyear"])


def year_partition_summary(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).groupBy("startyear").agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.min("runtimeminutes").alias("min_runtime"),
        F.max("runtimeminutes").alias("max_runtime"),
    )


def curated_columnar_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated movies as a year-partitioned columnar table; per-year counts read back."""
    from curated_lake.plans.films import merged_from_sources

    location = f"{run_dir(spark, 'columnar')}/movies_by_year"
    table = publish_by_year(spark, curated_movies(merged_from_sources(spark, source_dir)), location, _fresh_database())
    return year_partition_summary(spark, table)


def land_day(deliveries: DataFrame, landing_root: str, day: dt.date) -> None:
    """Replace one day's landing partition with that day's distinct delivery lines,
    leaving other days' partitions untouched (dynamic partition overwrite)."""
    (
        deliveries.where(F.col("deliveryDate") == F.lit(day))
        .distinct()
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("deliveryDate")
        .parquet(landing_root)
    )


def read_landed_day(spark: SparkSession, landing_root: str, day: dt.date) -> DataFrame:
    return (
        spark.read.parquet(landing_root)
        .where(F.col("deliveryDate") == F.lit(day))
        .select("tconst", "averageRating", "numVotes", "deliveryDate", "landedAt")
    )


def land_delivery_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the 2026-03-15 delivery into its own partition and return that partition."""
    root = f"{run_dir(spark, 'deliveries')}/landing"
    land_day(delivered(spark, source_dir, RATING_DELIVERIES), root, LANDING_DAY)
    return read_landed_day(spark, root, LANDING_DAY)
