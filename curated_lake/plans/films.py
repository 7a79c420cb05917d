"""Curation: the typed, rated, complete movie table and its genre bridge.

The merged rows are title lines whose type is exactly `movie`, inner-joined with rating
lines on the exact tconst text (repeated keys on either side multiply), with the numeric
fields parsed and rows missing a year, runtime, rating or vote count dropped. They keep the
genres text so that the bridge and the reports can be derived from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curated_lake.functions.parsing import parse_double, parse_int
from curated_lake.operators.cleaning import drop_incomplete
from curated_lake.operators.multivalue import explode_distinct
from curated_lake.plans.common import raw
from curated_lake.session import run_dir
from curated_lake.sources.delimited import read_headerless_csv, write_headerless_csv
from curated_lake.sources.tables import TITLE_BASICS, TITLE_RATINGS

MOVIE_TYPE = "movie"

CURATED_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("primarytitle", T.StringType()),
    T.StructField("originaltitle", T.StringType()),
    T.StructField("isadult", T.IntegerType()),
    T.StructField("startyear", T.IntegerType()),
    T.StructField("runtimeminutes", T.IntegerType()),
    T.StructField("averagerating", T.DoubleType()),
    T.StructField("numvotes", T.IntegerType()),
])
CURATED_COLUMNS = CURATED_SCHEMA.names

BRIDGE_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("genero", T.StringType()),
])

# Title-side and rating-side columns whose absence drops a row from the curated table.
TITLE_REQUIRED = ["startyear", "runtimeminutes"]
RATING_REQUIRED = ["averagerating", "numvotes"]
REQUIRED = TITLE_REQUIRED + RATING_REQUIRED


def movie_lines(basics_raw: DataFrame) -> DataFrame:
    """Title lines whose type is exactly `movie`; case and spaces matter."""
    return basics_raw.where(F.col("titletype") == MOVIE_TYPE)


def parsed_movies(basics_raw: DataFrame) -> DataFrame:
    """Movie lines with their numeric fields parsed; titles and genres stay text."""
    return movie_lines(basics_raw).select(
        "tconst",
        "primarytitle",
        "originaltitle",
        parse_int("isadult").alias("isadult"),
        parse_int("startyear").alias("startyear"),
        parse_int("runtimeminutes").alias("runtimeminutes"),
        "genres",
    )


def parsed_ratings(ratings_raw: DataFrame) -> DataFrame:
    return ratings_raw.select(
        "tconst",
        parse_double("averagerating").alias("averagerating"),
        parse_int("numvotes").alias("numvotes"),
    )


def merged_rows(basics_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Curated rows plus the genres text.

    Incomplete rows are dropped on each side before the join: every required column comes
    from one side only, so the result equals dropping after the join while the join reads
    fewer rows. Catalyst pushes the type filter into the title scan and prunes unused
    columns; the join is broadcast or shuffled on tconst as sizes dictate, and adaptive
    execution splits a skewed tconst partition.
    """
    movies = drop_incomplete(parsed_movies(basics_raw), TITLE_REQUIRED)
    ratings = drop_incomplete(parsed_ratings(ratings_raw), RATING_REQUIRED)
    return movies.join(ratings, "tconst", "inner").select(*CURATED_COLUMNS, "genres")


def curated_movies(merged: DataFrame) -> DataFrame:
    return merged.select(*CURATED_COLUMNS)


def genre_bridge(merged: DataFrame) -> DataFrame:
    """Distinct (tconst, genero) pairs of the merged rows; a null genres text gives none."""
    return explode_distinct(merged, "tconst", "genres", "genero")


def merged_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged_rows(raw(spark, source_dir, TITLE_BASICS), raw(spark, source_dir, TITLE_RATINGS))


def write_curated(curated: DataFrame, path: str) -> None:
    """Overwrite the curated movie files: headerless CSV in the table's column order."""
    write_headerless_csv(curated, path, CURATED_SCHEMA)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return read_headerless_csv(spark, path, CURATED_SCHEMA)


def write_bridge(bridge: DataFrame, path: str) -> None:
    write_headerless_csv(bridge, path, BRIDGE_SCHEMA)


def read_bridge(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    return read_headerless_csv(spark, path, BRIDGE_SCHEMA, null_value=null_value)


def build_movies_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the curated movie table to a fresh curated-zone folder and return its rows."""
    path = f"{run_dir(spark, 'curated')}/movies_curated"
    write_curated(curated_movies(merged_from_sources(spark, source_dir)), path)
    return read_curated(spark, path)


def build_genre_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the genre bridge to a fresh curated-zone folder and return its rows."""
    path = f"{run_dir(spark, 'curated')}/generos"
    write_bridge(genre_bridge(merged_from_sources(spark, source_dir)), path)
    return read_bridge(spark, path)
