"""The three film reports: mean rating by primary genre, mean votes by year, and the
runtime distribution. Each is an aggregate over the merged curated rows, in which
repeated rows count each time; all aggregates combine partially before the shuffle, so a
hot genre or year never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curated_lake.functions.parsing import primary_genre
from curated_lake.operators.profile import PROFILE_STATISTICS, describe
from curated_lake.plans.films import merged_from_sources
from curated_lake.session import run_dir
from curated_lake.sources.delimited import read_csv, write_report

RATING_BY_GENRE_SCHEMA = T.StructType([
    T.StructField("genre_principal", T.StringType()),
    T.StructField("averagerating", T.DoubleType()),
])
VOTES_BY_YEAR_SCHEMA = T.StructType([
    T.StructField("startyear", T.IntegerType()),
    T.StructField("numvotes", T.DoubleType()),
])
RUNTIME_PROFILE_SCHEMA = T.StructType([
    T.StructField("statistic", T.StringType()),
    T.StructField("runtimeminutes", T.DoubleType()),
])
FILM_REPORTS_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def with_primary_genre(merged: DataFrame) -> DataFrame:
    """Merged rows with genre_principal, rows without a genres text left out."""
    return merged.where(F.col("genres").isNotNull()).withColumn("genre_principal", primary_genre("genres"))


def mean_rating_by_primary_genre(merged: DataFrame) -> DataFrame:
    return with_primary_genre(merged).groupBy("genre_principal").agg(F.avg("averagerating").alias("averagerating"))


def mean_votes_by_year(merged: DataFrame) -> DataFrame:
    return merged.groupBy("startyear").agg(F.avg("numvotes").alias("numvotes"))


def runtime_description(merged: DataFrame) -> DataFrame:
    return describe(merged, "runtimeminutes")


def _statistic_position(col: str = "statistic"):
    """The fixed report position of a profile statistic."""
    return F.array_position(F.array(*[F.lit(s) for s in PROFILE_STATISTICS]), F.col(col))


def rating_by_genre_order():
    """Written order of the genre report: mean rating descending, then genre ascending."""
    return [F.desc_nulls_last("averagerating"), F.asc("genre_principal")]


def votes_by_year_order():
    """Written order of the year report: mean votes descending, then year ascending."""
    return [F.desc_nulls_last("numvotes"), F.asc("startyear")]


def film_reports(merged: DataFrame) -> DataFrame:
    """All three reports as (report, label, value) rows."""
    genre = mean_rating_by_primary_genre(merged).select(
        F.lit("rating_by_genre").alias("report"),
        F.col("genre_principal").alias("label"),
        F.col("averagerating").alias("value"),
    )
    year = mean_votes_by_year(merged).select(
        F.lit("votes_by_year").alias("report"),
        F.col("startyear").cast("string").alias("label"),
        F.col("numvotes").alias("value"),
    )
    runtime = runtime_description(merged).select(
        F.lit("runtime_profile").alias("report"),
        F.col("statistic").alias("label"),
        F.col("runtimeminutes").alias("value"),
    )
    return genre.unionByName(year).unionByName(runtime)


def write_reports(spark: SparkSession, merged: DataFrame, folder: str) -> dict[str, str]:
    """Write the three reports as ordered one-file CSVs under `folder`; returns their paths.

    The merged rows are read once per report; callers that hold them in a written table
    (as the full refresh does) avoid recomputing the join.
    """
    paths = {name: f"{folder}/{name}" for name in ("rating_by_genre", "votes_by_year", "runtime_profile")}
    write_report(mean_rating_by_primary_genre(merged), paths["rating_by_genre"], rating_by_genre_order())
    write_report(mean_votes_by_year(merged), paths["votes_by_year"], votes_by_year_order())
    write_report(
        runtime_description(merged),
        paths["runtime_profile"],
        [_statistic_position()],
        columns=RUNTIME_PROFILE_SCHEMA.names,
    )
    return paths


def read_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The written reports as (report, label, value) rows."""
    genre = read_csv(spark, paths["rating_by_genre"], RATING_BY_GENRE_SCHEMA)
    year = read_csv(spark, paths["votes_by_year"], VOTES_BY_YEAR_SCHEMA)
    runtime = read_csv(spark, paths["runtime_profile"], RUNTIME_PROFILE_SCHEMA)
    return (
        genre.select(F.lit("rating_by_genre").alias("report"), F.col("genre_principal").alias("label"), F.col("averagerating").alias("value"))
        .unionByName(year.select(F.lit("votes_by_year").alias("report"), F.col("startyear").cast("string").alias("label"), F.col("numvotes").alias("value")))
        .unionByName(runtime.select(F.lit("runtime_profile").alias("report"), F.col("statistic").alias("label"), F.col("runtimeminutes").alias("value")))
    )


def rating_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report: unweighted mean rating per primary genre, written highest first."""
    path = f"{run_dir(spark, 'reports')}/rating_by_genre"
    write_report(mean_rating_by_primary_genre(merged_from_sources(spark, source_dir)), path, rating_by_genre_order())
    return read_csv(spark, path, RATING_BY_GENRE_SCHEMA)


def votes_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report: mean vote count per release year, written most popular year first."""
    path = f"{run_dir(spark, 'reports')}/votes_by_year"
    write_report(mean_votes_by_year(merged_from_sources(spark, source_dir)), path, votes_by_year_order())
    return read_csv(spark, path, VOTES_BY_YEAR_SCHEMA)


def runtime_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report: count, mean, sample deviation, min, exact quartiles and max of runtimes."""
    path = f"{run_dir(spark, 'reports')}/runtime_profile"
    write_report(
        runtime_description(merged_from_sources(spark, source_dir)),
        path,
        [_statistic_position()],
        columns=RUNTIME_PROFILE_SCHEMA.names,
    )
    return read_csv(spark, path, RUNTIME_PROFILE_SCHEMA)


def write_film_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three reports and return them as (report, label, value) rows; the merged
    rows are written first, so the title-rating join runs once."""
    folder = run_dir(spark, "reports")
    merged_from_sources(spark, source_dir).write.mode("overwrite").parquet(f"{folder}/merged")
    return read_reports(spark, write_reports(spark, spark.read.parquet(f"{folder}/merged"), folder))
