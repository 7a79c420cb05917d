"""Source quality and curation losses: where titles and ratings go missing, and why.

All of these are scans with grouped counts or anti joins. Counts over repeated values are
aggregated partially before any shuffle, and texts are parsed once per distinct value
rather than once per row where a profile allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curated_lake.functions.parsing import NO_VALUE, is_bad_int_text, parse_double, parse_int, split_tokens
from curated_lake.operators.cleaning import column_positions, drop_incomplete
from curated_lake.plans.common import BASICS_COLUMNS, EXPECTED_COLUMNS, delivered, raw
from curated_lake.plans.films import (
    RATING_REQUIRED,
    TITLE_REQUIRED,
    genre_bridge,
    merged_rows,
    movie_lines,
    parsed_movies,
    parsed_ratings,
)
from curated_lake.session import run_dir
from curated_lake.sources.files import path_exists
from curated_lake.sources.tables import RATING_DELIVERIES, TITLE_BASICS, TITLE_RATINGS, load_source, source_path

# Title columns holding integers as text, in table order.
INTEGER_TITLE_COLUMNS = ["isAdult", "startYear", "endYear", "runtimeMinutes"]


def _names(cols):
    """An array of the names whose condition holds, in the given order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in cols]), lambda x: x.isNotNull())


# --- curation funnel and dropped rows -------------------------------------------------

def funnel_counts(basics_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Rows remaining after each curation step, as (step, rows)."""
    movies = parsed_movies(basics_raw)
    ratings = parsed_ratings(ratings_raw)
    joined = movies.join(ratings, "tconst", "inner")
    merged = merged_rows(basics_raw, ratings_raw)
    pairs = merged.select(F.explode(F.split("genres", ",", -1)))
    steps = [
        ("titles", basics_raw),
        ("ratings", ratings_raw),
        ("movies", movie_lines(basics_raw)),
        ("joined", joined),
        ("curated", merged),
        ("genre_pairs", pairs),
        ("bridge", genre_bridge(merged)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"), "rows") for step, df in steps]
    return reduce(DataFrame.unionByName, counts)


def curation_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts after each curation step: titles, ratings, movies, joined, curated,
    genre_pairs and bridge."""
    return funnel_counts(raw(spark, source_dir, TITLE_BASICS), raw(spark, source_dir, TITLE_RATINGS))


def dropped_rows(basics_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Joined movie rows that the null drop removes, with the reasons and raw texts."""
    movies = movie_lines(basics_raw).select(
        "tconst",
        F.col("startyear").alias("_raw_year"),
        F.col("runtimeminutes").alias("_raw_runtime"),
        parse_int("startyear").alias("startyear"),
        parse_int("runtimeminutes").alias("runtimeminutes"),
    )
    ratings = ratings_raw.select(
        "tconst",
        F.col("averagerating").alias("_raw_rating"),
        F.col("numvotes").alias("_raw_votes"),
        parse_double("averagerating").alias("averagerating"),
        parse_int("numvotes").alias("numvotes"),
    )
    joined = movies.join(ratings, "tconst", "inner")
    missing = _names([
        ("startyear", F.col("startyear").isNull()),
        ("runtimeminutes", F.col("runtimeminutes").isNull()),
        ("averagerating", F.col("averagerating").isNull() | F.isnan("averagerating")),
        ("numvotes", F.col("numvotes").isNull()),
    ])
    return (
        joined.select(
            "tconst",
            missing.alias("missing"),
            F.array("_raw_year", "_raw_runtime", "_raw_rating", "_raw_votes").alias("raw_values"),
        ).where(F.size("missing") > 0)
    )


def dropped_movie_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every joined movie row that curation drops, with its missing required columns and
    their delivered texts; written to a quarantine folder and read back."""
    path = f"{run_dir(spark, 'quarantine')}/dropped_movies"
    dropped_rows(raw(spark, source_dir, TITLE_BASICS), raw(spark, source_dir, TITLE_RATINGS)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- unparsable title lines ------------------------------------------------------------

def with_bad_columns(basics: DataFrame) -> DataFrame:
    """Title lines (delivered names) with bad_columns: integer fields holding text that is
    neither null, the no-value marker, nor an integer."""
    bad = _names([(c, is_bad_int_text(c)) for c in INTEGER_TITLE_COLUMNS])
    return basics.withColumn("bad_columns", bad)


def split_unparsable(basics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with bad_columns, passed lines unchanged); together the input."""
    flagged = with_bad_columns(basics)
    quarantined = flagged.where(F.size("bad_columns") > 0)
    passed = flagged.where(F.size("bad_columns") == 0).drop("bad_columns")
    return quarantined, passed


def quarantine_unparsable_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title lines whose integer fields hold unparsable text, written to their own table;
    the other lines are written on unchanged for curation."""
    basics = delivered(spark, source_dir, TITLE_BASICS).select(*BASICS_COLUMNS)
    folder = run_dir(spark, "quarantine")
    quarantined, passed = split_unparsable(basics)
    quarantined.write.mode("overwrite").parquet(f"{folder}/unparsable_titles")
    passed.write.mode("overwrite").parquet(f"{folder}/passed_titles")
    return spark.read.parquet(f"{folder}/unparsable_titles")


# --- per-column profile ------------------------------------------------------------------

def column_profile(df: DataFrame, table_name: str, int_columns: list[str], double_columns: list[str]) -> DataFrame:
    """Per column: rows, nulls, markers, blanks, unparsable and distinct non-null values.

    The table is unpivoted to (column, value) and counted per distinct value first, so
    every later test (marker, blank, parse) runs once per distinct value, and a value
    repeated on most rows shrinks to one row per task before the shuffle.
    """
    cols = df.columns
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    int_bad = is_bad_int_text(v)
    d = parse_double(v)
    double_bad = v.isNotNull() & (v != F.lit(NO_VALUE)) & (d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))))
    unparsable = (
        F.when(F.col("column_name").isin(int_columns), F.when(int_bad, F.col("n")).otherwise(0))
        .when(F.col("column_name").isin(double_columns), F.when(double_bad, F.col("n")).otherwise(0))
    )
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(v == F.lit(NO_VALUE), F.col("n")).otherwise(0)).alias("markers"),
        F.sum(F.when(v.rlike(r"^\s*$"), F.col("n")).otherwise(0)).alias("blanks"),
        F.sum(unparsable).alias("unparsable"),
        F.count(v).alias("distinct_values"),
    )
    typed_null = F.lit(None).cast("bigint")
    return prof.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("markers").cast("bigint"),
        F.col("blanks").cast("bigint"),
        F.when(F.col("column_name").isin(int_columns + double_columns), F.col("unparsable").cast("bigint")).otherwise(typed_null).alias("unparsable"),
        F.col("distinct_values").cast("bigint"),
    )


def source_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each delivered title and rating column: nulls, markers, blanks, unparsable
    values and distinct values."""
    basics = delivered(spark, source_dir, TITLE_BASICS).select(*BASICS_COLUMNS)
    ratings = delivered(spark, source_dir, TITLE_RATINGS).select("tconst", "averageRating", "numVotes")
    return column_profile(basics, TITLE_BASICS, INTEGER_TITLE_COLUMNS, []).unionByName(
        column_profile(ratings, TITLE_RATINGS, ["numVotes"], ["averageRating"])
    )


# --- repeated keys, orphans, unrated movies, title types --------------------------------

def repeated_keys(df: DataFrame, key: str, version_columns: list[str]) -> DataFrame:
    """Keys on two or more lines: lines, distinct versions (nulls equal) and conflicting.

    Counted in two grouped steps, per distinct version and then per key, each combined
    partially before its shuffle; a key on most lines never gathers them in one task.
    """
    per_version = df.groupBy(key, *version_columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(key)
        .agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("lines") >= 2)
        .withColumn("conflicting", F.col("versions") > 1)
    )


def duplicate_title_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title ids on more than one titles line, exact repeats told from conflicting versions."""
    basics = delivered(spark, source_dir, TITLE_BASICS)
    return repeated_keys(basics, "tconst", [c for c in BASICS_COLUMNS if c != "tconst"])


def duplicate_rating_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title ids on more than one ratings line, which multiply curated rows."""
    ratings = delivered(spark, source_dir, TITLE_RATINGS)
    return repeated_keys(ratings, "tconst", ["averageRating", "numVotes"])


def orphan_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings lines whose exact tconst text matches no titles line."""
    ratings = delivered(spark, source_dir, TITLE_RATINGS).select("tconst", "averageRating", "numVotes")
    titles = delivered(spark, source_dir, TITLE_BASICS).select("tconst")
    return ratings.join(titles, "tconst", "left_anti")


def movies_without_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie lines whose exact tconst text matches no ratings line."""
    basics = delivered(spark, source_dir, TITLE_BASICS)
    ratings = delivered(spark, source_dir, TITLE_RATINGS).select("tconst")
    movies = basics.where(F.col("titleType") == "movie").select("tconst", "primaryTitle", "startYear")
    return movies.join(ratings, "tconst", "left_anti")


def title_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per exact titleType text, and whether the movie filter keeps it."""
    basics = delivered(spark, source_dir, TITLE_BASICS)
    return (
        basics.groupBy("titleType")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .withColumn("kept_by_movie_filter", F.col("titleType") == "movie")
    )


# --- schema validation --------------------------------------------------------------------

VALIDATION_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("position", T.IntegerType()),
])


def schema_report(spark: SparkSession, sources: dict[str, list[str]]) -> DataFrame:
    """Per (source, expected column): present when exactly one delivered column matches it
    ignoring case, and that column's 1-based position. `sources` maps a source name to its delivered column
    names. Only names travel to the driver; no data is read."""
    rows = []
    for source, columns in sources.items():
        for name, positions in column_positions(columns, EXPECTED_COLUMNS[source]):
            rows.append((source, name, len(positions) == 1, positions[0] if len(positions) == 1 else None))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def validate_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each delivered source for the columns the jobs need, by name ignoring case."""
    sources = {}
    for name in (TITLE_BASICS, TITLE_RATINGS, RATING_DELIVERIES):
        if path_exists(spark, source_path(source_dir, name)):
            sources[name] = load_source(spark, source_dir, name).columns
        else:
            sources[name] = []
    return schema_report(spark, sources)


# --- genre tokens -------------------------------------------------------------------------

def token_faults(basics_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Per title type, complete rated titles whose genres hold faulty tokens."""
    titles = drop_incomplete(
        basics_raw.select("tconst", "titletype", parse_int("startyear").alias("startyear"), parse_int("runtimeminutes").alias("runtimeminutes"), "genres"),
        TITLE_REQUIRED,
    )
    ratings = drop_incomplete(parsed_ratings(ratings_raw), RATING_REQUIRED).select("tconst")
    tokens = F.coalesce(split_tokens("genres"), F.array().cast("array<string>"))
    faults = {
        "empty_token": F.array_contains("tokens", ""),
        "repeated_token": F.size("tokens") > F.size(F.array_distinct("tokens")),
        "lowercase_token": F.exists("tokens", lambda t: (t == F.lower(t)) & (t != F.upper(t))),
    }
    marked = titles.join(ratings, "tconst").select("titletype", tokens.alias("tokens")).select("titletype", *[c.alias(n) for n, c in faults.items()])
    any_fault = F.greatest(*faults)
    return marked.groupBy("titletype").agg(
        F.count(F.lit(1)).alias("titles"), *[F.count_if(n).alias(n) for n in faults], (F.count_if(any_fault) / F.count(F.lit(1))).alias("share")
    )


def genre_token_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of titles with empty, repeated or lower-case genre tokens, per title type."""
    return token_faults(raw(spark, source_dir, TITLE_BASICS), raw(spark, source_dir, TITLE_RATINGS))
