"""Movie-level analytics over the curated rows: runtime and rating distributions, outliers,
most-voted movies, per-year counts, likely duplicate entries, approximate quantiles and
samples. Repeated curated rows count each time unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curated_lake.functions.parsing import NO_VALUE, parse_int, parse_rating, title_key
from curated_lake.operators.profile import approx_quantiles, describe
from curated_lake.operators.topk import top_k, top_k_per_group
from curated_lake.plans.common import raw
from curated_lake.plans.films import MOVIE_TYPE, curated_movies, merged_from_sources
from curated_lake.session import run_dir
from curated_lake.sources.tables import TITLE_BASICS, TITLE_RATINGS

MOST_VOTED_COUNT = 100
# Fences lie this many interquartile ranges beyond the quartiles.
OUTLIER_IQR_FACTOR = 1.5
HISTOGRAM_BUCKET_MINUTES = 10
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260101
# Rank errors of the approximate quantile jobs, as fractions of the row count.
RUNTIME_QUARTILE_RANK_ERROR = 0.01
VOTE_QUANTILE_RANK_ERROR = 0.001
VOTE_PERCENTILES = [0.5, 0.9, 0.99, 0.999]
# Of several title lines of a movie, the first in this order goes into the master table.
MASTER_TITLE_ORDER = ["primarytitle", "originaltitle", "isadult", "startyear", "runtimeminutes", "genres"]


def _curated(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_movies(merged_from_sources(spark, source_dir))


def runtime_by_decade(curated: DataFrame) -> DataFrame:
    decade = (F.col("startyear") - F.pmod(F.col("startyear"), F.lit(10))).cast("int")
    return describe(curated.withColumn("decade", decade), "runtimeminutes", by=["decade"])


def runtime_profile_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight-statistic runtime description per release decade."""
    return runtime_by_decade(_curated(spark, source_dir))


def outliers(curated: DataFrame, factor: float = OUTLIER_IQR_FACTOR) -> DataFrame:
    """Rows whose runtime lies strictly outside the interquartile fences of all runtimes.
    The two quartiles are one global aggregate used as scalar subqueries."""
    q = curated.agg(F.percentile(F.col("runtimeminutes").cast("double"), [0.25, 0.75]).alias("q"))
    q1 = q.select(F.col("q")[0]).scalar()
    q3 = q.select(F.col("q")[1]).scalar()
    low = q1 - F.lit(factor) * (q3 - q1)
    high = q3 + F.lit(factor) * (q3 - q1)
    side = F.when(F.col("runtimeminutes") < low, "low").when(F.col("runtimeminutes") > high, "high")
    return curated.select("tconst", "primarytitle", "runtimeminutes", side.alias("side")).where(F.col("side").isNotNull())


def runtime_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated movies with running times outside the 1.5 IQR fences."""
    return outliers(_curated(spark, source_dir))


def most_voted(curated: DataFrame, k: int = MOST_VOTED_COUNT) -> DataFrame:
    best = top_k_per_group(
        curated,
        ["tconst"],
        [F.desc("numvotes"), F.desc("averagerating"), F.asc_nulls_last("primarytitle"), F.asc_nulls_last("startyear")],
        1,
        rank_col="_pick",
    )
    ranked = top_k(best, [F.desc("numvotes"), F.asc("tconst")], k)
    return ranked.select(F.col("rank").cast("int"), "tconst", "primarytitle", "startyear", "averagerating", "numvotes")


def most_voted_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred curated movies with the most votes, one row per tconst."""
    return most_voted(_curated(spark, source_dir))


def histogram(curated: DataFrame, width: int = HISTOGRAM_BUCKET_MINUTES) -> DataFrame:
    start = (F.col("runtimeminutes") - F.pmod(F.col("runtimeminutes"), F.lit(width))).cast("int")
    return curated.groupBy(start.alias("bucket_start")).agg(F.count(F.lit(1)).cast("bigint").alias("movies"))


def runtime_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated movies per ten-minute runtime bucket, with no upper cap."""
    return histogram(_curated(spark, source_dir))


def rating_counts(curated: DataFrame) -> DataFrame:
    """Rows per rating value and the cumulative share up to it.

    The running sum runs over one row per distinct rating value (ratings carry one
    decimal, so at most a few hundred rows), never over the movie rows themselves.
    """
    counts = curated.groupBy("averagerating").agg(F.count(F.lit(1)).cast("bigint").alias("movies"))
    running = Window.orderBy("averagerating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return counts.select(
        "averagerating",
        "movies",
        (F.sum("movies").over(running) / F.sum("movies").over(everything)).alias("cumulative_share"),
    )


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated movies per rating value, with the cumulative share."""
    return rating_counts(_curated(spark, source_dir))


def per_year(curated: DataFrame) -> DataFrame:
    return curated.groupBy("startyear").agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.count_distinct("tconst").cast("bigint").alias("distinct_titles"),
        F.avg("runtimeminutes").alias("runtimeminutes"),
        F.count(F.when(F.col("isadult") == 1, True)).cast("bigint").alias("adult_movies"),
    )


def movies_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per release year: rows, distinct titles, mean runtime and adult movies."""
    return per_year(_curated(spark, source_dir))


def same_title_groups(curated: DataFrame) -> DataFrame:
    """Groups of two or more distinct tconst sharing a normalised title and a year.

    Rows are reduced to distinct (title_key, startyear, tconst) before grouping, so a
    group's list holds each id once and repeated rows never travel twice.
    """
    keyed = (
        curated.where(F.col("primarytitle").isNotNull())
        .select(title_key("primarytitle").alias("title_key"), "startyear", "tconst")
        .distinct()
    )
    return (
        keyed.groupBy("title_key", "startyear")
        .agg(F.sort_array(F.collect_list("tconst")).alias("tconsts"), F.count(F.lit(1)).cast("bigint").alias("titles"))
        .where(F.col("titles") >= 2)
    )


def same_title_same_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different curated ids with the same normalised title and year: duplicate candidates."""
    return same_title_groups(_curated(spark, source_dir))


def approx_runtime_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runtime quartiles within 1% rank error, from mergeable quantile summaries."""
    q = approx_quantiles(_curated(spark, source_dir), "runtimeminutes", [0.25, 0.5, 0.75], RUNTIME_QUARTILE_RANK_ERROR / 10)
    label = F.concat((F.col("fraction") * 100).cast("int").cast("string"), F.lit("%"))
    return q.select(label.alias("statistic"), F.col("runtimeminutes").cast("double"))


def approx_vote_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vote-count percentiles 50, 90, 99 and 99.9 within 0.1% rank error."""
    q = approx_quantiles(_curated(spark, source_dir), "numvotes", VOTE_PERCENTILES, VOTE_QUANTILE_RANK_ERROR / 10)
    return q.select(F.col("fraction").alias("percentile"), F.col("numvotes").cast("int"))


def sample_movies(curated: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each row kept independently with the given probability. Rows are dealt and sorted by
    their values first, so the order in which they arrive does not change the sample."""
    return curated.repartition("tconst").sortWithinPartitions(*curated.columns).sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_curated_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable one-percent sample of the curated rows."""
    return sample_movies(_curated(spark, source_dir))


def repaired(c: str) -> Column:
    """An id, type or genre without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def movie_master(basics_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """One row per movie, from its best complete title line and ratings line.

    Ids and types are repaired before they are compared, and a decimal comma in a rating is
    read as a point. The ratings line with the most votes counts, then the best rated one;
    the title line that sorts first counts, nulls last. Both are picked by a grouped
    minimum or maximum, combined before the shuffle, so a title on many lines stays cheap.
    """
    ratings = (
        ratings_raw.select(
            repaired("tconst").alias("tconst"),
            parse_int("numvotes").alias("numvotes"),
            parse_rating(F.translate("averagerating", ",", ".")).alias("averagerating"),
        )
        .dropna()
        .groupBy("tconst")
        .agg(F.max(F.struct("numvotes", "averagerating")).alias("rating"))
    )
    texts = {"primarytitle", "originaltitle", "genres"}
    values = [F.col(c) if c in texts else parse_int(c).alias(c) for c in MASTER_TITLE_ORDER]
    lines = (
        basics_raw.where(repaired("titletype") == MOVIE_TYPE)
        .select(repaired("tconst").alias("tconst"), *values)
        .dropna(subset=["startyear", "runtimeminutes"])
    )
    # A null sorts first in a struct, so each value follows a flag that puts nulls last.
    ordered = [part for c in MASTER_TITLE_ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    titles = lines.groupBy("tconst").agg(F.min(F.struct(*ordered)).alias("title"))
    tokens = F.transform(F.split("title.genres", ","), lambda t: F.lower(F.regexp_replace(t, r"^\s+|\s+$", "")))
    genres = F.array_sort(F.array_distinct(F.filter(tokens, lambda t: (t != "") & (t != NO_VALUE.lower()))))
    return titles.join(ratings, "tconst").select(
        "tconst",
        *[f"title.{c}" for c in MASTER_TITLE_ORDER if c != "genres"],
        "rating.averagerating",
        "rating.numvotes",
        F.coalesce(genres, F.array().cast("array<string>")).alias("genres"),
    )


def write_movie_master(basics_raw: DataFrame, ratings_raw: DataFrame, curated_root: str) -> DataFrame:
    """Write the master table to the curated zone, replacing the earlier one, and read it."""
    path = f"{curated_root}/movie_master"
    movie_master(basics_raw, ratings_raw).write.mode("overwrite").parquet(path)
    return basics_raw.sparkSession.read.parquet(path)


def build_movie_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One repaired row per movie, written to a fresh curated zone."""
    return write_movie_master(raw(spark, source_dir, TITLE_BASICS), raw(spark, source_dir, TITLE_RATINGS), run_dir(spark, "curated"))
