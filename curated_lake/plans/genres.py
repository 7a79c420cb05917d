"""Genre analytics over the curated movies and their genre bridge.

Bridge-based measures pair each curated row with the distinct genres of its tconst, so a movie counts once in each of its genres and a repeated curated row counts
each time. Primary-genre measures use the first listed genre of the merged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curated_lake.functions.parsing import split_tokens
from curated_lake.operators.topk import top_k_per_group
from curated_lake.plans.films import curated_movies, genre_bridge, merged_from_sources
from curated_lake.plans.reports import with_primary_genre

# Parameters of the top-rated list: minimum votes to qualify, and movies kept per genre.
TOP_RATED_MIN_VOTES = 1000
TOP_RATED_PER_GENRE = 10


def with_generos(merged: DataFrame) -> DataFrame:
    """Merged rows with the distinct genres of their tconst, so no join back is needed."""
    own = F.collect_set(split_tokens("genres")).over(Window.partitionBy("tconst"))
    return merged.withColumn("generos", F.array_distinct(F.flatten(own)))


def bridged_movies(merged: DataFrame) -> DataFrame:
    """Curated rows paired with every genero of their tconst."""
    return with_generos(merged).withColumn("genero", F.explode("generos")).drop("genres", "generos")


def mean_rating_by_genero(merged: DataFrame) -> DataFrame:
    return bridged_movies(merged).groupBy("genero").agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.avg("averagerating").alias("averagerating"),
    )


def mean_rating_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating per genre, a movie counting once in each of its genres."""
    return mean_rating_by_genero(merged_from_sources(spark, source_dir))


def movie_count_by_genero(merged: DataFrame) -> DataFrame:
    """Distinct movies per genre and their share of all distinct curated movies.

    Bridge pairs are distinct, so a count of pairs is a count of distinct movies; the
    denominator is one scalar aggregate evaluated once, not a join.
    """
    total = curated_movies(merged).select(F.count_distinct("tconst")).scalar()
    return (
        genre_bridge(merged)
        .groupBy("genero")
        .agg(F.count(F.lit(1)).cast("bigint").alias("movies"))
        .withColumn("share", F.col("movies") / total)
    )


def movie_count_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct curated movies per genre, with their share of all curated movies."""
    return movie_count_by_genero(merged_from_sources(spark, source_dir))


def genre_year_measures(merged: DataFrame) -> DataFrame:
    return bridged_movies(merged).groupBy("genero", "startyear").agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.avg("averagerating").alias("averagerating"),
        F.avg("numvotes").alias("numvotes"),
    )


def genre_year_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie count, mean rating and mean votes per (genre, release year)."""
    return genre_year_measures(merged_from_sources(spark, source_dir))


def top_rated_by_genero(merged: DataFrame, min_votes: int = TOP_RATED_MIN_VOTES, k: int = TOP_RATED_PER_GENRE) -> DataFrame:
    """The k best-rated qualifying movies per genre.

    A tconst with several qualifying curated rows is represented by its best one. Both the
    per-tconst pick and the per-genre list are row_number limits, which Spark pre-limits
    on each map task, so a genre holding most movies ships only k rows per task.
    """
    qualifying = with_generos(merged).where(F.col("numvotes") >= min_votes)
    best = top_k_per_group(
        qualifying,
        ["tconst"],
        [F.desc("averagerating"), F.desc("numvotes"), F.asc_nulls_last("primarytitle")],
        1,
        rank_col="_pick",
    ).select("tconst", "primarytitle", "averagerating", "numvotes", F.explode("generos").alias("genero"))
    ranked = top_k_per_group(
        best,
        ["genero"],
        [F.desc("averagerating"), F.desc("numvotes"), F.asc("tconst")],
        k,
    )
    return ranked.select("genero", F.col("rank").cast("int"), "tconst", "primarytitle", "averagerating", "numvotes")


def top_rated_movies_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-rated movies of each genre among movies with 1000 votes or more."""
    return top_rated_by_genero(merged_from_sources(spark, source_dir))


def weighted_rating_by_primary_genre(merged: DataFrame) -> DataFrame:
    voted = with_primary_genre(merged).where(F.col("numvotes") > 0)
    votes = F.col("numvotes").cast("bigint")
    return (
        voted.groupBy("genre_principal")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("movies"),
            F.sum(votes).alias("votes"),
            F.sum(F.col("averagerating") * votes).alias("_weighted_sum"),
        )
        .select("genre_principal", "movies", "votes", (F.col("_weighted_sum") / F.col("votes")).alias("weighted_rating"))
    )


def votes_weighted_rating_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vote-weighted mean rating per primary genre over movies with positive votes."""
    return weighted_rating_by_primary_genre(merged_from_sources(spark, source_dir))


def primary_genre_measures(merged: DataFrame) -> DataFrame:
    return with_primary_genre(merged).groupBy("genre_principal").agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.avg("averagerating").alias("averagerating"),
        F.avg("numvotes").alias("numvotes"),
        F.avg("runtimeminutes").alias("runtimeminutes"),
        F.min("startyear").alias("first_year"),
        F.max("startyear").alias("last_year"),
    )


def primary_genre_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie count, mean rating, votes and runtime, and year range per primary genre."""
    return primary_genre_measures(merged_from_sources(spark, source_dir))


def genre_pairs(bridge: DataFrame) -> DataFrame:
    """Movies per unordered pair of different genres listed on the same movie.

    A self-join of the bridge on tconst: each movie contributes the pairs of its own few
    genres, and since bridge pairs are distinct, each (pair, movie) appears once.
    """
    a = bridge.select("tconst", F.col("genero").alias("genre_a"))
    b = bridge.select("tconst", F.col("genero").alias("genre_b"))
    return (
        a.join(b, "tconst", "inner")
        .where(F.col("genre_a") < F.col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("movies"))
    )


def genre_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct curated movies for each pair of different genres listed together."""
    return genre_pairs(genre_bridge(merged_from_sources(spark, source_dir)))
