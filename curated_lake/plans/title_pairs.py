"""Titles that differ by one or two letters, found without comparing all titles.

Two edits cannot spoil all of a title at once. Cut into a head, a middle and a tail, two titles
within two edits of each other agree in at least one of these:

- head and middle, but for one edit,
- the tail, and the head but for one edit,
- middle and tail.

Two beginnings of one length that one edit tells apart become equal once one character is left
out of each. So a title has about as many keys as characters, each holding two thirds of it. A
shuffle on the keys brings together titles that are likely to be close, and an exact edit
distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.functions.parsing import parse_int, title_key
from curated_lake.plans.common import raw
from curated_lake.plans.films import MOVIE_TYPE
from curated_lake.session import run_dir
from curated_lake.sources.tables import TITLE_BASICS

MOST_EDITS = 2
#: Characters of a title that its keys cover at most, shared out from both ends.
MOST_COVERED = 48


def distinct_titles(basics_raw: DataFrame) -> DataFrame:
    """`startyear, title, movies, only_id`: each title of a year and how many ids carry it.

    `only_id` is the id if there is just one.
    """
    films = basics_raw.where(F.col("titletype") == MOVIE_TYPE).select(parse_int("startyear").alias("startyear"), title_key("primarytitle").alias("title"), "tconst")
    films = films.where("startyear is not null and title != ''").distinct()
    titles = films.groupBy("startyear", "title").agg(F.count("tconst").alias("movies"), F.min("tconst").alias("only_id"))
    return titles.withColumn("only_id", F.when(F.col("movies") == 1, F.col("only_id")))


def covered(length: Column) -> Column:
    """How many characters the keys cover if the shorter title of a pair has this length."""
    return F.when(length <= 8, length).otherwise(F.least(length - length % 4, F.lit(MOST_COVERED)))


def keyed(titles: DataFrame) -> DataFrame:
    """`startyear, title, key`: titles within two edits of each other have a key in common."""
    title, n, third, place = F.col("title"), F.col("n"), F.col("third"), F.col("place")
    # The other title may be the shorter one, by up to two characters.
    shorter = [F.greatest(F.length(title) - less, F.lit(1)) for less in range(MOST_EDITS + 1)]
    sizes = titles.select("startyear", "title", F.explode(F.array_distinct(F.array(*map(covered, shorter)))).alias("n"))
    # Titles of one or two characters are within two edits of every other, so they share one key.
    places = F.sequence(F.lit(1), F.when(n < 3, 1).otherwise(n + 1))
    rows = sizes.withColumn("third", F.floor(n / 3).cast("int")).select("*", F.explode(places).alias("place"))

    def without(text: Column, at: Column) -> Column:
        return F.concat(F.left(text, at - 1), F.substring(text, at + 1, MOST_COVERED))

    key = (
        F.when(n < 3, F.xxhash64(n))
        .when(place <= n - third, F.xxhash64(n, F.lit("head and middle"), without(F.left(title, n - third), place)))
        .when(place <= n, F.xxhash64(n, F.lit("head and tail"), without(F.left(title, third), place - (n - third)), F.right(title, third)))
        .otherwise(F.xxhash64(n, F.lit("middle and tail"), F.right(title, n - third)))
    )
    return rows.select("startyear", "title", key.alias("key"))


def misspelt_pairs(titles: DataFrame) -> DataFrame:
    """Pairs of titles of one year that one or two edits turn into each other.

    Takes the rows of `distinct_titles`. Two titles of one and the same single id are no pair.
    """
    keys = keyed(titles)
    # There are far more keys than the size of the titles suggests: too many to send to every task.
    met = keys.alias("a").join(keys.alias("b").hint("merge"), ["startyear", "key"]).where("a.title < b.title")
    close = met.select("startyear", F.col("a.title").alias("title_a"), F.col("b.title").alias("title_b"))
    close = close.withColumn("edits", F.levenshtein("title_a", "title_b", MOST_EDITS)).where("edits > 0").distinct()
    side = lambda x: titles.select("startyear", F.col("title").alias(f"title_{x}"), F.col("movies").alias(f"movies_{x}"), F.col("only_id").alias(f"id_{x}"))
    return (
        close.join(side("a"), ["startyear", "title_a"]).join(side("b"), ["startyear", "title_b"])
        .where("id_a is null or id_b is null or id_a != id_b")
        .select("startyear", "title_a", "title_b", "edits", "movies_a", "movies_b")
    )


def misspelt_title_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie titles of one year that may be misspellings of each other."""
    titles, path = distinct_titles(raw(spark, source_dir, TITLE_BASICS)), f"{run_dir(spark, 'title_pairs')}/titles"
    titles.write.parquet(path)
    return misspelt_pairs(spark.read.schema(titles.schema).parquet(path))
