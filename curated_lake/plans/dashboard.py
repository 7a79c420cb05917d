"""A star schema for dashboards: movies with lasting number keys, genres, and daily facts.

Each build writes all its tables into a new folder. A small file then marks the build as
complete, and the SQL tables are pointed at it; a build that was stopped is ignored. A
movie keeps the key that its first build gave it. Keys of movies that have left stay in the
`movie_keys` table, so no other movie ever gets them. One build at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curated_lake.plans.catalog import point_table_at
from curated_lake.plans.common import delivered, raw
from curated_lake.plans.deliveries import effective_lines, parsed_values
from curated_lake.plans.movies import movie_master
from curated_lake.session import run_dir
from curated_lake.sources.files import list_files, read_text, write_text
from curated_lake.sources.tables import RATING_DELIVERIES, TITLE_BASICS, TITLE_RATINGS

PUBLISHED = ("movies", "genres", "movie_genres", "daily_ratings")

DAILY_RATINGS_SQL = """
SELECT f.movie_key, m.tconst, f.deliverydate, f.averagerating, f.numvotes
FROM {database}.daily_ratings f JOIN {database}.movies m ON f.movie_key = m.movie_key
"""


def give_keys(new: DataFrame, after: int, groups: int) -> DataFrame:
    """Number distinct `tconst` from `after + 1` without gaps: `tconst, movie_key`.

    Ids are numbered within groups of equal hashes, and each group starts where those
    before it end, so no task has to number all of them.
    """
    grouped = new.select("tconst", F.pmod(F.xxhash64("tconst"), F.lit(groups)).alias("part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    numbered = grouped.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("tconst")))
    return numbered.join(starts, "part").select("tconst", (F.col("start") + F.col("place") + after).alias("movie_key"))


def newest_build(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the last complete build, or (0, None)."""
    complete = sorted(n for n in list_files(spark, f"{root}/complete") if n.isdigit())
    return (int(complete[-1]), read_text(spark, f"{root}/complete/{complete[-1]}")) if complete else (0, None)


def build_star(basics_raw: DataFrame, ratings_raw: DataFrame, deliveries: DataFrame, root: str) -> str:
    """Build the tables anew under `root`, keep all keys given before; returns their folder."""
    spark = basics_raw.sparkSession
    number, earlier = newest_build(spark, root)
    folder = f"{root}/builds/{uuid.uuid4().hex}"

    def write(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    master = write(movie_master(basics_raw, ratings_raw), "master")
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if earlier:
        given = spark.read.parquet(f"{earlier}/movie_keys")
        last = given.agg(F.max("movie_key")).first()[0] or 0
        keys = given.unionByName(give_keys(master.join(given, "tconst", "left_anti"), last, groups))
    else:
        keys = give_keys(master, 0, groups)
    keys = write(keys, "movie_keys")

    movies = write(master.join(keys, "tconst").select("movie_key", *master.columns), "movies")
    pairs = write(movies.select("movie_key", F.explode("genres").alias("genre")), "movie_genres")
    write(pairs.groupBy("genre").agg(F.count("*").alias("movies")), "genres")
    lines = effective_lines(deliveries.join(movies.select("tconst"), "tconst", "left_semi"))
    facts = lines.select("tconst", F.col("deliveryDate").alias("deliverydate"), *parsed_values(lines)).dropna(subset=["averagerating", "numvotes"])
    facts = facts.join(movies.select("tconst", "movie_key"), "tconst").drop("tconst")
    # Sorted days let a dashboard's reader skip the pages of other days.
    write(facts.select("movie_key", "deliverydate", "averagerating", "numvotes").sortWithinPartitions("deliverydate"), "daily_ratings")
    write_text(spark, f"{root}/complete/{number + 1:09d}", folder)
    return folder


def publish_star(spark: SparkSession, database: str, root: str) -> None:
    """Point the database's tables at the last complete build."""
    _, folder = newest_build(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no complete build under {root}")
    for name in PUBLISHED:
        point_table_at(spark, database, name, f"{folder}/{name}")


def build_dashboard_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the dashboard tables; every daily rating with its movie's key and id."""
    root, database = run_dir(spark, "dashboard"), f"dashboard_{uuid.uuid4().hex[:10]}"
    build_star(raw(spark, source_dir, TITLE_BASICS), raw(spark, source_dir, TITLE_RATINGS), delivered(spark, source_dir, RATING_DELIVERIES), root)
    publish_star(spark, database, root)
    return spark.sql(DAILY_RATINGS_SQL.format(database=database))
