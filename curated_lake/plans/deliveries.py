"""Daily rating deliveries: latest values, history, lateness and merging into ratings.

A delivery line is (tconst, averageRating, numVotes, deliveryDate, landedAt). The
effective line of a (tconst, deliveryDate) is the one that landed last; exact repeats are
the same line. A title's latest line is the effective line of its greatest deliveryDate,
however late it landed. "Latest" is always a grouped max over a struct, aggregated
partially before the shuffle, so a title present in every delivery never gathers its
lines in one task. Per-title history windows run over at most one row per delivery day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curated_lake.functions.parsing import parse_int, parse_rating
from curated_lake.operators.latest import latest_by_key
from curated_lake.operators.topk import top_k
from curated_lake.plans.common import delivered, raw
from curated_lake.plans.films import CURATED_COLUMNS, curated_movies, genre_bridge, merged_from_sources, merged_rows
from curated_lake.session import run_dir
from curated_lake.sources.tables import RATING_DELIVERIES, TITLE_BASICS, TITLE_RATINGS

DELIVERY_COLUMNS = ["tconst", "averageRating", "numVotes", "deliveryDate", "landedAt"]
RATINGS_TEXT_COLUMNS = ["tconst", "averageRating", "numVotes"]
AS_OF_DATE = dt.date(2026, 3, 31)
FASTEST_GROWING_COUNT = 100


def is_late(delivery_date: Column | str = "deliveryDate", landed_at: Column | str = "landedAt") -> Column:
    """A line is late when it landed on a calendar day after the day following its date."""
    return F.to_date(landed_at) > F.date_add(delivery_date, 1)


def effective_lines(deliveries: DataFrame) -> DataFrame:
    """One line per (tconst, deliveryDate): the one with the latest landedAt."""
    return latest_by_key(deliveries, ["tconst", "deliveryDate"], ["landedAt"], ["averageRating", "numVotes"])


def latest_lines(deliveries: DataFrame, *more: Column) -> DataFrame:
    """One line per tconst: the effective line of its latest deliveryDate (texts kept)."""
    return latest_by_key(deliveries, ["tconst"], ["deliveryDate", "landedAt"], ["averageRating", "numVotes"], *more)


def parsed_values(df: DataFrame) -> list[Column]:
    return [parse_rating("averageRating").alias("averagerating"), parse_int("numVotes").alias("numvotes")]


def latest_ratings(deliveries: DataFrame) -> DataFrame:
    latest = latest_lines(deliveries)
    return latest.select(
        "tconst",
        *parsed_values(latest),
        F.col("deliveryDate").alias("deliverydate"),
        F.col("landedAt").alias("landedat"),
    )


def latest_rating_per_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current delivered rating and votes of every delivered title."""
    return latest_ratings(delivered(spark, source_dir, RATING_DELIVERIES))


# --- merging deliveries into the ratings table ----------------------------------------

def ratings_table(ratings: DataFrame) -> DataFrame:
    """The ratings file as a stored ratings table: texts, origin `file`, no delivery stamp."""
    return ratings.select(
        *RATINGS_TEXT_COLUMNS,
        F.lit("file").alias("origin"),
        F.lit(None).cast("date").alias("deliveryDate"),
        F.lit(None).cast("timestamp_ntz").alias("landedAt"),
    )


def merge_deliveries(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge delivery lines into a stored ratings table by tconst.

    A delivered title keeps exactly one line, origin `delivery`: its latest line, unless
    the stored table already holds a delivered line with a greater (deliveryDate,
    landedAt). All of a title's file lines are replaced. Because the winner is a max, the
    merge is idempotent and order-free: re-applying a delivery, or applying deliveries in
    several runs, gives the same table.
    """
    winners = newer_lines(stored, latest_lines(deliveries))
    kept = stored.join(winners.select("tconst"), "tconst", "left_anti")
    return kept.unionByName(winners)


def newer_lines(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Those of the titles' latest lines that a stored ratings table takes in, as its rows."""
    current = stored.where(F.col("origin") == "delivery").select(
        "tconst", F.col("deliveryDate").alias("_cur_date"), F.col("landedAt").alias("_cur_landed")
    )
    newer = F.struct("deliveryDate", "landedAt") > F.struct(F.col("_cur_date").alias("deliveryDate"), F.col("_cur_landed").alias("landedAt"))
    return (
        latest.join(current, "tconst", "left")
        .where(F.col("_cur_date").isNull() | newer)
        .select(*RATINGS_TEXT_COLUMNS, F.lit("delivery").alias("origin"), "deliveryDate", "landedAt")
    )


def upsert_deliveries_into_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ratings table with every delivered title replaced by its latest delivered line;
    stored as a new table version and read back."""
    stored = ratings_table(delivered(spark, source_dir, TITLE_RATINGS))
    merged = merge_deliveries(stored, delivered(spark, source_dir, RATING_DELIVERIES))
    path = f"{run_dir(spark, 'ratings')}/ratings_merged"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*RATINGS_TEXT_COLUMNS, "origin")


def refreshed_merged_rows(basics_raw: DataFrame, merged_ratings: DataFrame) -> DataFrame:
    """Merged curated rows (with genres) built on a ratings table with deliveries applied."""
    from curated_lake.operators.cleaning import lowercase_columns

    return merged_rows(basics_raw, lowercase_columns(merged_ratings.select(*RATINGS_TEXT_COLUMNS)))


def refresh_curated(curated: DataFrame, basics_raw: DataFrame, merged_ratings: DataFrame, touched: DataFrame) -> DataFrame:
    """Bring a stored curated table up to date for the touched tconsts only.

    Rows of untouched titles are kept as stored; the touched titles' rows are rebuilt from
    their title lines and their merged ratings. `touched` holds distinct tconst values.
    """
    rebuilt = curated_movies(rebuilt_rows(basics_raw, merged_ratings, touched))
    return replace_titles(curated.select(*CURATED_COLUMNS), rebuilt, touched)


def rebuilt_rows(basics_raw: DataFrame, merged_ratings: DataFrame, touched: DataFrame) -> DataFrame:
    """Merged rows of the touched titles only, from their title lines and merged ratings."""
    return refreshed_merged_rows(
        basics_raw.join(touched, "tconst", "left_semi"), merged_ratings.join(touched, "tconst", "left_semi")
    )


def replace_titles(stored: DataFrame, rebuilt: DataFrame, touched: DataFrame) -> DataFrame:
    """`stored` with the rows of the touched titles replaced by `rebuilt`."""
    return stored.join(touched, "tconst", "left_anti").unionByName(rebuilt)


def refresh_curated_with_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated movie table after applying the deliveries, updated in place: the stored
    table's rows of delivered titles are rebuilt, every other row is kept as stored, and
    the genre bridge is rebuilt for the same titles.

    The merged rows of each version are written once, and both tables are derived from
    them, so each version joins titles and ratings once."""
    folder = run_dir(spark, "refresh")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    merged = written(merged_from_sources(spark, source_dir), "merged_v0")
    curated = written(curated_movies(merged), "curated_v0")
    bridge = written(genre_bridge(merged), "bridge_v0")

    deliveries = delivered(spark, source_dir, RATING_DELIVERIES)
    ratings = merge_deliveries(ratings_table(delivered(spark, source_dir, TITLE_RATINGS)), deliveries)
    ratings = written(ratings, "ratings_v1")
    touched = written(deliveries.select("tconst").distinct(), "touched_v1")
    rebuilt = written(rebuilt_rows(raw(spark, source_dir, TITLE_BASICS), ratings, touched), "rebuilt_v1")
    written(replace_titles(bridge, genre_bridge(rebuilt), touched), "bridge_v1")
    return written(replace_titles(curated, curated_movies(rebuilt), touched), "curated_v1")


# --- history --------------------------------------------------------------------------

def parsed_effective_lines(deliveries: DataFrame) -> DataFrame:
    eff = effective_lines(deliveries)
    return eff.select("tconst", F.col("deliveryDate").alias("deliverydate"), "landedAt", *parsed_values(eff))


def change_log(deliveries: DataFrame) -> DataFrame:
    """Each (tconst, deliveryDate) with the previous delivered date's values.

    The window runs over the effective lines, at most one per delivery day for a title,
    so its partitions stay small whatever the number of raw lines.
    """
    eff = parsed_effective_lines(deliveries)
    w = Window.partitionBy("tconst").orderBy("deliverydate")
    prev_votes = F.lag("numvotes").over(w)
    return eff.select(
        "tconst",
        "deliverydate",
        "averagerating",
        "numvotes",
        F.lag("deliverydate").over(w).alias("prev_date"),
        F.lag("averagerating").over(w).alias("prev_averagerating"),
        prev_votes.alias("prev_numvotes"),
        (F.col("numvotes").cast("bigint") - prev_votes.cast("bigint")).alias("vote_change"),
    )


def ratings_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per title and delivery: new values beside the previous delivery's and the vote change."""
    return change_log(delivered(spark, source_dir, RATING_DELIVERIES))


def history_intervals(deliveries: DataFrame) -> DataFrame:
    eff = parsed_effective_lines(deliveries)
    w = Window.partitionBy("tconst").orderBy("deliverydate")
    valid_to = F.lead("deliverydate").over(w)
    return eff.select(
        "tconst",
        F.col("deliverydate").alias("valid_from"),
        valid_to.alias("valid_to"),
        "averagerating",
        "numvotes",
        valid_to.isNull().alias("is_current"),
    )


def merge_history(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge delivery lines into a stored interval history keyed by (tconst, valid_from).

    The stored table keeps each interval's landedAt; a new line replaces the interval of
    its day when it landed later, adds an interval otherwise, and the touched titles'
    valid_to and is_current are recomputed, so a late line splits the interval it falls in.
    Untouched titles keep their stored rows.
    """
    new = parsed_effective_lines(deliveries).select(
        "tconst", F.col("deliverydate").alias("valid_from"), "landedAt", "averagerating", "numvotes"
    )
    touched = new.select("tconst").distinct()
    old = stored.join(touched, "tconst", "left_semi").select("tconst", "valid_from", "landedAt", "averagerating", "numvotes")
    combined = latest_by_key(old.unionByName(new), ["tconst", "valid_from"], ["landedAt"], ["averagerating", "numvotes"])
    w = Window.partitionBy("tconst").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(w)
    rebuilt = combined.select(
        "tconst", "valid_from", valid_to.alias("valid_to"), "averagerating", "numvotes",
        valid_to.isNull().alias("is_current"), "landedAt",
    )
    return stored.join(touched, "tconst", "left_anti").unionByName(rebuilt)


HISTORY_EMPTY_SCHEMA = (
    "tconst string, valid_from date, valid_to date, averagerating double, numvotes int, "
    "is_current boolean, landedAt timestamp_ntz"
)


def rating_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each title's delivered rating, one per delivery day,
    kept as a table updated by merge on (tconst, valid_from)."""
    path = f"{run_dir(spark, 'history')}/intervals"
    empty = spark.createDataFrame([], HISTORY_EMPTY_SCHEMA)
    merge_history(empty, delivered(spark, source_dir, RATING_DELIVERIES)).write.mode("overwrite").parquet(path)
    history = spark.read.parquet(path)
    return history.drop("landedAt")


def known_as_of(deliveries: DataFrame, as_of: dt.date) -> DataFrame:
    """Each title's line as the lake knew it at the end of `as_of`: lines dated up to
    `as_of` that landed before the end of the following day."""
    cutoff = F.lit(as_of + dt.timedelta(days=2)).cast("timestamp_ntz")
    known = deliveries.where((F.col("deliveryDate") <= F.lit(as_of)) & (F.col("landedAt") < cutoff))
    latest = latest_lines(known)
    return latest.select("tconst", F.col("deliveryDate").alias("deliverydate"), *parsed_values(latest))


def ratings_as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered title's rating as known at the end of 2026-03-31."""
    return known_as_of(delivered(spark, source_dir, RATING_DELIVERIES), AS_OF_DATE)


def late_lines(deliveries: DataFrame) -> DataFrame:
    days_late = F.datediff(F.to_date("landedAt"), F.col("deliveryDate")) - 1
    return deliveries.where(is_late()).select(
        "tconst",
        F.col("deliveryDate").alias("deliverydate"),
        F.col("landedAt").alias("landedat"),
        days_late.cast("int").alias("days_late"),
    )


def late_delivery_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery lines that landed after the day following their delivery date."""
    return late_lines(delivered(spark, source_dir, RATING_DELIVERIES))


def day_summary(deliveries: DataFrame) -> DataFrame:
    """Per delivery day: lines, titles, repeated lines, corrected titles, late lines and
    landing span, in three grouped steps (whole line, title-day, day), each aggregated
    partially before its shuffle."""
    per_line = deliveries.groupBy(*DELIVERY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_title = per_line.groupBy("deliveryDate", "tconst").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(is_late(), F.col("copies")).otherwise(0)).alias("late"),
        F.min("landedAt").alias("first_landed"),
        F.max("landedAt").alias("last_landed"),
    )
    return per_title.groupBy(F.col("deliveryDate").alias("deliverydate")).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("titles"),
        (F.sum("lines") - F.sum("versions")).cast("bigint").alias("repeated_lines"),
        F.count(F.when(F.col("versions") >= 2, True)).cast("bigint").alias("corrected_titles"),
        F.sum("late").cast("bigint").alias("late_lines"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )


def delivery_day_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery day: lines, titles, repeats, corrected titles, late lines, landing span."""
    return day_summary(delivered(spark, source_dir, RATING_DELIVERIES))


def vote_growth(deliveries: DataFrame, k: int = FASTEST_GROWING_COUNT) -> DataFrame:
    eff = effective_lines(deliveries).select("tconst", "deliveryDate", parse_int("numVotes").alias("votes")).where(F.col("votes").isNotNull())
    per_title = eff.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("dates"),
        F.min(F.struct("deliveryDate", "votes")).alias("first"),
        F.max(F.struct("deliveryDate", "votes")).alias("last"),
    ).where(F.col("dates") >= 2)
    growth = per_title.select(
        "tconst",
        F.col("first.votes").alias("first_votes"),
        F.col("last.votes").alias("last_votes"),
        (F.col("last.votes").cast("bigint") - F.col("first.votes").cast("bigint")).alias("gain"),
    )
    ranked = top_k(growth, [F.desc("gain"), F.asc("tconst")], k)
    return ranked.select(F.col("rank").cast("int"), "tconst", "first_votes", "last_votes", "gain")


def fastest_growing_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred delivered titles whose votes grew most from first to last delivery."""
    return vote_growth(delivered(spark, source_dir, RATING_DELIVERIES))


def disagreements(ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Ratings-file lines whose parsed values differ from the title's latest delivery
    (null-safe: a null differs from a value, two nulls agree)."""
    file_values = ratings.select(
        "tconst",
        parse_rating("averageRating").alias("file_averagerating"),
        parse_int("numVotes").alias("file_numvotes"),
    )
    latest = latest_ratings(deliveries).select(
        "tconst",
        F.col("averagerating").alias("delivered_averagerating"),
        F.col("numvotes").alias("delivered_numvotes"),
    )
    same = F.col("file_averagerating").eqNullSafe(F.col("delivered_averagerating")) & F.col("file_numvotes").eqNullSafe(F.col("delivered_numvotes"))
    return file_values.join(latest, "tconst", "inner").where(~same)


def reconcile_file_and_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles whose ratings-file values disagree with their latest delivered values."""
    return disagreements(delivered(spark, source_dir, TITLE_RATINGS), delivered(spark, source_dir, RATING_DELIVERIES))


# --- consequences for the curated table -------------------------------------------------

def refreshed_reports_input(spark: SparkSession, source_dir: str) -> DataFrame:
    basics = raw(spark, source_dir, TITLE_BASICS)
    ratings = merge_deliveries(ratings_table(delivered(spark, source_dir, TITLE_RATINGS)), delivered(spark, source_dir, RATING_DELIVERIES))
    return refreshed_merged_rows(basics, ratings)


def refresh_reports_with_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three film reports recomputed after the deliveries are applied; the refreshed
    merged rows are written first, and the reports are computed from that table."""
    from curated_lake.plans.reports import read_reports, write_reports

    folder = run_dir(spark, "refresh_reports")
    refreshed_reports_input(spark, source_dir).write.mode("overwrite").parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    return read_reports(spark, write_reports(spark, merged, f"{folder}/reports"))


def change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids whose multiset of curated rows differs, as added, removed or updated.

    Each distinct whole row is counted on both sides at once, and an id differs if any of
    its rows does, so neither side is read twice and no join is needed.
    """
    sides = before.select(*CURATED_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).unionAll(
        after.select(*CURATED_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    per_row = sides.groupBy(*CURATED_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    per_title = per_row.groupBy("tconst").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), F.max(F.col("old") != F.col("new")).alias("differs")
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("updated")
    return per_title.where("differs").select("tconst", change.alias("change"), "rows_before", "rows_after")


def curated_change_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated ids that applying the deliveries adds, removes or changes."""
    before = curated_movies(merged_from_sources(spark, source_dir))
    after = curated_movies(refreshed_reports_input(spark, source_dir))
    return change_set(before, after)


def monthly_genre_ratings(deliveries: DataFrame, bridge: DataFrame) -> DataFrame:
    eff = effective_lines(deliveries)
    rated = eff.select("tconst", "deliveryDate", parse_rating("averageRating").alias("averagerating")).where(F.col("averagerating").isNotNull())
    return (
        rated.join(bridge, "tconst", "inner")
        .groupBy("genero", F.trunc("deliveryDate", "month").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.avg("averagerating").alias("averagerating"))
    )


def genre_rating_by_delivery_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean delivered rating per genre of curated movies."""
    bridge = genre_bridge(merged_from_sources(spark, source_dir))
    return monthly_genre_ratings(delivered(spark, source_dir, RATING_DELIVERIES), bridge)


# Relative standard error of the distinct-title sketch; results stay within 5% (or 2).
DISTINCT_TITLES_RSD = 0.01


def approx_titles_per_day(deliveries: DataFrame, rsd: float = DISTINCT_TITLES_RSD) -> DataFrame:
    """Approximate distinct titles per delivery day from mergeable HyperLogLog++ sketches:
    each task keeps a fixed-size sketch per day, so memory does not grow with titles."""
    return deliveries.groupBy(F.col("deliveryDate").alias("deliverydate")).agg(
        F.approx_count_distinct("tconst", rsd).cast("bigint").alias("titles")
    )


def approx_distinct_titles_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct titles in each daily delivery."""
    return approx_titles_per_day(delivered(spark, source_dir, RATING_DELIVERIES))


# --- volatility ---------------------------------------------------------------------------

def volatility(deliveries: DataFrame) -> DataFrame:
    """Per title, the days with a rating, the changes between them, and their spread."""
    rated = parsed_effective_lines(deliveries).where(F.abs("averagerating") < float("inf"))
    before = F.lag("averagerating").over(Window.partitionBy("tconst").orderBy("deliverydate"))
    return (
        rated.select("tconst", "averagerating", (F.col("averagerating") != before).alias("changed"))
        .groupBy("tconst")
        .agg(
            F.count(F.lit(1)).alias("days"), F.count_if("changed").alias("changes"),
            F.min("averagerating").alias("lowest"), F.max("averagerating").alias("highest"),
        )
        .withColumn("spread", F.col("highest") - F.col("lowest"))
    )


def rating_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how far each title's delivered rating moved."""
    return volatility(delivered(spark, source_dir, RATING_DELIVERIES))
