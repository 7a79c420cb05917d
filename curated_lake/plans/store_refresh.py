"""A lasting store of curated movies that deliveries refresh a few titles at a time.

The store holds the ratings lines, the curated movies and the genre bridge. A refresh takes
the delivery lines that landed since the last one, works out which titles have a newer
rating, and replaces the rows of only those titles whose curated rows differ. Each refresh
notes in the store's log up to when lines were taken and what they changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.plans.common import delivered, raw
from curated_lake.plans.deliveries import RATINGS_TEXT_COLUMNS, change_set, latest_lines, merge_deliveries, newer_lines, ratings_table, refreshed_merged_rows
from curated_lake.plans.films import CURATED_COLUMNS, curated_movies, genre_bridge, merged_rows
from curated_lake.operators.cleaning import lowercase_columns
from curated_lake.session import run_dir
from curated_lake.sources.tables import RATING_DELIVERIES, TITLE_BASICS, TITLE_RATINGS
from curated_lake.sources.title_store import Commit, TitleStore

RATINGS, MOVIES, BRIDGE = "ratings", "movies", "bridge"
#: When the refreshes of a catch-up take place; the last one takes all lines that are left.
REFRESH_TIMES = (dt.datetime(2026, 3, 1), dt.datetime(2026, 5, 1), None)
#: A week whose deliveries turned out to be faulty.
FAULTY_DAYS = (dt.date(2026, 6, 8), dt.date(2026, 6, 14))
LOG_SCHEMA = "run int, lines bigint, titles bigint, changed_titles bigint, curated_rows bigint"


def create_store(spark: SparkSession, path: str, basics_raw: DataFrame, ratings: DataFrame) -> TitleStore:
    """A new store from the titles and the ratings file, before any delivery."""
    store = TitleStore(spark, path)
    merged = _written(merged_rows(basics_raw, lowercase_columns(ratings.select(*RATINGS_TEXT_COLUMNS))), f"{path}/work/{uuid.uuid4().hex}")
    tables = {RATINGS: ratings_table(ratings), MOVIES: curated_movies(merged), BRIDGE: genre_bridge(merged)}
    store.create(tables, {"taken_until": None, "curated_rows": merged.count()})
    return store


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_deliveries(store: TitleStore, lines: DataFrame, basics_raw: DataFrame, note: dict[str, Any]) -> Commit:
    """Change the store by delivery lines, and log `note` with what they changed.

    A line counts only if no stored delivery of its title has a later date, or the same
    date and a later landing; so lines may be applied late, twice and in any order.
    """
    head, work = store.head(), f"{store.path}/work/{uuid.uuid4().hex}"
    # One line per title is all that the store needs, so the lines are shuffled and written once.
    latest = _written(latest_lines(lines, F.count("*").alias("lines")), f"{work}/latest")
    taken = latest.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.count("tconst").alias("titles")).first().asDict()
    if not taken["lines"]:
        return store.change({}, head.note | note | taken | {"changed_titles": 0})

    # Lines older than what is stored leave their title as it is.
    newer = _written(newer_lines(store.read(RATINGS, head), latest), f"{work}/newer")
    return _replace_ratings(store, head, newer.select("tconst"), newer, basics_raw, work, note | taken)


def _replace_ratings(store: TitleStore, head: Commit, titles: DataFrame, ratings: DataFrame, basics_raw: DataFrame, work: str, note: dict[str, Any]) -> Commit:
    """Give titles other ratings lines, and replace their curated rows where these differ.

    `ratings` holds lines of these titles only.
    """
    rebuilt = _written(refreshed_merged_rows(basics_raw, ratings), f"{work}/rebuilt")
    before = store.read(MOVIES, head).join(titles, "tconst", "left_semi")
    changes = _written(change_set(before, curated_movies(rebuilt)), f"{work}/changes")
    changed = changes.agg(F.count("*").alias("titles"), F.coalesce(F.sum(F.col("rows_after") - F.col("rows_before")), F.lit(0)).alias("more")).first()
    new_rows = rebuilt.join(changes.select("tconst"), "tconst", "left_semi")
    tables = {
        RATINGS: (titles, ratings),
        MOVIES: (changes, curated_movies(new_rows)),
        BRIDGE: (changes, genre_bridge(new_rows)),
    }
    return store.change(tables, head.note | note | {"changed_titles": changed["titles"], "curated_rows": head.note["curated_rows"] + changed["more"]})


def apply_titles(store: TitleStore, basics_raw: DataFrame) -> DataFrame:
    """Bring the store in line with a new edition of the titles file, and say what changed.

    Returns `tconst, change, rows_before, rows_after` of every title whose curated rows
    differ. Only these are written anew, and in the genre bridge only the titles whose genres
    differ. The stored ratings, with all deliveries applied so far, stay. An edition that is
    applied again changes nothing.
    """
    head, work = store.head(), f"{store.path}/work/{uuid.uuid4().hex}"
    merged = _written(refreshed_merged_rows(basics_raw, store.read(RATINGS, head)), f"{work}/rebuilt")
    changes = _written(change_set(store.read(MOVIES, head), curated_movies(merged)), f"{work}/changes")
    bridge = genre_bridge(merged)
    one_sided = store.read(BRIDGE, head).select(*bridge.columns).unionAll(bridge).groupBy(*bridge.columns).count().where("count = 1")
    regrouped = _written(one_sided.select("tconst").distinct(), f"{work}/regrouped")
    changed = changes.count()
    if changed or not regrouped.isEmpty():
        rows_of = lambda rows, titles: rows.join(titles.select("tconst"), "tconst", "left_semi")
        tables = {MOVIES: (changes, rows_of(curated_movies(merged), changes)), BRIDGE: (regrouped, rows_of(bridge, regrouped))}
        store.change(tables, head.note | {"lines": 0, "titles": 0, "changed_titles": changed, "curated_rows": merged.count()})
    return changes


def withdraw_deliveries(spark: SparkSession, path: str, first: dt.date, last: dt.date, deliveries: DataFrame, ratings: DataFrame, basics_raw: DataFrame) -> Commit:
    """Take the deliveries of some days, both ends included, back out of the store at `path`.

    Each title that they rated falls back to its latest other line in `deliveries`, or to
    its lines in the ratings file. Lines that the store has not taken yet stay out.
    Withdrawing the same days again changes no row, and `apply_deliveries` brings them back.
    """
    store = TitleStore(spark, path)
    head, work = store.head(), f"{store.path}/work/{uuid.uuid4().hex}"
    until = head.note["taken_until"]
    taken = deliveries.where(F.col("landedAt") < F.lit(until).cast("timestamp_ntz")) if until else deliveries.limit(0)
    faulty = F.col("deliveryDate").between(F.lit(first), F.lit(last))
    titles = _written(taken.where(faulty).select("tconst").distinct(), f"{work}/titles")
    of_titles = lambda rows: rows.join(titles, "tconst", "left_semi")
    left = _written(merge_deliveries(ratings_table(of_titles(ratings)), of_titles(taken.where(~faulty))), f"{work}/left")
    note = {"withdrawn": [str(first), str(last)], "lines": taken.where(faulty).count(), "titles": titles.count()}
    return _replace_ratings(store, head, titles, left, basics_raw, work, note)


def refresh_store(spark: SparkSession, path: str, deliveries: DataFrame, basics_raw: DataFrame, until: dt.datetime | None = None) -> Commit:
    """Open the store at `path` and apply the lines that landed since its last refresh.

    Lines that land at `until` or later wait for the next refresh. With no new lines the
    store stays as it is. Without `until` every line is taken that has landed by now, up to
    the newest one of `deliveries`.
    """
    store = TitleStore(spark, path)
    since = store.head().note["taken_until"]
    new = deliveries.where(F.col("landedAt") >= F.lit(since).cast("timestamp_ntz")) if since else deliveries
    if until is None:
        newest = new.agg(F.max("landedAt")).first()[0]
        until = newest + dt.timedelta(microseconds=1) if newest else None
    if until is None or (since and until <= dt.datetime.fromisoformat(since)):
        return store.head()
    new = new.where(F.col("landedAt") < F.lit(until.isoformat()).cast("timestamp_ntz"))
    return apply_deliveries(store, new, basics_raw, {"taken_until": until.isoformat()})


def refresh_existing_store(spark: SparkSession, source_dir: str, times: tuple[dt.datetime | None, ...] = REFRESH_TIMES) -> DataFrame:
    """Catch a store up with its deliveries in several refreshes; what each of them changed."""
    path = f"{run_dir(spark, 'title_store')}/films"
    basics, deliveries = raw(spark, source_dir, TITLE_BASICS), delivered(spark, source_dir, RATING_DELIVERIES)
    create_store(spark, path, basics, delivered(spark, source_dir, TITLE_RATINGS))
    rows = []
    for run, until in enumerate(times, 1):
        before = TitleStore(spark, path).head()
        after = refresh_store(spark, path, deliveries, basics, until)
        unchanged = {"lines": 0, "titles": 0, "changed_titles": 0} if after.version == before.version else {}
        note = after.note | unchanged
        rows.append((run, note["lines"], note["titles"], note["changed_titles"], note["curated_rows"]))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def withdraw_faulty_deliveries(spark: SparkSession, source_dir: str, first: dt.date = FAULTY_DAYS[0], last: dt.date = FAULTY_DAYS[1]) -> DataFrame:
    """The curated movies of an up-to-date store after a week of deliveries was withdrawn."""
    path = f"{run_dir(spark, 'title_store')}/films"
    basics, ratings, deliveries = raw(spark, source_dir, TITLE_BASICS), delivered(spark, source_dir, TITLE_RATINGS), delivered(spark, source_dir, RATING_DELIVERIES)
    store = create_store(spark, path, basics, ratings)
    refresh_store(spark, path, deliveries, basics)
    withdraw_deliveries(spark, path, first, last, deliveries, ratings, basics)
    return store.read(MOVIES).select(*CURATED_COLUMNS)
