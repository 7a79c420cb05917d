"""The lasting store: refreshes in steps, stopped and repeated runs, and merging on read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curated_lake.plans import store_refresh
from curated_lake.plans.common import delivered, raw
from curated_lake.plans.deliveries import change_set, merge_deliveries, ratings_table, refreshed_merged_rows
from curated_lake.plans.films import curated_movies, genre_bridge
from curated_lake.session import run_dir
from curated_lake.sources import title_store
from curated_lake.sources.title_store import TitleStore
from tests.conftest import assert_same_rows, rows_of

TIMES = [dt.datetime(2026, 3, 1), dt.datetime(2026, 5, 1), dt.datetime(2026, 9, 1)]


@pytest.fixture(params=["small", "odd"])
def sources(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return raw(spark, folder, "title_basics"), delivered(spark, folder, "title_ratings"), delivered(spark, folder, "rating_deliveries")


def expected(sources, until):
    basics, ratings, deliveries = sources
    lines = deliveries.where(deliveries.landedAt < until)
    return refreshed_merged_rows(basics, merge_deliveries(ratings_table(ratings), lines)), lines


def assert_store_holds(store, merged):
    assert_same_rows(rows_of(store.read("movies")), rows_of(curated_movies(merged)))
    assert_same_rows(rows_of(store.read("bridge")), rows_of(genre_bridge(merged)))


def test_refreshes_in_steps(spark, sources, monkeypatch):
    # The third refresh writes the tables whole again.
    monkeypatch.setattr(title_store, "MOST_CHANGES", 2)
    basics, ratings, deliveries = sources
    path = run_dir(spark, "store-test")
    store = store_refresh.create_store(spark, path, basics, ratings)
    before = expected(sources, dt.datetime(2000, 1, 1))[0]
    since = dt.datetime(2000, 1, 1)
    for until in TIMES:
        commit = store_refresh.refresh_store(spark, path, deliveries, basics, until)
        merged, _ = expected(sources, until)
        taken = deliveries.where((deliveries.landedAt >= since) & (deliveries.landedAt < until))
        assert_store_holds(store, merged)
        assert commit.note["lines"] == taken.count() and commit.note["titles"] == taken.select("tconst").distinct().count()
        assert commit.note["changed_titles"] == change_set(curated_movies(before), curated_movies(merged)).count()
        assert commit.note["curated_rows"] == merged.count()
        assert store_refresh.refresh_store(spark, path, deliveries, basics, until).version == commit.version
        before, since = merged, until
    assert [len(c.tables["movies"]) for c in store.log()] == [1, 2, 3, 1]


@pytest.mark.parametrize("tables_written", [0, 1, 2, 3])
def test_stopped_refresh_changes_nothing_until_it_is_repeated(spark, small_dir, monkeypatch, tables_written):
    sources = raw(spark, small_dir, "title_basics"), delivered(spark, small_dir, "title_ratings"), delivered(spark, small_dir, "rating_deliveries")
    basics, ratings, deliveries = sources
    path = run_dir(spark, "store-test")
    store = store_refresh.create_store(spark, path, basics, ratings)
    write, written = TitleStore._write, []

    def stop_after(self, table, *rows):
        if len(written) == tables_written:
            raise KeyboardInterrupt
        written.append(table)
        return write(self, table, *rows)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TitleStore, "_write", stop_after)
        if tables_written == 3:
            patch.setattr(title_store, "write_text", lambda *_: stop_after(None, "commit"))
        store_refresh.refresh_store(spark, path, deliveries, basics, TIMES[0])
    assert_store_holds(store, expected(sources, dt.datetime(2000, 1, 1))[0])
    store_refresh.refresh_store(spark, path, deliveries, basics, TIMES[0])
    assert_store_holds(store, expected(sources, TIMES[0])[0])


def test_new_titles_change_only_what_differs(spark, sources):
    basics, ratings, deliveries = sources
    # Made up for the test: an earlier edition with fewer titles and other genres, names and types.
    bucket = F.crc32(F.col("tconst").cast("binary")) % 10
    earlier = basics.where(bucket != 0).withColumns({
        "genres": F.when(bucket == 1, "Drama,Western").otherwise(F.col("genres")),
        "primarytitle": F.when(bucket == 2, F.upper("primarytitle")).otherwise(F.col("primarytitle")),
        "titletype": F.when(bucket == 3, "movie").otherwise(F.col("titletype")),
    })
    store = store_refresh.create_store(spark, run_dir(spark, "store-test"), earlier, ratings)
    store_refresh.refresh_store(spark, store.path, deliveries, earlier, TIMES[0])
    before = curated_movies(expected((earlier, ratings, deliveries), TIMES[0])[0])
    merged, _ = expected(sources, TIMES[0])
    changes = store_refresh.apply_titles(store, basics)
    assert {r["change"] for r in changes.collect()} == {"added", "removed", "updated"}
    assert_same_rows(rows_of(changes), rows_of(change_set(before, curated_movies(merged))))
    assert_store_holds(store, merged)
    version = store.head().version
    assert store_refresh.apply_titles(store, basics.orderBy(F.rand(1))).isEmpty() and store.head().version == version
    store_refresh.refresh_store(spark, store.path, deliveries, basics, TIMES[2])
    assert_store_holds(store, expected(sources, TIMES[2])[0])


def test_catch_up_reports_each_refresh(spark, small_dir):
    found = store_refresh.refresh_existing_store(spark, small_dir).collect()
    total = delivered(spark, small_dir, "rating_deliveries").count()
    assert [r["run"] for r in found] == [1, 2, 3] and sum(r["lines"] for r in found) == total
    assert all(r["changed_titles"] <= r["titles"] <= r["lines"] for r in found)


def test_withdrawn_days_leave_no_trace(spark, sources):
    basics, ratings, deliveries = sources
    first, last = store_refresh.FAULTY_DAYS
    faulty = deliveries.deliveryDate.between(first, last)
    path = run_dir(spark, "store-test")
    store = store_refresh.create_store(spark, path, basics, ratings)
    store_refresh.refresh_store(spark, path, deliveries, basics)
    whole = rows_of(store.read("ratings"))
    without = merge_deliveries(ratings_table(ratings), deliveries.where(~faulty))
    for _ in range(2):
        commit = store_refresh.withdraw_deliveries(spark, path, first, last, deliveries, ratings, basics)
        assert_same_rows(rows_of(store.read("ratings")), rows_of(without))
        assert_store_holds(store, refreshed_merged_rows(basics, without))
    assert commit.note["changed_titles"] == 0
    store_refresh.apply_deliveries(store, deliveries.where(faulty), basics, {})
    assert_same_rows(rows_of(store.read("ratings")), whole)


def test_a_refresh_writes_one_line_per_title(spark, tmp_path):
    stamp = "tconst string, averageRating string, numVotes string, deliveryDate date, landedAt timestamp_ntz"
    day = lambda n: (dt.date(2026, 1, n), dt.datetime(2026, 1, n + 1))
    lines = spark.createDataFrame([("tt1", str(n), "5", *day(n)) for n in range(1, 9)], stamp)
    basics = spark.createDataFrame([("tt1", "movie", "A", "A", "0", "2000", "90", "Drama")], "tconst string, titletype string, primarytitle string, originaltitle string, isadult string, startyear string, runtimeminutes string, genres string")
    store = store_refresh.create_store(spark, f"{tmp_path}/store", basics, lines.limit(0))
    note = store_refresh.apply_deliveries(store, lines, basics, {}).note
    assert (note["lines"], note["titles"], note["curated_rows"]) == (8, 1, 1)
    assert [r["averagerating"] for r in store.read("movies").collect()] == [8.0]
    assert spark.read.parquet(*map(str, tmp_path.glob("store/work/*/latest"))).count() == 1
