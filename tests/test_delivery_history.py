"""Delivery-history jobs against plain searches over all lines, on small and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curated_lake.plans import delivery_history
from curated_lake.plans.common import delivered
from curated_lake.plans.deliveries import history_intervals, is_late, parsed_values
from curated_lake.plans.films import build_genre_bridge


@pytest.fixture(params=["small", "odd"])
def source_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_late_line_impact(spark, source_dir):
    lines = delivered(spark, source_dir, "rating_deliveries")
    every = defaultdict(dict)
    for r in lines.select("tconst", "deliveryDate", "landedAt", *parsed_values(lines), is_late().alias("late")).collect():
        every[r["tconst"]][r["deliveryDate"], r["landedAt"]] = (r["averagerating"], r["numvotes"], r["late"])
    expected = set()
    for title, known in every.items():
        for (day, landed), (rating, votes, late) in known.items():
            if late:
                shown = max((k for k in known if k[0] <= day and k[1] < landed), default=None)
                old = (shown[0], *known[shown][:2]) if shown else (None, None, None)
                expected.add((title, day, landed, rating, votes, *old))
    found = [tuple(r) for r in delivery_history.late_line_impact(spark, source_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected and any(r[5] for r in found)


def leaders_by_hand(intervals, bridge, first, last, min_votes):
    genres, days = defaultdict(set), defaultdict(list)
    for title, genre in bridge:
        genres[title].add(genre)
    for title, begin, end, rating, votes in intervals:
        if rating is not None and votes is not None and votes >= min_votes:
            day = begin
            while day < (end or last + dt.timedelta(1)):
                for genre in genres.get(title, ()):
                    days[genre, day].append((-rating, -votes, title))
                day += dt.timedelta(1)
    found, running = [], {}
    for genre, day in sorted(days, key=lambda k: (str(k[0]), k[1])):
        rating, _, title = min(days[genre, day])
        row = running.get(genre)
        if row and row[3] == title and row[2] == day - dt.timedelta(1):
            row[2] = day
        else:
            running[genre] = [genre, day, day, title, -rating]
            found.append(running[genre])
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("min_votes", [0, 1000])
def test_genre_leader_periods(spark, source_dir, min_votes):
    lines = delivered(spark, source_dir, "rating_deliveries")
    first, last = lines.agg(F.min("deliveryDate"), F.max("deliveryDate")).first()
    bridge = build_genre_bridge(spark, source_dir)
    intervals = history_intervals(lines).select("tconst", "valid_from", "valid_to", "averagerating", "numvotes").collect()
    expected = leaders_by_hand(intervals, bridge.collect(), first, last, min_votes)
    found = delivery_history.leader_periods(lines, bridge, min_votes).collect()
    assert sorted(map(tuple, found), key=str) == expected and expected
    assert delivery_history.leader_periods(lines.limit(0), bridge).count() == 0


def test_titles_in_any_period(spark, source_dir):
    titles = defaultdict(set)
    for r in delivered(spark, source_dir, "rating_deliveries").collect():
        titles[r["deliveryDate"]].add(r["tconst"])
    found = delivery_history.titles_in_any_period(spark, source_dir).collect()
    assert {(r["deliverydate"], r["days"]) for r in found} == {(day, n) for day in titles for n in (7, 30, 90)}
    for r in found:
        exact = len(set().union(*(titles.get(r["deliverydate"] - dt.timedelta(n), ()) for n in range(r["days"]))))
        assert abs(r["titles"] - exact) <= max(2, 0.05 * exact)


def test_rerun_of_one_day_replaces_only_its_sketch(spark, tmp_path):
    path = f"file://{tmp_path}/sketches"
    lines = spark.createDataFrame([("a", dt.date(2026, 1, 1)), ("b", dt.date(2026, 1, 2))], "tconst string, deliveryDate date")
    delivery_history.store_daily_sketches(lines, path)
    delivery_history.store_daily_sketches(spark.createDataFrame([(t, dt.date(2026, 1, 2)) for t in "cde"], lines.schema), path)
    found = {(r["deliverydate"].day, r["days"]): r["titles"] for r in delivery_history.titles_in_periods(spark.read.parquet(path), (1, 7)).collect()}
    assert found == {(1, 1): 1, (1, 7): 1, (2, 1): 3, (2, 7): 4}


def test_levels_have_least_cost():
    rng = np.random.default_rng(4)
    cost = lambda parts: sum(5 + ((p - p.mean()) ** 2).sum() for p in parts)
    for _ in range(60):
        series = rng.integers(10, 101, rng.integers(1, 11)) / 10
        # Every way of cutting the series.
        least = min(cost(np.split(series, [i + 1 for i in range(len(series) - 1) if cuts >> i & 1])) for cuts in range(1 << len(series) - 1))
        starts = delivery_history.level_starts(series)
        assert starts[0] == 0 and abs(cost(np.split(series, starts[1:])) - least) < 1e-6


def test_change_points(spark):
    # Made-up ratings: a lasting rise after a repeated and a corrected line, and plain noise.
    day, landed = dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [("tt1", str(r), "5", day + dt.timedelta(n), landed + dt.timedelta(n)) for n, r in enumerate([5, 5.2, 5, 5.2, 9, 9.2, 9, 9.2])]
    rows += [rows[0], ("tt1", "1", "5", day, landed - dt.timedelta(1)), *[("tt2", str(5 + n % 2), "5", day + dt.timedelta(n), landed) for n in range(8)]]
    lines = spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string, deliveryDate date, landedAt timestamp_ntz")
    (found,) = delivery_history.change_points(lines).collect()
    assert (found["tconst"], found["shift_date"]) == ("tt1", day + dt.timedelta(4))
    assert abs(found["level_before"] - 5.1) < 1e-9 and abs(found["level_after"] - 9.1) < 1e-9
