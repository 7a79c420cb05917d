"""Streaming jobs resume after a stop without losing or repeating lines.

The inbox is built in the test from the odd delivery lines, cut by landedAt into files
that arrive in two waves; the job runs after each wave with the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import defaultdict
import tempfile

import pytest

from curated_lake import streaming
from curated_lake.plans.compaction import compact_landing
from curated_lake.functions.parsing import parse_int, parse_rating
from curated_lake.plans.deliveries import latest_ratings
from curated_lake.streaming import versions
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def waves(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/rating_deliveries.parquet")
    staging = tempfile.mkdtemp(prefix="inbox-staging-")
    lines.repartitionByRange(4, "landedAt").sortWithinPartitions("landedAt").write.mode("overwrite").parquet(f"{staging}/parts")
    files = sorted(f for f in os.listdir(f"{staging}/parts") if f.endswith(".parquet"))
    return lines, [f"{staging}/parts/{f}" for f in files]


def _feed(files, inbox, start):
    os.makedirs(inbox, exist_ok=True)
    for i, f in enumerate(files, start):
        target = f"{inbox}/chunk-{i:03d}.parquet"
        shutil.copyfile(f, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _two_waves(waves, run):
    lines, files = waves
    root = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{root}/inbox"
    _feed(files[:2], inbox, 0)
    run(inbox, root)
    run(inbox, root)  # a restart with nothing new changes nothing
    _feed(files[2:], inbox, 2)
    return lines, run(inbox, root)


def test_land_keeps_each_distinct_line_once(spark, waves):
    lines, out = _two_waves(waves, lambda inbox, root: streaming.stream_land(spark, inbox, f"{root}/landing", f"{root}/ckpt"))
    assert rows_of(out) == rows_of(lines.distinct())


def test_land_keeps_lines_of_a_file_that_arrives_last(spark, waves):
    lines, files = waves
    _, out = _two_waves((lines, [*files[1:], files[0]]), lambda inbox, root: streaming.stream_land(spark, inbox, f"{root}/landing", f"{root}/ckpt"))
    assert rows_of(out) == rows_of(lines.distinct())


def test_landing_goes_on_after_its_files_were_merged(spark, waves):
    def land_and_merge(inbox, root):
        landed = streaming.stream_land(spark, inbox, f"{root}/landing", f"{root}/ckpt")
        compact_landing(spark, f"{root}/landing")
        return spark.read.parquet(f"{root}/landing").select(landed.columns)

    lines, out = _two_waves(waves, land_and_merge)
    assert rows_of(out) == rows_of(lines.distinct())
    assert len(out.inputFiles()) == lines.select("deliveryDate").distinct().count()


def test_versions_whose_write_was_stopped_do_not_count(spark, tmp_path):
    root = f"file://{tmp_path}/table"
    versions.write_version(spark.range(2), root, 0)
    os.makedirs(f"{tmp_path}/table/v=1/_temporary")
    assert versions.versions(spark, root) == [0]
    assert versions.read_newest(spark, root).count() == 2


@pytest.mark.parametrize("merge_every", [2, 32])
def test_latest_equals_batch_latest(spark, waves, monkeypatch, merge_every):
    monkeypatch.setattr(versions, "MERGE_EVERY", merge_every)
    lines, out = _two_waves(waves, lambda inbox, root: streaming.stream_latest(spark, inbox, f"{root}/latest", f"{root}/ckpt", files_per_batch=1))
    assert rows_of(out) == rows_of(latest_ratings(lines))


def test_small_files_share_a_batch(spark, waves, tmp_path):
    lines, files = waves
    _feed(files, f"{tmp_path}/inbox", 0)
    out = streaming.stream_latest(spark, f"{tmp_path}/inbox", f"{tmp_path}/latest", f"{tmp_path}/ckpt")
    assert rows_of(out) == rows_of(latest_ratings(lines))
    assert versions.versions(spark, f"{tmp_path}/latest") == [0]


def test_daily_counts_do_not_double_count(spark, waves):
    lines, out = _two_waves(waves, lambda inbox, root: streaming.stream_daily_counts(spark, inbox, f"{root}/partials", f"{root}/ckpt"))
    expected = {r[0]: r[1] for r in lines.groupBy("deliveryDate").count().collect()}
    assert {r["deliverydate"]: r["lines"] for r in out.collect()} == expected


def silences_by_hand(lines):
    days = defaultdict(set)
    for r in lines.collect():
        days[r["tconst"]].add(r["deliveryDate"])
    newest, month, found = max(map(max, days.values())), dt.timedelta(30), []
    for title, of_title in days.items():
        for day in of_title:
            recent = sum(day - month < d <= day for d in of_title)
            if recent >= 3 and newest >= day + month and not any(day < d <= day + month for d in of_title):
                found.append((title, day, recent, min((d for d in of_title if d > day), default=None)))
    return found


@pytest.mark.parametrize("last_first", [False, True])
def test_silent_titles(spark, waves, monkeypatch, last_first):
    monkeypatch.setattr(versions, "MERGE_EVERY", 3)
    lines, files = waves
    order = files[::-1] if last_first else files
    _, out = _two_waves((lines, order), lambda inbox, root: streaming.stream_silent(spark, inbox, f"{root}/silent", f"{root}/ckpt"))
    expected = silences_by_hand(lines)
    assert expected and set(rows_of(out)) == set(expected) and out.count() == len(expected)


def test_late_line_takes_a_silence_back(spark, tmp_path):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    # Made up for the test: title a pauses after day 2 while b goes on, then a late line of a arrives.
    arrivals = [[("a", 0), ("a", 1), ("a", 2)], [("b", 31)], [("b", 32)], [("a", 20)]]
    found = []
    for n, arrival in enumerate(arrivals):
        rows = [(t, "5.0", "10", day(d), dt.datetime(2026, 3, 1 + n)) for t, d in arrival]
        spark.createDataFrame(rows, streaming.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"file://{tmp_path}/inbox")
        out = streaming.stream_silent(spark, f"file://{tmp_path}/inbox", f"file://{tmp_path}/silent", f"file://{tmp_path}/ckpt")
        found.append(rows_of(out))
    assert found == [[], [], [("a", day(2), 3, None)], []]


def corrections_by_hand(lines):
    values = lines.select("tconst", "deliveryDate", "landedAt", parse_rating("averageRating"), parse_int("numVotes")).distinct()
    landed = defaultdict(dict)
    for title, day, at, *rated in values.collect():
        landed[title, day][at] = rated
    found = []
    for (title, day), versions_of_line in landed.items():
        times = sorted(versions_of_line)
        for before, at in zip(times, times[1:]):
            if at - before <= dt.timedelta(days=5):
                found.append((title, day, at, before, *versions_of_line[before], *versions_of_line[at]))
    return found


def test_corrections_meet_the_line_they_replace(spark, waves):
    lines, out = _two_waves(waves, lambda inbox, root: streaming.stream_corrections(spark, inbox, f"{root}/pairs", f"{root}/ckpt"))
    expected = corrections_by_hand(lines)
    assert expected and set(rows_of(out)) == set(expected) and out.count() == len(expected)


def test_a_third_line_replaces_the_second(spark, tmp_path):
    # Made up for the test: one line corrected twice, then once more just too late.
    at = [dt.datetime(2026, 3, 29, 1), dt.datetime(2026, 3, 30), dt.datetime(2026, 4, 2), dt.datetime(2026, 4, 7, 0, 0, 0, 1)]
    rows = [("a", f"{n}.0", "10", dt.date(2026, 3, 28), time) for n, time in enumerate(at, 1)]
    for row in rows:
        spark.createDataFrame([row, row], streaming.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"file://{tmp_path}/inbox")
    out = streaming.stream_corrections(spark, f"file://{tmp_path}/inbox", f"file://{tmp_path}/pairs", f"file://{tmp_path}/ckpt")
    assert [(r["replaced_landedat"], r["landedat"], r["old_averagerating"], r["averagerating"]) for r in out.orderBy("landedat").collect()] == [
        (at[0], at[1], 1.0, 2.0), (at[1], at[2], 2.0, 3.0)
    ]


def test_a_closed_window_drops_late_lines(spark, tmp_path):
    # Made up for the test: the line of day 1 in the last file comes after its window closed.
    for n, days in enumerate([[1, 1, 2], [9], [1, 9], [20], [21]]):
        rows = [("a", "5.0", "10", dt.date(2026, 1, d), dt.datetime(2026, 2, 1 + n)) for d in days]
        spark.createDataFrame(rows, streaming.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"file://{tmp_path}/inbox")
        out = streaming.stream_windowed_counts(spark, f"file://{tmp_path}/inbox", f"file://{tmp_path}/windows", f"file://{tmp_path}/ckpt")
    assert {r["deliverydate"].day: r["lines"] for r in out.collect()} == {1: 2, 2: 1, 9: 2}
