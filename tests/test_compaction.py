"""Compacting landed deliveries: nothing lost or doubled, also after a stop at any move."""

from __future__ import annotations

import pytest

from curated_lake.plans import compaction
from curated_lake.session import run_dir
from tests.conftest import rows_of


@pytest.fixture
def landing(spark, odd_dir):
    path = f"{run_dir(spark, 'compaction-test')}/landing"
    lines = spark.read.parquet(f"{odd_dir}/rating_deliveries.parquet").where("deliveryDate < '2026-01-20'").distinct()
    lines.repartition(4).write.partitionBy("deliveryDate").parquet(path)
    return path, lines


def held(spark, path, lines):
    return rows_of(spark.read.parquet(path).select(lines.columns))


def test_each_day_has_one_file_and_all_its_lines(spark, landing):
    path, lines = landing
    report = {r["deliverydate"]: r for r in compaction.compact_and_count(spark, path).collect()}
    assert {d: r["lines"] for d, r in report.items()} == dict(map(tuple, lines.groupBy("deliveryDate").count().collect()))
    assert all(r["files_before"] >= r["files_after"] == 1 for r in report.values()) and any(r["files_before"] > 2 for r in report.values())
    assert held(spark, path, lines) == rows_of(lines)
    files = spark.read.parquet(path).inputFiles()
    assert all(r["files_before"] == r["files_after"] == 1 for r in compaction.compact_landing(spark, path).collect())
    assert sorted(spark.read.parquet(path).inputFiles()) == sorted(files)


def test_large_days_keep_several_files(spark, landing):
    path, lines = landing
    report = compaction.compact_landing(spark, path, file_bytes=4000).collect()
    assert any(1 < r["files_after"] < r["files_before"] for r in report) and held(spark, path, lines) == rows_of(lines)


@pytest.mark.parametrize("moves", [0, 1, 2, 5, 6])
def test_a_stopped_run_is_finished_by_the_next(spark, landing, monkeypatch, moves):
    path, lines = landing
    move, made = compaction.move, []

    def stop_after(*args):
        if len(made) == moves:
            raise KeyboardInterrupt
        made.append(args)
        move(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction, "move", stop_after)
        compaction.compact_landing(spark, path)
    # Lines that arrive between the two runs stay as well.
    late = lines.limit(3).selectExpr("concat(tconst, '-late') tconst", "averageRating", "numVotes", "deliveryDate", "landedAt")
    late.write.mode("append").partitionBy("deliveryDate").parquet(path)
    compaction.compact_landing(spark, path)
    assert held(spark, path, lines) == rows_of(lines.unionByName(late))
    assert len(spark.read.parquet(path).inputFiles()) == lines.select("deliveryDate").distinct().count()
