"""A refresh stops on missing or malformed input; analyses of tokens and rating changes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from curated_lake.operators.cleaning import SchemaError
from curated_lake.plans import lake
from curated_lake.plans.deliveries import volatility
from curated_lake.plans.quality import token_faults


def test_refresh_stops_when_a_source_is_gone(spark, small_dir, tmp_path):
    sources = lake._film_sources(small_dir)
    root = f"file://{tmp_path}/lake"
    lake.full_refresh(spark, sources, root, "refresh_check")
    gone = {**sources, "title_ratings": f"{small_dir}/no_such.parquet"}
    with pytest.raises(lake.MissingStageInput, match="no_such"):
        lake.full_refresh(spark, gone, root, "refresh_check")


def test_landing_checks_columns_first(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/title_basics.parquet").drop("genres").write.parquet(f"{tmp_path}/basics.parquet")
    sources = {"title_ratings": f"{small_dir}/title_ratings.parquet", "title_basics": f"{tmp_path}/basics.parquet"}
    with pytest.raises(SchemaError, match="genres"):
        lake.land_sources(spark, sources, f"{tmp_path}/landing")
    assert not os.path.exists(f"{tmp_path}/landing")


def test_volatility(spark):
    day = lambda n: dt.date(2026, 1, n)
    at = lambda n: dt.datetime(2026, 2, n)
    rows = [("a", "7.0", day(1), at(1)), ("a", "7,3", day(2), at(1)), ("a", "7.0", day(3), at(1)), ("a", "8.5", day(4), at(1)), ("a", "6.0", day(4), at(2)), ("b", "NaN", day(1), at(1))]
    lines = spark.createDataFrame([(t, r, "5", d, a) for t, r, d, a in rows], "tconst string, averageRating string, numVotes string, deliveryDate date, landedAt timestamp_ntz")
    assert [tuple(r) for r in volatility(lines).collect()] == [("a", 3, 1, 6.0, 7.0, 1.0)]


def test_token_faults(spark):
    genres = ["Drama", "drama,Drama", "Comedy,,Comedy", None, "\\N"]
    basics = spark.createDataFrame([(f"t{i}", "movie", "1999", "90", g) for i, g in enumerate(genres)], "tconst string, titletype string, startyear string, runtimeminutes string, genres string")
    ratings = spark.createDataFrame([(f"t{i}", "7.0", "10") for i in range(5)], "tconst string, averagerating string, numvotes string")
    assert [tuple(r) for r in token_faults(basics, ratings).collect()] == [("movie", 5, 1, 1, 1, 0.4)]
