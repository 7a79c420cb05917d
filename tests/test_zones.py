"""Zone files round-trip values exactly; stages overwrite, skip or stop as they should."""

from __future__ import annotations

import tempfile
import warnings

import pytest

from curated_lake.operators.cleaning import SchemaError, lowercase_columns, require_columns
from curated_lake.plans import lake
from curated_lake.sources.delimited import read_csv, read_landing_tsv, read_tsv, write_csv, write_landing_tsv, write_tsv
from tests.conftest import assert_same_rows, rows_of

N = "\\N"
# Made-up values with the separators, quotes, spaces and letters that break naive files.
TRICKY = [
    ("a", N, " lead", '"Open', "x,y", ""),
    ("b", None, "trail ", '"Q"', "Action,", "7,3"),
    ("c", "Ωμέγα", "Café", "東京", "NA", None),
]
SCHEMA = "k string, m string, s string, q string, g string, e string"


def test_landing_round_trip_is_exact(spark):
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(3)
    path = tempfile.mkdtemp() + "/landing"
    write_landing_tsv(df, path)
    assert_same_rows(rows_of(read_landing_tsv(spark, path)), rows_of(df))


def test_csv_round_trip_is_exact(spark):
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(3)
    path = tempfile.mkdtemp() + "/csv"
    write_csv(df, path)
    assert_same_rows(rows_of(read_csv(spark, path)), rows_of(df))


def test_delivered_tsv_keeps_quotes_and_markers(spark):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    path = tempfile.mkdtemp() + "/delivered"
    write_tsv(df, path)
    back = {r["k"]: r for r in read_tsv(spark, path).collect()}
    assert back["a"]["m"] == N and back["a"]["q"] == '"Open' and back["a"]["s"] == " lead"
    assert back["a"]["e"] is None  # an empty field reads as null in delivered text


def test_tsv_rejects_tabs(spark):
    # A made-up value holding a tab, which tab-separated text cannot carry.
    df = spark.createDataFrame([("a\tb",)], "v string")
    with pytest.raises(Exception):
        write_tsv(df, tempfile.mkdtemp() + "/bad")


def test_lowercase_collision(spark):
    df = spark.createDataFrame([(1, 2)], "titleType int, TitleType int")
    with pytest.raises(SchemaError):
        lowercase_columns(df)
    assert lowercase_columns(spark.createDataFrame([(1,)], "titleType int")).columns == ["titletype"]


def test_require_columns(spark):
    df = spark.createDataFrame([(1,)], "TCONST int")
    require_columns(df, ["tconst"])
    with pytest.raises(SchemaError):
        require_columns(df, ["tconst", "genres"])


def test_missing_source_is_skipped(spark, small_dir):
    root = tempfile.mkdtemp()
    sources = {"title_basics": f"{small_dir}/title_basics.parquet", "title_ratings": f"{root}/absent.parquet"}
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        summary = {r["source"]: (r["landed"], r["rows"]) for r in lake.land_sources(spark, sources, f"{root}/landing").collect()}
    assert summary["title_ratings"] == (False, None)
    assert summary["title_basics"] == (True, spark.read.parquet(sources["title_basics"]).count())
    assert any("title_ratings" in str(w.message) for w in caught)
    with pytest.raises(lake.MissingStageInput, match="title_ratings"):
        lake.stage_raw(spark, f"{root}/landing", f"{root}/raw")


def test_full_refresh_rerun_is_stable(spark, small_dir):
    root = tempfile.mkdtemp()
    sources = {n: f"{small_dir}/{n}.parquet" for n in ("title_basics", "title_ratings")}
    first = sorted(tuple(r) for r in lake.full_refresh(spark, sources, f"{root}/lake", "rerun_check").collect())
    second = sorted(tuple(r) for r in lake.full_refresh(spark, sources, f"{root}/lake", "rerun_check").collect())
    assert first == second
    counts = dict(first)
    assert spark.table("rerun_check.movies_curated").count() == counts["movies_curated"]


def test_landed_copy_equals_source(spark, odd_dir):
    root = tempfile.mkdtemp()
    src = f"{odd_dir}/title_basics.parquet"
    lake.land_sources(spark, {"title_basics": src}, root)
    assert_same_rows(rows_of(read_landing_tsv(spark, f"{root}/title_basics")), rows_of(spark.read.parquet(src)))


def test_report_file_is_ordered(spark, small_dir):
    import glob

    from curated_lake.plans.reports import mean_rating_by_primary_genre, rating_by_genre_order
    from curated_lake.plans.films import merged_from_sources
    from curated_lake.sources.delimited import write_report

    path = tempfile.mkdtemp() + "/report"
    report = mean_rating_by_primary_genre(merged_from_sources(spark, small_dir))
    write_report(report, path, rating_by_genre_order())
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    written = [tuple(r) for r in read_csv(spark, path, report.schema).collect()]
    assert written == sorted(written, key=lambda r: (-r[1], r[0]))
