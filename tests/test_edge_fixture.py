"""The edge-case titles and ratings: every dropped row has one reason, and the reports
pin truncation, the first-genre rule, null handling and tie order."""

from __future__ import annotations

import tempfile

import pytest

from curated_lake.plans import films, genres, reports

N = "\\N"
# Made-up title and rating lines for the test, one oddity per line.
BASICS = [
    ("tt01", "movie", "Plain", "Plain", "0", "1999", N, "100", "Action,Drama"),
    ("tt02", "movie", "Night, The", "Noche, La", "0", "1999", N, "80", "Drama"),
    ("tt03", "movie", '"Open quote', "Canción", "0", "2004", N, "91", N),
    ("tt04", "movie", "NA", "NA", "1", "2004", N, "50000", "Comedy,Comedy"),
    ("tt05", "movie", "Empty genres", "x", "0", "2010", N, "1", None),
    ("tt06", "movie", '"Quoted"', "x", "0", "2010.0", N, "103.7", "Documentary,Drama"),
    ("tt07", "movie", "Second drama", "x", "0", "1999", N, "120", "Drama,Romance"),
    ("tt08", "tvSeries", "Wrong type", "x", "0", "2001", "2003", "45", "Drama"),
    ("tt09", "Movie", "Wrong case", "x", "0", "2001", N, "90", "Drama"),
    ("tt10", "movie", "No year", "x", "0", N, N, "90", "Drama"),
    ("tt11", "movie", "Bad runtime", "x", "0", "2001", N, "unknown", "Drama"),
    ("tt12", "movie", "Unrated", "x", "0", "2001", N, "90", "Drama"),
    ("tt13", "movie", "No rating value", "x", "0", "2001", N, "90", "Drama"),
    ("tt14", "movie", "No votes", "x", "0", "2001", N, "90", "Drama"),
]
RATINGS = [
    ("tt01", "8.0", "1000"), ("tt02", "6.0", "200"), ("tt03", "7.3", "50"), ("tt04", "5.0", "10"),
    ("tt05", "4.0", "5"), ("tt06", "9.0", "55"), ("tt07", "7.0", "300"), ("tt08", "8.8", "900"),
    ("tt09", "5.5", "20"), ("tt10", "5.5", "20"), ("tt11", "5.5", "20"), ("tt13", N, "20"),
    ("tt14", "5.5", N), ("tt99", "9.9", "7"),
]
BASICS_SCHEMA = "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, startYear string, endYear string, runtimeMinutes string, genres string"
RATINGS_SCHEMA = "tconst string, averageRating string, numVotes string"


@pytest.fixture(scope="module")
def edge_dir(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    spark.createDataFrame(BASICS, BASICS_SCHEMA).write.parquet(f"{folder}/title_basics.parquet")
    spark.createDataFrame(RATINGS, RATINGS_SCHEMA).write.parquet(f"{folder}/title_ratings.parquet")
    return folder


def test_curated(spark, edge_dir):
    rows = {r["tconst"]: r for r in films.build_movies_curated(spark, edge_dir).collect()}
    assert sorted(rows) == ["tt01", "tt02", "tt03", "tt04", "tt05", "tt06", "tt07"]
    assert rows["tt06"]["startyear"] == 2010 and rows["tt06"]["runtimeminutes"] == 103
    assert rows["tt02"]["primarytitle"] == "Night, The"
    assert rows["tt03"]["primarytitle"] == '"Open quote'
    assert rows["tt04"]["primarytitle"] == "NA"


def test_bridge(spark, edge_dir):
    pairs = sorted(tuple(r) for r in films.build_genre_bridge(spark, edge_dir).collect())
    assert pairs == [
        ("tt01", "Action"), ("tt01", "Drama"), ("tt02", "Drama"), ("tt03", N), ("tt04", "Comedy"),
        ("tt06", "Documentary"), ("tt06", "Drama"), ("tt07", "Drama"), ("tt07", "Romance"),
    ]


def test_reports(spark, edge_dir):
    genre = [tuple(r) for r in reports.rating_by_genre(spark, edge_dir).collect()]
    assert genre == [("Documentary", 9.0), ("Action", 8.0), (N, 7.3), ("Drama", 6.5), ("Comedy", 5.0)]
    years = [tuple(r) for r in reports.votes_by_year(spark, edge_dir).collect()]
    assert years == [(1999, 500.0), (2004, 30.0), (2010, 30.0)]
    profile = {r["statistic"]: r["runtimeminutes"] for r in reports.runtime_profile(spark, edge_dir).collect()}
    assert profile["count"] == 7 and profile["min"] == 1 and profile["max"] == 50000
    assert profile["25%"] == pytest.approx(85.5) and profile["50%"] == 100 and profile["75%"] == pytest.approx(111.5)
    assert profile["mean"] == pytest.approx(7213.571429, abs=1e-6)
    assert profile["std"] == pytest.approx(18867.080686, abs=1e-6)


def test_weighted_rating(spark, edge_dir):
    rows = {r["genre_principal"]: r for r in genres.votes_weighted_rating_by_genre(spark, edge_dir).collect()}
    assert rows["Drama"]["votes"] == 500 and rows["Drama"]["weighted_rating"] == pytest.approx((6.0 * 200 + 7.0 * 300) / 500)


def test_single_row_profile_has_null_std(spark):
    from curated_lake.operators.profile import describe

    out = {r["statistic"]: r["x"] for r in describe(spark.createDataFrame([(5,)], "x int"), "x").collect()}
    assert out["count"] == 1 and out["std"] is None and out["25%"] == 5


def test_empty_profile(spark):
    from curated_lake.operators.profile import describe

    out = {r["statistic"]: r["x"] for r in describe(spark.createDataFrame([], "x int"), "x").collect()}
    assert out["count"] == 0 and all(out[s] is None for s in ("mean", "std", "min", "25%", "max"))
