"""The master table repairs damaged lines and holds each movie once."""

from __future__ import annotations

from curated_lake.plans.common import raw
from curated_lake.plans.movies import build_movie_master, movie_master, write_movie_master


def test_repairs_and_choices(spark):
    basics = spark.createDataFrame(
        [
            (" TT1 ", "Movie ", None, "A", "0", "1999.0", "90", "Drama"),
            ("tt1", "movie", "Z", "A", "0", "1999", "91", " drama,Comedy,,\\N,comedy"),
            ("tt2", "movie", "B", "B", "0", "unknown", "90", "Drama"),
            ("tt3", "short", "C", "C", "0", "1999", "90", "Drama"),
            ("tt4", "movie", "D", None, "\\N", "2001", "80", None),
        ],
        "tconst string, titletype string, primarytitle string, originaltitle string, isadult string, startyear string, runtimeminutes string, genres string",
    )
    ratings = spark.createDataFrame(
        [("tt1", "7,3", "10"), ("TT1", "6.0", "10"), ("tt1", "9.0", "9"), ("tt1", "NaN", "99"), ("tt2", "5.0", "5"), ("tt3", "5.0", "5"), ("tt4", "5.0", "5")],
        "tconst string, averagerating string, numvotes string",
    )
    assert [tuple(r) for r in movie_master(basics, ratings).orderBy("tconst").collect()] == [
        ("tt1", "Z", "A", 0, 1999, 91, 7.3, 10, ["comedy", "drama"]),
        ("tt4", "D", None, None, 2001, 80, 5.0, 5, []),
    ]


def test_a_new_master_replaces_the_earlier_one(spark, odd_dir, tmp_path):
    basics, ratings = (raw(spark, odd_dir, name) for name in ("title_basics", "title_ratings"))
    write_movie_master(basics, ratings, f"file://{tmp_path}").count()
    later = write_movie_master(basics, ratings.where("numvotes = '100'").limit(0), f"file://{tmp_path}")
    assert later.count() == 0 and write_movie_master(basics, ratings, f"file://{tmp_path}").count() > 0


def test_one_row_per_movie(spark, small_dir):
    master = build_movie_master(spark, small_dir)
    assert 0 < master.count() == master.select("tconst").distinct().count()
