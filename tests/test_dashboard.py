"""The dashboard tables: facts against plain SQL, lasting keys, and stopped builds."""

from __future__ import annotations

import pytest

from curated_lake.plans import dashboard
from curated_lake.plans.common import delivered, raw
from curated_lake.plans.movies import movie_master
from curated_lake.session import run_dir


def keys_of(spark, database):
    rows = spark.table(f"{database}.movies").select("tconst", "movie_key").collect()
    assert len({r["movie_key"] for r in rows}) == len(rows) and all(r["movie_key"] >= 1 for r in rows)
    return {r["tconst"]: r["movie_key"] for r in rows}


def test_facts(spark, odd_dir, small_dir):
    for folder in (small_dir, odd_dir):
        found = dashboard.build_dashboard_star(spark, folder).collect()
        movies = {r["tconst"] for r in movie_master(raw(spark, folder, "title_basics"), raw(spark, folder, "title_ratings")).collect()}
        last = {}
        for r in delivered(spark, folder, "rating_deliveries").collect():
            key = (r["tconst"], r["deliveryDate"])
            if r["tconst"] in movies and (key not in last or r["landedAt"] > last[key]["landedAt"]):
                last[key] = r
        assert len(found) == len({(r["tconst"], r["deliverydate"]) for r in found})
        assert {(r["tconst"], r["deliverydate"]) for r in found} <= set(last)
        for r in found:
            line = last[r["tconst"], r["deliverydate"]]
            assert (r["averagerating"], r["numvotes"]) == (float(line["averageRating"]), int(float(line["numVotes"])))
        assert len({(r["tconst"], r["movie_key"]) for r in found}) == len({r["tconst"] for r in found}) == len({r["movie_key"] for r in found})


def test_keys_last(spark, small_dir, monkeypatch):
    basics, ratings, lines = raw(spark, small_dir, "title_basics"), raw(spark, small_dir, "title_ratings"), delivered(spark, small_dir, "rating_deliveries")
    root, database = run_dir(spark, "dashboard-test"), "dashboard_test"
    steps = [ratings.where("crc32(tconst) % 3 != 0"), ratings.where("crc32(tconst) % 3 != 1"), ratings]
    seen = {}
    for step in steps:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(dashboard, "write_text", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            dashboard.build_star(basics, step, lines, root)
        dashboard.build_star(basics, step, lines, root)
        dashboard.publish_star(spark, database, root)
        keys = keys_of(spark, database)
        assert keys and all(seen.get(t, k) == k for t, k in keys.items())
        assert not {k for t, k in keys.items() if t not in seen} & set(seen.values())
        seen |= keys
    assert sorted(seen.values()) == list(range(1, len(seen) + 1))
    genres = {r["genre"]: r["movies"] for r in spark.table(f"{database}.genres").collect()}
    assert genres == {r["genre"]: r["count"] for r in spark.table(f"{database}.movie_genres").groupBy("genre").count().collect()}
    spark.sql(f"DROP DATABASE {database} CASCADE")
