"""Laws the jobs must obey, checked against brute-force computations on the driver."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from curated_lake.operators.latest import latest_by_key
from curated_lake.operators.topk import top_k_per_group
from curated_lake.plans import deliveries, films, movies
from curated_lake.plans.films import curated_movies, genre_bridge, merged_from_sources
from tests.conftest import rows_of


def test_bridge_keys_are_curated_keys(spark, odd_dir):
    merged = merged_from_sources(spark, odd_dir)
    bridge = genre_bridge(merged)
    assert bridge.join(curated_movies(merged), "tconst", "left_anti").count() == 0
    assert bridge.count() == bridge.distinct().count()


def test_required_columns_have_no_nulls(spark, odd_dir):
    curated = curated_movies(merged_from_sources(spark, odd_dir))
    for c in films.REQUIRED:
        assert curated.where(f"{c} IS NULL").count() == 0
    assert curated.where("isnan(averagerating)").count() == 0


def test_result_does_not_depend_on_partitions(spark, odd_dir):
    before = rows_of(films.genre_bridge(merged_from_sources(spark, odd_dir)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of(films.genre_bridge(merged_from_sources(spark, odd_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_latest_by_key_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up keyed rows: one hot key holds most rows, ties in the order column are equal rows.
    rows = []
    for _ in range(2000):
        k = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 40)}"
        t = rng.randint(0, 50)
        rows.append((k, t, f"v{k}{t}"))
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = sorted(tuple(r) for r in latest_by_key(df, ["k"], ["t"], ["v"]).collect())
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t", "v"]).groupby("k").tail(1)
    assert got == sorted(map(tuple, pdf[["k", "t", "v"]].itertuples(index=False)))


def test_top_k_per_group_matches_brute_force(spark):
    from pyspark.sql import functions as F

    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.5 else f"g{rng.randint(0, 5)}", f"id{i}", rng.randint(0, 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id string, s int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("s"), F.asc("id")], 4).select("g", "rank", "id").collect())
    pdf = pd.DataFrame(rows, columns=["g", "id", "s"]).sort_values(["g", "s", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    expected = sorted(map(tuple, pdf[pdf["rank"] <= 4][["g", "rank", "id"]].itertuples(index=False)))
    assert got == expected


def _rank_ok(values: list[float], v: float, p: float, err: float) -> bool:
    n = len(values)
    smaller = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and smaller <= p * n + err * n and at_most >= p * n - err * n


def test_approx_quartiles_rank_error(spark, odd_dir):
    values = [r[0] for r in curated_movies(merged_from_sources(spark, odd_dir)).select("runtimeminutes").collect()]
    got = {r["statistic"]: r["runtimeminutes"] for r in movies.approx_runtime_quartiles(spark, odd_dir).collect()}
    for label, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert _rank_ok(values, got[label], p, 0.01)


def test_approx_vote_quantiles_rank_error(spark, odd_dir):
    values = [r[0] for r in curated_movies(merged_from_sources(spark, odd_dir)).select("numvotes").collect()]
    got = sorted((r["percentile"], r["numvotes"]) for r in movies.approx_vote_quantiles(spark, odd_dir).collect())
    assert [p for p, _ in got] == movies.VOTE_PERCENTILES
    assert [v for _, v in got] == sorted(v for _, v in got)
    for p, v in got:
        assert _rank_ok(values, v, p, 0.001)


def test_approx_distinct_titles(spark, odd_dir):
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{odd_dir}/rating_deliveries.parquet").groupBy("deliveryDate").agg({"tconst": "approx_count_distinct"}).collect()}
    truth = (
        spark.read.parquet(f"{odd_dir}/rating_deliveries.parquet").select("deliveryDate", "tconst").distinct().groupBy("deliveryDate").count().collect()
    )
    got = {r["deliverydate"]: r["titles"] for r in deliveries.approx_distinct_titles_per_day(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for day, n in truth:
        assert abs(got[day] - n) <= max(0.05 * n, 2)


def test_sample_is_a_repeatable_subset(spark, odd_dir):
    curated = curated_movies(merged_from_sources(spark, odd_dir))
    n = curated.count()
    first = rows_of(movies.sample_curated_movies(spark, odd_dir))
    assert first == rows_of(movies.sample_curated_movies(spark, odd_dir))
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    population = pd.Series([str(r) for r in rows_of(curated)]).value_counts()
    sample = pd.Series([str(r) for r in first]).value_counts()
    assert all(population.get(k, 0) >= c for k, c in sample.items())


def test_same_title_groups_match_brute_force(spark, odd_dir):
    import unicodedata

    curated = curated_movies(merged_from_sources(spark, odd_dir)).select("tconst", "primarytitle", "startyear").collect()
    groups: dict = {}
    for t, title, year in curated:
        if title is None:
            continue
        key = " ".join(unicodedata.normalize("NFC", title).casefold().split())
        groups.setdefault((key, year), set()).add(t)
    expected = sorted((k, y, tuple(sorted(ids)), len(ids)) for (k, y), ids in groups.items() if len(ids) >= 2)
    got = sorted((r["title_key"], r["startyear"], tuple(r["tconsts"]), r["titles"]) for r in movies.same_title_same_year(spark, odd_dir).collect())
    assert got == expected


def test_validation_report(spark, small_dir):
    from curated_lake.plans import quality

    rows = {(r["source"], r["column_name"]): (r["present"], r["position"]) for r in quality.validate_source_schema(spark, small_dir).collect()}
    assert rows[("title_basics", "genres")] == (True, 9)
    assert rows[("rating_deliveries", "landedAt")] == (True, 5)
    assert len(rows) == 17


def test_quarantine_and_passed_lines_are_the_input(spark, odd_dir):
    from curated_lake.plans import quality

    basics = spark.read.parquet(f"{odd_dir}/title_basics.parquet")
    quarantined, passed = quality.split_unparsable(basics)
    assert rows_of(quarantined.drop("bad_columns").unionByName(passed)) == rows_of(basics)


def test_stream_helpers_are_idempotent(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/rating_deliveries.parquet")
    stored = deliveries.ratings_table(spark.read.parquet(f"{odd_dir}/title_ratings.parquet"))
    once = deliveries.merge_deliveries(stored, lines)
    twice = deliveries.merge_deliveries(once, lines)
    assert rows_of(once) == rows_of(twice)
    early, late = lines.where("deliveryDate < '2026-03-01'"), lines.where("deliveryDate >= '2026-03-01'")
    in_parts = deliveries.merge_deliveries(deliveries.merge_deliveries(stored, late), early)
    assert rows_of(in_parts) == rows_of(once)


@pytest.mark.parametrize("cut", ["2026-02-01", "2026-05-15"])
def test_history_merge_in_parts(spark, odd_dir, cut):
    lines = spark.read.parquet(f"{odd_dir}/rating_deliveries.parquet")
    empty = spark.createDataFrame([], deliveries.HISTORY_EMPTY_SCHEMA)
    one_pass = deliveries.merge_history(empty, lines).drop("landedAt")
    first = deliveries.merge_history(empty, lines.where(f"deliveryDate >= '{cut}'"))
    both = deliveries.merge_history(first, lines.where(f"deliveryDate < '{cut}'")).drop("landedAt")
    assert rows_of(both) == rows_of(one_pass)
