"""Misspelt titles against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from curated_lake.plans import title_pairs
from curated_lake.plans.common import raw


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def expected(titles: list) -> set:
    return {
        (year, a["title"], b["title"], n, a["movies"], b["movies"])
        for a, b in combinations(sorted(titles, key=lambda t: t["title"]), 2)
        if (year := a["startyear"]) == b["startyear"] and abs(len(a["title"]) - len(b["title"])) <= 2 and 0 < (n := edits(a["title"], b["title"])) <= 2
        and not (a["only_id"] and a["only_id"] == b["only_id"])
    }


def test_titles_of_any_length(spark):
    # Made up for the test: titles around the length where the index changes, and their misspellings.
    rng = random.Random(3)
    held = {"", "a", "b", "ab", "cd", "é𝄞", "é", "ein film"}
    for length in [*range(18, 32), 60, 300] * 3:
        title = "".join(rng.choice("abcd é𝄞") for _ in range(length)).strip()
        held.add(title)
        for _ in range(4):
            other = list(title)
            for _ in range(rng.choice([1, 2, 2, 3])):
                at = rng.randrange(len(other))
                other[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "a"])
            held.add("".join(other))
    rows = [(f"tt{n % 150}", "movie", f" {t.upper() if n % 3 else t} ", str(2000 + n % 2 * (n % 5 == 0))) for n, t in enumerate(sorted(held))]
    basics = spark.createDataFrame([*rows, *rows[:9], ("tt1", "movie", None, "2000"), ("tt1", "movie", "abc", None)], "tconst string, titletype string, primarytitle string, startyear string")
    titles = title_pairs.distinct_titles(basics)
    found = [tuple(r) for r in title_pairs.misspelt_pairs(titles).collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == expected(titles.collect())


def test_delivered_titles(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        titles = title_pairs.distinct_titles(raw(spark, folder, "title_basics"))
        assert {tuple(r) for r in title_pairs.misspelt_title_pairs(spark, folder).collect()} == expected(titles.collect())


def test_index_is_small_and_never_sent_to_every_task(spark, tmp_path, capsys):
    path = str(tmp_path / "titles")
    spark.createDataFrame([(2000, "x" * n, 1, "tt1") for n in (5, 24, 300)], "startyear int, title string, movies long, only_id string").write.parquet(path)
    titles = spark.read.parquet(path)
    title_pairs.misspelt_pairs(titles).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "key#" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
    keys = dict(title_pairs.keyed(titles).groupBy(F.length("title")).count().collect())
    assert keys[5] <= 15 and keys[24] <= 50 and keys[300] <= 50
