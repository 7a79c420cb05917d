"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

from curated_lake.llm.repetition import find_runs, summarize_runs, text_runs


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch with smallest period q, four periods and six words at least."""
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            smaller = any(all(words[start + k] == words[start + k + r] for k in range(length - r)) for r in range(1, q))
            if end > start and length >= max(6, 4 * q) and not smaller:
                found.add((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_random_texts():
    # Words drawn from few letters, so that runs overlap, touch and nest.
    rng = random.Random(7)
    texts = []
    for _ in range(1500):
        words = rng.choices("abcde"[: rng.choice([1, 2, 3, 5])], k=rng.randrange(60))
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randrange(1, 9)
            words[start:] = [words[start + i % min(period, len(words) - start)] for i in range(len(words) - start)]
        texts.append(" ".join(words))
    found = list(text_runs(texts))
    assert [runs for runs, _ in found] == [runs_by_hand(t.split()) for t in texts]
    assert sum(len(runs) > 1 for runs, _ in found) > 20


def test_collapsed_text_keeps_each_period_once():
    (runs, text), (_, plain) = text_runs(["so a b\ta b\n a b a b  a end", "to be or  not"])
    assert runs == [(1, 9, 2)] and text == "so a b end" and plain == "to be or not"


def test_odd_rows(spark):
    rows = [(1, None, "k"), (2, "", "k"), (None, "x " * 50_000, None), (3, "é é é é é é", "k"), (3, "é é é é é é", "k"), (4, "x", "k")]
    table = spark.createDataFrame(rows, "doc_id long, text string, id string")
    found = {(r["id"], r["n_words"], len(r["runs"]), r["collapsed"]) for r in find_runs(table).collect()}
    assert found == {(1, 0, 0, ""), (2, 0, 0, ""), (None, 50_000, 1, "x"), (3, 6, 1, "é"), (4, 1, 0, "x")}
    assert find_runs(table).count() == 6 and find_runs(table.limit(0)).count() == 0
    longest = {r["id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in summarize_runs(table).collect()}
    assert longest[3] == (1, 0, 6, 1, 6000) and longest[1] == (0, None, None, None, None)
