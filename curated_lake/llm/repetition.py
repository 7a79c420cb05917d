"""Passages that repeat themselves: runs of words with a period, found as maximal pairs.

The suffixes of a text are put in order, and the words that neighbours share at their start
form a tree of intervals. It is walked from the bottom up. Each interval keeps the places of
its suffixes in order, with the class of the word to the left of each. Where intervals meet,
places that come close are paired. A pair from two classes can be extended neither to the
left nor to the right, so it bounds a run exactly and nothing has to be compared again.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curated_lake.llm.common import id_and_text, map_texts
from curated_lake.llm.shingles import SLICE_BYTES, hash_words, mix

#: A run repeats its period at least so often and has at least so many words.
REPEATS, LEAST_WORDS = 4, 6
#: Fewest words that the two places of a run can share, whatever its period.
LEAST_SHARED = min(max(LEAST_WORDS - p, (REPEATS - 1) * p) for p in range(1, LEAST_WORDS))

Run = tuple[int, int, int]  # start, length, period


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ranks of all suffixes, and their ranks by the first 1, 2, 4, ... words alone.

    Suffixes that are alone with their first words have their final rank and are not sorted
    again, so ordinary text takes few steps.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1]
    # A group is numbered by the place of its first member in the whole order.
    sizes = np.bincount(rank)
    rank = (np.cumsum(sizes) - sizes)[rank]
    ranks, width = [rank], 1
    shared = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while shared.size:
        after = np.append(rank, np.full(width, -1))[shared + width] + 1
        order = np.argsort(rank[shared] * (n + 1) + after)
        shared, after = shared[order], after[order]
        group = rank[shared]
        new_group = np.append(True, group[1:] != group[:-1])
        new_part = new_group | np.append(True, after[1:] != after[:-1])
        at = np.arange(len(shared))
        first = lambda new: np.maximum.accumulate(np.where(new, at, 0))
        rank = rank.copy()
        rank[shared] = group + first(new_part) - first(new_group)
        ranks.append(rank)
        shared = shared[~(new_part & np.append(new_part[1:], True))]
        width *= 2
    return rank, ranks


def shared_words(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words the suffixes at `a` and `b` share at their start."""
    shared = np.zeros(len(a), dtype=np.int64)
    last = len(ranks[0]) - 1
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x <= last) & (y <= last)
        same = inside & (ranks[level][np.minimum(x, last)] == ranks[level][np.minimum(y, last)])
        shared += same.astype(np.int64) << level
    return shared


def maximal_pairs(places: list[int], shared: list[int], left: np.ndarray) -> dict[tuple[int, int], int]:
    """Runs among suffixes in their order: the least period by (start, length).

    `shared[k]` counts the words that suffix k shares with the one before it.
    """
    found: dict[tuple[int, int], int] = {}

    def pair(a: int, b: int, depth: int) -> None:
        period = b - a
        if period * (REPEATS - 1) <= depth and depth + period >= LEAST_WORDS and left[a] != left[b]:
            key = (a, depth + period)
            found[key] = min(period, found.get(key, period))

    def join(a: list[int], b: list[int], depth: int) -> list[int]:
        """One interval of two, its places in order; neighbours from both sides are paired."""
        few, many = (a, b) if len(a) < len(b) else (b, a)
        for place in few:
            at = bisect_left(many, place)
            if at < len(many):
                pair(place, many[at], depth)
            if at:
                pair(many[at - 1], place, depth)
        if len(few) == 1:
            insort(many, few[0])
        else:
            many += few
            many.sort()  # two sorted lists are merged in one pass
        return many

    open_intervals: list[tuple[int, list[int]]] = []
    held = [places[0]]
    for place, depth in zip([*places[1:], None], [*shared[1:], 0], strict=True):
        while open_intervals and open_intervals[-1][0] >= depth:
            above, others = open_intervals.pop()
            held = join(others, held, above)
            if above == depth:
                break
        open_intervals.append((depth, held))
        held = [place]
    return found


def runs_of(words: np.ndarray) -> Iterator[Run]:
    """Runs in a row of words given as numbers, by their place in it."""
    if len(words) < LEAST_WORDS:
        return
    rank, ranks = suffix_order(words)
    order = np.empty(len(rank), dtype=np.int64)
    order[rank] = np.arange(len(rank))
    shared = np.zeros(len(order), dtype=np.int64)
    # Only suffixes with four words in common can share enough.
    level = min(2, len(ranks) - 1)
    near = np.flatnonzero(ranks[level][order[1:]] == ranks[level][order[:-1]]) + 1
    shared[near] = shared_words(order[near - 1], order[near], ranks)
    # Intervals that share too little split the order into parts, which are searched alone.
    part = np.cumsum(shared < LEAST_SHARED) - 1
    firsts = np.flatnonzero(shared < LEAST_SHARED)
    deepest = np.maximum.reduceat(shared, firsts)
    # The nearest places of a part must lie close enough for what it shares at most.
    by_place = np.lexsort((order, part))
    gaps = np.diff(order[by_place], prepend=-len(order) * REPEATS)
    gaps[firsts] = len(order) * REPEATS
    promising = (np.minimum.reduceat(gaps, firsts) * (REPEATS - 1) <= deepest) & (deepest >= LEAST_SHARED)
    left = np.append(-1, ranks[0][:-1])
    ends = np.append(firsts[1:], len(order))
    for first, end in zip(firsts[promising].tolist(), ends[promising].tolist(), strict=True):
        for (start, length), period in maximal_pairs(order[first:end].tolist(), shared[first:end].tolist(), left).items():
            yield start, length, period


def text_runs(texts: list[str]) -> Iterator[tuple[list[Run], str]]:
    """The runs of each text, by start and period, and the text without their repeats."""
    begin = 0
    while begin < len(texts):
        batch, size = [], 0
        while begin < len(texts) and size < SLICE_BYTES:
            batch.append(texts[begin].encode())
            size, begin = size + len(batch[-1]) + 1, begin + 1
        starts, words = hash_words(np.frombuffer(b"\n".join(batch), dtype=np.uint8))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(b) + 1 for b in batch)]))
        # Words of different texts differ, so no run crosses from one text into the next.
        owner = np.repeat(np.arange(len(batch), dtype=np.uint64), np.diff(bounds))
        found: list[list[Run]] = [[] for _ in batch]
        for start, length, period in runs_of(mix(words + mix(owner + np.uint64(1)))):
            text = int(np.searchsorted(bounds, start, side="right")) - 1
            found[text].append((start - int(bounds[text]), length, period))
        for data, runs in zip(batch, found, strict=True):
            runs.sort(key=lambda run: (run[0], run[2]))
            kept = data.split()
            if runs:
                repeat = np.zeros(len(kept), dtype=bool)
                for start, length, period in runs:
                    repeat[start + period : start + length] = True
                kept = [word for word, drop in zip(kept, repeat.tolist(), strict=True) if not drop]
            yield runs, b" ".join(kept).decode()


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of words that repeat with a period, and each text with every run kept once.

    A run is a stretch of consecutive words with smallest period q (words q apart are the
    same) that has at least 6 words and four periods and that no neighbouring word extends.
    Words are runs of characters other than ASCII white space. Runs may overlap. Null and
    empty texts have no words and no runs. Every row gives one row, also with a repeated or
    null id; an empty table gives an empty result.

    Returns `id, n_words, runs, collapsed`: `runs` by start, then period, as word numbers
    from 0; `collapsed` joins the words by one space, without those that lie in a run after
    its first period.
    """

    def search(ids: list, texts: list[str]) -> dict[str, list]:
        found = list(text_runs(texts))
        return {
            "id": ids,
            "n_words": [len(t.encode().split()) for t in texts],
            "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found],
            "collapsed": [text for _, text in found],
        }

    return map_texts(id_and_text(docs, id_col, text_col), search, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The longest run of each text, and digests of all its runs and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, is named; without
    runs its columns are null. `exponent_milli` is how often the period fits, in thousandths.
    """
    found = find_runs(docs, id_col, text_col)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("minus"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    known = found.select("id", "runs", longest.alias("longest"), F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").alias("lines"), "collapsed")
    length = -F.col("longest.minus")
    return known.select(
        "id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
