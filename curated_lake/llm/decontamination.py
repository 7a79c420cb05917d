"""Benchmark decontamination by Wu-Manber search over words.

Every run of ten words of a benchmark item is a test string. A table of shifts, keyed by
blocks of two words, tells how far the search may jump from a position without missing a
test string; where it may not jump, the test strings that end in that block are looked up
by it and compared word by word. Words are held as 64-bit hashes, so that the tables stay
small and many places are tested at once.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.llm.common import ASCII_LOWER, DOCUMENTS, id_and_text, map_texts, read_table, stored, workspace
from curated_lake.llm.shingles import SLICE_BYTES, hash_words, mix

WINDOW = 10
BLOCK = 2
#: Benchmark text sent to the tasks at once; a larger benchmark is searched in several parts.
PART_BYTES = 8 << 20

#: Lower-cases A-Z and blanks every ASCII byte that is neither letter nor digit.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in ASCII_LOWER)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts in a row, and where each text begins and ends.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased.
    """
    data = [(text or "").encode().translate(WORD_BYTES) for text in texts]
    starts, words = hash_words(np.frombuffer(b" ".join(data), dtype=np.uint8))
    return words, np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in data)]))


def expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`count[i]` numbers from `first[i]` on for every i, and the i that each belongs to."""
    owner = np.repeat(np.arange(len(first)), count)
    before = np.cumsum(count) - count
    return first[owner] + np.arange(len(owner)) - before[owner], owner


class TestStrings:
    """Search tables for the test strings of one length in a row of hashed words."""

    def __init__(self, length: int, words: np.ndarray, begins: np.ndarray, ends: np.ndarray, items: np.ndarray):
        self.length, self.block, self.words = length, min(BLOCK, length), words
        self.jump = length - self.block + 1
        starts, owner = expand(begins, ends - begins - length + 1)
        keys = self.key(words, starts, length)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.items = keys[order], starts[order], items[owner][order]
        # How far a block lies, at least, before the end of a test string that holds it.
        block_ends, owner = expand(begins + self.block, ends - begins - self.block + 1)
        shifts = np.maximum(0, begins[owner] + length - block_ends)
        blocks = self.key(words, block_ends - self.block, self.block)
        order = np.lexsort((shifts, blocks))
        blocks, first = np.unique(blocks[order], return_index=True)
        self.blocks, self.shifts = blocks, shifts[order][first].astype(np.uint8)

    @staticmethod
    def key(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(len(starts), dtype=np.uint64)
        for k in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[starts + k]
        return mix(total)

    def shift(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The shift of the block before each end; the whole jump where no string holds it."""
        blocks = self.key(words, ends - self.block, self.block)
        at = np.minimum(np.searchsorted(self.blocks, blocks), len(self.blocks) - 1)
        return np.where(self.blocks[at] == blocks, self.shifts[at].astype(np.int64), self.jump)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each occurrence starts, and the item it is from."""
        # Each occurrence ends less than a jump behind exactly one of these places.
        places = np.arange(self.block, len(words) + 1, self.jump)
        shifts = self.shift(words, places)
        ends, _ = expand(places + shifts, self.jump - shifts)
        ends = ends[(ends >= self.length) & (ends <= len(words))]
        ends = ends[self.shift(words, ends) == 0]
        keys = self.key(words, ends - self.length, self.length)
        first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        entry, place = expand(first, last - first)
        found = ends[place] - self.length
        same = np.ones(len(found), dtype=bool)
        for k in range(self.length):
            same &= words[found + k] == self.words[self.starts[entry] + k]
        return found[same], self.items[entry][same]


def compile_items(texts: list[str | None]) -> list[TestStrings]:
    """Search tables for the runs of ten words of each text, or all words of a shorter one."""
    words, bounds = word_hashes(texts)
    lengths = np.minimum(np.diff(bounds), WINDOW)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        items = np.flatnonzero(lengths == length)
        tables.append(TestStrings(length, words, bounds[items], bounds[items + 1], items))
    return tables


#: The tables of this process for the benchmark part that it searched last.
COMPILED: dict[int, list[TestStrings]] = {}


def search_texts(texts: list[str], tables: list[TestStrings]) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
    """The number of words of each text, its merged hits, and the items found in it."""
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and size < SLICE_BYTES:
            size, end = size + len(texts[end]), end + 1
        words, bounds = word_hashes(texts[begin:end])
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        items: dict[int, set[int]] = defaultdict(set)
        for table in tables:
            starts, found = table.search(words)
            owner = np.searchsorted(bounds, starts, side="right") - 1
            inside = starts + table.length <= bounds[owner + 1]
            for text, start, item in zip(owner[inside].tolist(), starts[inside].tolist(), found[inside].tolist(), strict=True):
                at = start - int(bounds[text])
                spans[text].append((at, at + table.length))
                items[text].add(item)
        for text, n in enumerate(np.diff(bounds).tolist()):
            yield n, merge_spans(spans.get(text, [])), items.get(text, set())
        begin = end


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Find the words of each document that lie inside a benchmark test string.

    A benchmark item of fewer than ten words is one test string; an item or document
    without words matches nothing, and null texts have none. Items are named by their
    `item_id` as text (a null id as empty text). Every row of `docs` gives one row, also with
    a repeated or null id. A benchmark beyond `part_bytes` is searched for in several passes,
    with the same result. An empty table of documents gives an empty result.

    Returns `id, n_words, spans, items`: `spans` are disjoint [start, end) word positions,
    `items` the sorted ids of the items found.
    """
    texts = id_and_text(docs, id_col, text_col)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))

    def search_part(part: int) -> DataFrame:
        rows = list(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toLocalIterator())
        sent = docs.sparkSession.sparkContext.broadcast(([r["item"] for r in rows], [r["text"] for r in rows]))
        key = uuid.uuid4().int

        def search(ids: list, texts: list[str]) -> dict[str, list]:
            names, test_texts = sent.value
            if key not in COMPILED:
                COMPILED.clear()
                COMPILED[key] = compile_items(test_texts)
            found = list(search_texts(texts, COMPILED[key]))
            return {
                "id": ids,
                "n_words": [n for n, _, _ in found],
                "spans": [[{"start": s, "end": e} for s, e in spans] for _, spans, _ in found],
                "items": [sorted({names[i] for i in held}) for _, _, held in found],
            }

        return map_texts(texts, search, "n_words long, spans array<struct<start:int,end:int>>, items array<string>")

    if parts == 1:
        return search_part(0)
    # Several parts: the word positions found by each are put together by row.
    numbered = texts.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id"), "text")
    texts = stored(numbered, workspace(docs.sparkSession, "decontamination")("rows"))
    found = search_part(0)
    for part in range(1, parts):
        found = found.unionByName(search_part(part))
    spans = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, s: F.when((F.size(done) > 0) & (s["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
                               F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                                        F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                                                         F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))),
    )
    return found.groupBy("id").agg(
        F.max("n_words").alias("n_words"), spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).select("id.id", "n_words", "spans", "items")


def words_hit() -> F.Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark text, and from which items."""
    found = find_benchmark_text(read_table(spark, source_dir, DOCUMENTS), read_table(spark, source_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        words_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
