"""Packing documents into sequences of equal length with a grouping genetic algorithm.

Documents become token pieces no longer than a sequence. The pieces are dealt into problems
of bounded size. Each problem is evolved by several islands: a chromosome is a set of bins,
a crossover injects full bins of one parent into the other, opens the bins that hold the
same pieces and those with room left, and fills new bins with the pieces set free. The first
chromosome is that of best fit. Between epochs a copy of each island's best chromosome
migrates to its neighbour. A search ends early only where no packing can have fewer bins.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curated_lake.llm.common import DOCUMENTS, id_and_text, map_texts, read_table, stored, workspace

SEQUENCE = 1024
END_OF_TEXT = 2
#: Pieces in one problem, about; islands per problem; epochs between migrations.
PROBLEM, ISLANDS, EPOCHS = 4096, 2, 2
POPULATION, GENERATIONS = 12, 60
#: Room left in a bin, about, from which on two pieces may take the place of one: at most.
SPARE = 12

#: How the vocabulary's tokenizer splits a text before it merges bytes. No match gives back
#: what it took, which takes less time and splits alike.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class TokenIds:
    """Token ids of texts, as little-endian bytes."""

    def __init__(self, tokenizer: str):
        import tiktoken

        model = json.loads(tokenizer)
        # The file writes each byte as a printable character: itself, or one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def of(self, text: str) -> bytes:
        # Looking for special tokens takes the encoder longer than it takes to see that there are none.
        special = {s for s in self.special if s in text}
        return self.encoding.encode_to_numpy(text, allowed_special=special, disallowed_special=()).astype("<u4", copy=False).tobytes()


#: The token tables of this process, by tokenizer file, so that its tasks share them.
LOADED: dict[str, TokenIds] = {}


def cut(length: int, size: int = SEQUENCE) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of full size but perhaps the first."""
    first = length % size or min(size, length)
    return [(0, first), *((start, size) for start in range(first, length, size))]


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Token pieces of every document: `id, piece, start, length, ids_crc32, ids`.

    A document's ids end with the end-of-text id, so null and empty texts give one piece of
    one id. `ids` holds them as little-endian 32-bit numbers; it takes more room than the
    texts and is left out unless `with_ids`.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = id_and_text(docs, id_col, text_col)
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
    columns = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = ["id", *(column.split()[0] for column in columns.split(", "))]

    def pieces(ids: list, texts: list[str]) -> dict[str, list]:
        if sent.value not in LOADED:
            LOADED[sent.value] = TokenIds(sent.value)
        known = LOADED[sent.value]
        rows = []
        for key, text in zip(ids, texts, strict=True):
            data = (known.of(text) if text else b"") + end
            for number, (start, length) in enumerate(cut(len(data) // 4, size)):
                part = data[4 * start : 4 * (start + length)]
                rows.append((key, number, start, length, zlib.crc32(part), part)[: len(names)])
        return dict(zip(names, map(list, zip(*rows, strict=True)) if rows else [[]] * len(names), strict=True))

    return map_texts(texts, pieces, columns)


Bin = tuple[int, ...]  # the numbers of the pieces it holds


def best_fit(bins: list[Bin], left: list[int], sizes: list[int], capacity: int) -> list[Bin]:
    """Put each piece of `left`, longest first, into the bin it fills best, or a new one."""
    free = sorted((capacity - sum(sizes[i] for i in b), n) for n, b in enumerate(bins))
    held = [list(b) for b in bins]
    for item in sorted(left, key=lambda i: -sizes[i]):
        at = bisect_left(free, (sizes[item], -1))
        room, number = free.pop(at) if at < len(free) else (capacity, len(held))
        if number == len(held):
            held.append([])
        held[number].append(item)
        insort(free, (room - sizes[item], number))
    return [tuple(b) for b in held]


def fill(left: Iterable[int], sizes: list[int], capacity: int, spare: int, rng: random.Random) -> list[Bin]:
    """Fill new bins with the pieces of `left`, longest first.

    A bin takes the longest piece that fits, again and again. Where that leaves about `spare`
    or more free, it takes two pieces that fill it exactly instead, if there are such. A low
    `spare` leaves fewer gaps but uses up short pieces, which the last bins may need.
    """
    held: dict[int, list[int]] = {}
    for item in left:
        held.setdefault(sizes[item], []).append(item)
    count = np.zeros(capacity + 1, dtype=np.int32)
    for size, items in held.items():
        count[size] = len(items)
    bins = []
    for longest in sorted(held, reverse=True):
        while held[longest]:
            chosen, free, filled = [longest], capacity, []
            while chosen:
                for size in chosen:
                    count[size] -= 1
                    free -= size
                    filled.append(held[size].pop())
                fits = count[: free + 1].nonzero()[0]
                chosen = fits[-1:].tolist()
                if chosen and free - chosen[0] >= spare * (0.5 + rng.random()):
                    # A piece is no pair with itself.
                    pairs = fits[count[free - fits] > (2 * fits == free)]
                    if len(pairs):
                        chosen = [int(pairs[-1]), free - int(pairs[-1])]
            bins.append(tuple(filled))
    return bins


def loads(bins: list[Bin], sizes: list[int]) -> list[int]:
    return [sum(map(sizes.__getitem__, b)) for b in bins]


def fitness(bins: list[Bin], sizes: list[int]) -> tuple[int, int]:
    """Fewer bins are better; among as many, those with fuller bins."""
    return -len(bins), sum(load**2 for load in loads(bins, sizes))


def cross(a: list[Bin], b: list[Bin], sizes: list[int], capacity: int, rng: random.Random) -> list[Bin]:
    """Inject full bins of `b` into `a` and place the displaced pieces again."""
    full = [x for x, load in zip(b, loads(b, sizes), strict=True) if load == capacity]
    injected = rng.sample(full, -(-len(full) // 10))
    taken = {i for x in injected for i in x}
    kept, displaced = [], []
    for x, load in zip(a, loads(a, sizes), strict=True):
        # Some full bins are opened too, so that others may get the pieces they lack.
        if load == capacity and taken.isdisjoint(x) and rng.random() > 0.1:
            kept.append(x)
        else:
            displaced += [i for i in x if i not in taken]
    return injected + kept + fill(displaced, sizes, capacity, rng.randint(1, SPARE), rng)


def evolve(sizes: list[int], capacity: int, seed: int, elite: tuple[list[Bin], ...] = ()) -> list[Bin]:
    """The best chromosome of one island after an epoch that starts with `elite`."""
    rng, everything = random.Random(seed), list(range(len(sizes)))
    least = -(-sum(sizes) // capacity)
    population = list(elite) or [best_fit([], everything, sizes, capacity)]
    while len(population) < POPULATION and min(map(len, population)) > least:
        population.append(fill(everything, sizes, capacity, rng.randint(1, SPARE), rng))
    ranked = sorted(((fitness(bins, sizes), bins) for bins in population), reverse=True)
    for _ in range(GENERATIONS):
        if len(ranked[0][1]) <= least:
            break
        (_, a), (_, b) = rng.sample(ranked, 2)
        child = cross(a, b, sizes, capacity, rng)
        ranked[-1] = fitness(child, sizes), child
        ranked.sort(reverse=True)
    return ranked[0][1]


def bins_of(places: Iterable[int]) -> list[Bin]:
    """The bins of a chromosome that is given as the bin of each piece."""
    grouped: dict[int, list[int]] = {}
    for item, place in enumerate(places):
        grouped.setdefault(int(place), []).append(item)
    return [tuple(b) for b in grouped.values()]


def migrate(evolved: DataFrame) -> DataFrame:
    """Every island with its own best chromosome and that of its neighbour, as `elite`."""
    moved = evolved.select("problem", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bin_of").alias("migrant"))
    return evolved.join(moved, ["problem", "island"]).select("problem", "island", "sizes", F.array("bin_of", "migrant").alias("elite"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Place pieces into sequences: `id, piece, sequence_id, offset` for every row.

    `pieces` has unique `id, piece` and `length` up to `capacity`. Full pieces get
    sequences of their own. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    path = workspace(spark, "packing")
    partial = pieces.where(F.col("length") < capacity)
    problems = max(1, -(-partial.count() // PROBLEM))
    dealt = partial.groupBy(F.pmod(F.xxhash64("id", "piece"), F.lit(problems)).alias("problem")).agg(
        F.sort_array(F.collect_list(F.struct("id", "piece", "length"))).alias("items")
    )
    dealt = stored(dealt, path("problems"))
    islands = dealt.select("problem", F.col("items.length").alias("sizes"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    islands = islands.withColumn("elite", F.expr("cast(array() as array<array<int>>)"))
    schema = StructType.fromDDL("problem long, island int, sizes array<long>, bin_of array<int>, bins int")
    arrow_schema = to_arrow_schema(schema)

    def epoch(number: int):
        def run(batches):
            for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
                sizes, kept = row["sizes"], tuple(map(bins_of, row.pop("elite")))
                bins = evolve(sizes, capacity, hash((row["problem"], row["island"], number)), kept)
                places = np.zeros(len(sizes), dtype=np.int32)
                for place, held in enumerate(bins):
                    places[list(held)] = place
                yield pa.RecordBatch.from_pylist([row | {"bin_of": places, "bins": len(bins)}], schema=arrow_schema)

        return run

    for number in range(EPOCHS):
        tasks = max(1, min(problems * ISLANDS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
        # In the order of the join before it, Spark would drop this exchange and merge the tasks.
        spread = islands.select("problem", "island", "sizes", "elite").repartition(tasks, "island", "problem")
        evolved = stored(spread.mapInArrow(epoch(number), schema), path(f"epoch-{number}"))
        islands = migrate(evolved)
    best = evolved.groupBy("problem").agg(F.min_by("bin_of", F.struct("bins", "island")).alias("bin_of"))
    placed = dealt.join(best, "problem").select(
        "problem", F.explode(F.arrays_zip("items", "bin_of")).alias("x")
    ).select("problem", "x.items.*", "x.bin_of")
    sequences = placed.groupBy("problem", "bin_of").agg(F.sort_array(F.collect_list(F.struct("id", "piece", "length"))).alias("held"))
    starts = F.transform("held", lambda x, n: F.struct(
        x["id"].alias("id"), x["piece"].alias("piece"),
        F.aggregate(F.slice("held", 1, n), F.lit(0).cast("long"), lambda at, y: at + y["length"]).alias("offset")))
    # Sequences of shared pieces get even numbers, those of full pieces odd ones.
    shared = sequences.select((2 * (F.col("problem") * (4 * PROBLEM) + F.col("bin_of"))).alias("sequence_id"), F.explode(starts).alias("x"))
    full = pieces.where(F.col("length") >= capacity).select("id", "piece", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return shared.select("x.id", "x.piece", "sequence_id", "x.offset").unionByName(full)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Rows that repeat an id, and rows with a null id, are packed one by one like others.
    Returns `id, piece, start, length, ids_crc32, sequence_id, offset`.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = workspace(docs.sparkSession, "pack_documents")
    pieces = tokenize_pieces(docs, tokenizer_path, id_col, text_col, with_ids=False)
    # A number of its own for each row keeps repeated ids apart.
    numbered = stored(pieces.withColumn("row", F.monotonically_increasing_id()), path("pieces"))
    placed = pack(numbered.select(F.col("row").alias("id"), F.lit(0).alias("piece"), "length"))
    return numbered.join(placed.select(F.col("id").alias("row"), "sequence_id", "offset"), "row").drop("row")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table packed into training sequences."""
    return pack_documents(read_table(spark, source_dir, DOCUMENTS)).withColumnRenamed("id", "doc_id")
