"""Jaccard join of word shingles by a size-aware heavy-light scheme.

Two sets of similarity 0.8 or more share most of their elements, so they must share some of
the rarest ones. Small sets are joined on the pairs of their rarest elements that they can
share: a subset of fixed size is far more selective than one element. Large sets, which
have too many such subsets, are joined through the inverted lists of single elements. The
size between the two is chosen by the estimated cost of both.

Every pair that could be similar is either compared in full or already known to be
connected, so the components are exact. Comparing first with one member of each list, and
then only across components, keeps large groups of near copies from being paired up.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.llm.common import DOCUMENTS, id_and_text, map_texts, read_table, stored, workspace
from curated_lake.llm.components import components
from curated_lake.llm.shingles import mix, shingle_sets

#: Most shingles whose frequency is known when rarity is judged. It orders the elements and
#: so decides the speed; the result is the same for any order.
KNOWN_FREQUENCIES = 1 << 20
#: Ids sent to every task at most; beyond that they are joined by a shuffle.
SENT_IDS = 1 << 20
#: Members of a group of near copies that all others are compared with first.
HEADS = 8
#: Bits of a sketch at least; larger sets get about two for each element.
SKETCH_BITS = 1024


def shared_at_least(n: np.ndarray | int):
    """Elements that a set of `n` shares with any set of similarity 0.8 or more."""
    return -(-4 * n // 5)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Frequent shingles, their frequencies, and the mean list that an element is in."""

    def count(ids: list, texts: list[str]) -> dict[str, list]:
        every = np.concatenate([np.zeros(0, dtype=np.uint64), *shingle_sets(texts)])
        every.sort()
        # A run of equal neighbours is a shingle met more than once.
        edges = np.diff(np.concatenate([[False], every[1:] == every[:-1], [False]]).view(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        return {"shingle": [None, *every[first].view(np.int64).tolist()], "n": [len(every), *(last - first + 1).tolist()]}

    counted = map_texts(texts, count, "shingle long, n long", keep_id=False, rows=1 << 30).groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.where("shingle is null or n > 4").orderBy(F.col("shingle").isNotNull(), F.desc("n"), "shingle").limit(KNOWN_FREQUENCIES).toArrow()
    total = rows["n"][0].as_py() if len(rows) else 0
    # Beside the null of the total, shingles would become floats and lose their last digits.
    rows = rows.slice(1).sort_by("shingle")
    times = rows["n"].to_numpy()
    # Frequent shingles come last in their sets, where few are looked up.
    mean_list = 1 + float(np.minimum(times, 64).sum()) / max(1, total)
    return rows["shingle"].to_numpy(), times, mean_list


def largest_light(mean_list: float) -> int:
    """The largest size at which subsets of two cost no more than scanning the lists."""
    size = 1
    while True:
        n = size + 1
        single = n - shared_at_least(n) + 1
        if (single + 1) * single / 2 > 2 * single * mean_list:
            return size
        size = n


def signatures(texts: DataFrame) -> DataFrame:
    """`id, n, digest, elements, pairs, sketch, brief` per text: what it is looked up by.

    `elements` are the rarest ones, rarest first; `pairs` are hashed pairs of them. Each bit
    of `sketch` is the parity of the elements that fall on it, so common elements cancel
    out and two sets differ in at least as many elements as their sketches do in bits. `brief`
    is the sketch folded to the least length.
    """
    shingles, times, mean_list = common_shingles(texts)
    sent = texts.sparkSession.sparkContext.broadcast((shingles, times))
    light = largest_light(mean_list)
    least_partner = shared_at_least(light + 1)

    def sign(ids: list, texts: list[str]) -> dict[str, list]:
        known, frequency = sent.value
        out: dict[str, list] = {"id": ids, "n": [], "digest": [], "elements": [], "pairs": [], "sketch": [], "brief": []}
        for found in shingle_sets(texts):
            n, keys = len(found), found.view(np.int64)
            often = np.zeros(n, dtype=np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                often = np.where(known[at] == keys, frequency[at], 0)
            rarest = found[np.lexsort((found, often))]
            alone, paired = n - shared_at_least(n) + 1, n - shared_at_least(n) + 2
            pairs = np.zeros(0, dtype=np.uint64)
            if 1 < n <= light:
                a, b = np.triu_indices(min(n, paired), 1)
                rarest_first = np.argsort(a + b, kind="stable")
                a, b = a[rarest_first], b[rarest_first]
                pairs = mix(rarest[a] * np.uint64(3) + mix(rarest[b]))
            out["n"].append(n)
            out["digest"].append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
            # Light sets are in the lists too if a heavy one can be similar to them.
            out["elements"].append(rarest[:alone].view(np.int64).tolist() if n >= least_partner else [])
            out["pairs"].append(pairs.view(np.int64).tolist())
            bits = max(SKETCH_BITS, 1 << n.bit_length())
            odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) % 2
            out["sketch"].append(np.packbits(odd.astype(np.uint8)).view(np.int64).tolist())
            brief = odd.reshape(-1, SKETCH_BITS).sum(axis=0) % 2
            out["brief"].append(np.packbits(brief.astype(np.uint8)).view(np.int64).tolist())
        return out

    return map_texts(texts, sign, "n long, digest binary, elements array<long>, pairs array<long>, sketch array<long>, brief array<long>")


def may_be_similar(n: Column, at: Column, m: Column, other_at: Column) -> Column:
    """Whether sets that share an element at these places can reach similarity 0.8.

    What precedes the rarest shared element is in one set only. An element of a pair has
    no place, and counts as the first.
    """
    return (5 * F.least(n, m) >= 4 * F.greatest(n, m)) & (9 * F.least(n - at, m - other_at) >= 4 * (n + m))


def differing_bits(sketch: Column, other: Column) -> Column:
    return F.aggregate(F.zip_with(sketch, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, bits: n + bits)


def folded(sketch: Column, other: Column) -> Column:
    """The sketch with its halves laid over each other if it is longer than the other.

    Sets of similar size have sketches of equal length or one twice as long.
    """
    half = (F.size(sketch) / 2).cast("int")
    halves = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda a, b: a.bitwiseXOR(b))
    return F.when(F.size(sketch) > F.size(other), halves).otherwise(sketch)


def similar(texts: DataFrame, signed: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """Those of `pairs` (`u`, `v`) whose shingle sets have similarity 0.8 or more.

    Sketches rule out most pairs; whole sets are compared for the rest.
    """
    left, right = folded(F.col("left.sketch"), F.col("right.sketch")), folded(F.col("right.sketch"), F.col("left.sketch"))
    pairs = (
        pairs.distinct()
        .join(signed.select("id", "n", "sketch").alias("left"), F.col("u") == F.col("left.id"))
        .join(signed.select("id", "n", "sketch").alias("right"), F.col("v") == F.col("right.id"))
        .where(9 * differing_bits(left, right) <= F.col("left.n") + F.col("right.n"))
        .select("u", "v")
    )
    pairs = stored(pairs, path + "-candidates")
    ids = pairs.select(F.col("u").alias("id")).unionAll(pairs.select(F.col("v").alias("id"))).distinct()
    ids = stored(ids, path + "-ids")
    wanted = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    sets = map_texts(
        texts.join(wanted, "id", "left_semi"),
        lambda ids, texts: {"id": ids, "items": [s.view(np.int64).tolist() for s in shingle_sets(texts)]},
        "items array<long>",
    )
    sets = stored(sets, path + "-sets")
    shared = F.size(F.array_intersect("left.items", "right.items"))
    return (
        pairs.join(sets.alias("left"), F.col("u") == F.col("left.id"))
        .join(sets.alias("right"), F.col("v") == F.col("right.id"))
        .where(100 * shared >= 80 * (F.size("left.items") + F.size("right.items") - shared))
        .select("u", "v")
    )


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8.

    Returns `id, n_shingles, component_id` for every row; the component is the smallest id
    reachable over similar pairs. Null texts and texts without words are linked with
    nothing. Rows that repeat an id are one document. Rows with a null id are linked with
    nothing and have a null component.
    """
    spark = docs.sparkSession
    path = workspace(spark, "similarity_join")
    texts = id_and_text(docs, id_col, text_col)
    signed = stored(signatures(texts), path("signatures"))

    # Documents with equal sets are looked up once, by the smallest of their ids.
    unique = signed.where("n > 0 and id is not null").groupBy("digest").agg(F.min_by(F.struct("id", "n", "elements", "pairs"), "id").alias("x"))
    looked_up = F.concat(
        F.transform("x.elements", lambda e, at: F.struct(e.alias("key"), at.cast("long").alias("at"), at.cast("long").alias("rarer"))),
        F.transform("x.pairs", lambda e, at: F.struct(e.alias("key"), F.lit(0).cast("long").alias("at"), at.cast("long").alias("rarer"))),
    )
    entries = unique.select("x.id", "x.n", F.explode(looked_up).alias("e")).select("e.key", "id", "n", "e.at", "e.rarer")
    shared = entries.groupBy("key").agg(F.count("*").alias("length")).where("length > 1").select("key")
    lists = stored(entries.join(shared, "key"), path("lists"))

    # First every member of a list is compared with the head of the list. What an edited copy
    # has alone is rarer than what it shares, so the member with the fewest rarer elements is
    # the original, or the copy nearest to it and to all others. Among equals, the keys of a
    # group agree on a few heads, so each copy meets several and is seldom left over below.
    draw = F.xxhash64("id", F.pmod("key", F.lit(HEADS))).alias("draw")
    heads = lists.groupBy("key").agg(F.min(F.struct("rarer", draw, "id", "n", "at")).alias("head"))
    head = lists.join(heads, "key").where((F.col("id") != F.col("head.id")) & may_be_similar(F.col("n"), F.col("at"), F.col("head.n"), F.col("head.at")))
    links = stored(similar(texts, signed, head.select(F.col("head.id").alias("u"), F.col("id").alias("v")), path("heads")), path("head-links"))
    grouped = components(links, lambda part: path(f"first-{part}"))

    # Then members of different components, unless all of a list are connected by now. The
    # members outside a list's largest component are compared with all others.
    members = lists.join(grouped, F.col("id") == F.col("node"), "left").select("key", "id", "n", "at", F.coalesce("component", "id").alias("part"))
    members = stored(members, path("members"))
    mixed = (
        members.groupBy("key", "part").agg(F.count("*").alias("size"))
        .groupBy("key").agg(F.count("*").alias("parts"), F.max(F.struct("size", "part"))["part"].alias("main")).where("parts > 1")
    )
    # Sketches of one length for all sets rule most pairs out within the join, so that only
    # likely ones leave it.
    mixed = stored(members.join(mixed.select("key", "main"), "key").join(signed.select("id", "brief"), "id"), path("mixed"))
    a, b = mixed.where("part != main").alias("a"), mixed.alias("b")
    across = a.join(b, "key").where(
        (F.col("a.part") != F.col("b.part"))
        & ((F.col("b.part") == F.col("b.main")) | (F.col("a.id") < F.col("b.id")))
        & may_be_similar(F.col("a.n"), F.col("a.at"), F.col("b.n"), F.col("b.at"))
        & (9 * differing_bits(F.col("a.brief"), F.col("b.brief")) <= F.col("a.n") + F.col("b.n"))
    )
    pairs = across.select(F.least("a.id", "b.id").alias("u"), F.greatest("a.id", "b.id").alias("v"))
    more = similar(texts, signed, pairs, path("others"))
    known = grouped.select(F.col("node").alias("u"), F.col("component").alias("v"))
    grouped = components(known.unionAll(more), lambda part: path(f"second-{part}"))

    smallest = signed.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("smallest"))
    found = smallest.join(grouped, F.col("smallest") == F.col("node"), "left").select("digest", F.coalesce("component", "smallest").alias("component"))
    return signed.select("id", "n", "digest").join(found, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return join_similar(read_table(spark, source_dir, DOCUMENTS)).withColumnRenamed("id", "doc_id")
