"""Trie of the turns that conversations share from their start, by van Emde Boas recursion.

Sequences of turns are cut at half of their greatest length. The first halves, of which many
are the same, form the upper trie; each different one gives a name to the place where it
was cut, and the second halves that hang there form a forest below it. All of them are cut
again at half their length, together, until single turns are left: the nodes. On the way
back the totals of each forest are grafted onto the nodes above its cut. The number of
steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curated_lake.llm.common import stored, workspace

#: Bytes of a name, and of a turn: its digest and the size of its text.
NAME, TURN = 24, 32
ROOT = bytes(NAME)
#: Conversation numbers whose list is built by one task at most.
LISTED = 4096

PIECE = ["root", "turns", "start", "conv_id", "n_convs"]


def turn_record(role: Column, text: Column) -> Column:
    """A turn as hexadecimal text of fixed length."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * NAME), F.lpad(F.hex(F.octet_length(text)), 2 * (TURN - NAME), "0"))


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """`conv_id, turns`: the records of every conversation's turns in one value, in order."""
    record = turn_record(turns["role"], turns["text"])
    ordered = F.sort_array(F.collect_list(F.struct(turns["turn"], F.coalesce(turns["role"], F.lit("")).alias("role"), record.alias("record"))))
    held = turns.groupBy(turns["conv_id"]).agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["record"]), "")).alias("turns"))
    if conversations is None:
        return held
    without = conversations.select(conversations["conv_id"]).distinct().select("conv_id", F.lit(b"").alias("turns"))
    return held.unionByName(without).groupBy("conv_id").agg(F.max("turns").alias("turns"))


def next_name(name: bytes, turn: bytes) -> bytes:
    return hashlib.sha256(name + turn).digest()[:NAME]


def names_along(root: bytes, turns: bytes) -> list[bytes]:
    """The name of the node after each turn, from the one before them."""
    names = []
    for at in range(0, len(turns), TURN):
        root = next_name(root, turns[at : at + TURN])
        names.append(root)
    return names


def cut(pieces: DataFrame, height: int) -> DataFrame:
    """Each piece with its first `height` turns as `upper`, the names along them and the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns").to_pylist()
            upper, lower = [t[: height * TURN] for t in turns], [t[height * TURN :] for t in turns]
            # Only where something hangs below the cut are the names of use.
            names = [names_along(r, u) if rest else None for r, u, rest in zip(batch.column("root").to_pylist(), upper, lower, strict=True)]
            kept = [batch.column(c) for c in ("root", "start", "conv_id", "n_convs")]
            added = [pa.array(upper, pa.binary()), pa.array(lower, pa.binary()), pa.array(names, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([*kept, *added], ["root", "start", "conv_id", "n_convs", "upper", "lower", "names"])

    kind = pieces.schema["conv_id"].dataType.simpleString()
    return pieces.select(*PIECE).mapInArrow(run, f"root binary, start long, conv_id {kind}, n_convs long, upper binary, lower binary, names array<binary>")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, and the node at which each of them ends.

    `turns` has `conv_id` (a whole number, never null), `turn`, `role` and `text`, and any
    other columns. Turns are ordered by `turn`, null first, equal ones by role and a digest
    of the text; a null role or text counts as empty. `conversations` may add the `conv_id`
    of conversations without turns, which end at the root. No conversations give no nodes.
    The turns of one conversation are held together, 32 bytes for each.

    Returns two tables. Nodes: `name, parent, depth, conv_id` (the smallest that passes),
    `n_convs, n_children, n_leaves` and `saved_bytes`, the text that need not be stored again
    at and below the node. Ends: `conv_id, name`.
    """
    path = workspace(turns.sparkSession, "conversation_trie")
    every = stored(sequences(turns, conversations), path("sequences"))
    longest = every.agg(F.max(F.octet_length("turns"))).first()[0] or 0
    height = 1
    while height * TURN < longest:
        height *= 2

    least, count = F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    whole = every.select(F.lit(ROOT).alias("root"), "turns", F.lit(0).cast("long").alias("start"), "conv_id", F.lit(1).cast("long").alias("n_convs"))
    pieces = stored(whole.where(F.octet_length("turns") > 0).groupBy("root", "turns", "start").agg(least, count), path("pieces"))
    cuts: list[DataFrame] = []
    while height > 1:
        height //= 2
        parts = stored(cut(pieces, height), path(f"cut-{height}"))
        upper = parts.groupBy("root", F.col("upper").alias("turns"), "start").agg(least, count, F.max("names").alias("names"))
        upper = stored(upper, path(f"upper-{height}"))
        lower = parts.where(F.octet_length("lower") > 0).select(
            F.element_at("names", -1).alias("root"), F.col("lower").alias("turns"), (F.col("start") + height).alias("start"), "conv_id", "n_convs"
        )
        pieces = upper.select(*PIECE).unionByName(lower)
        cuts.append(upper.where("names is not null").select("root", "start", "names"))

    # Pieces of one turn are the nodes. Each counts for itself first.
    size = F.conv(F.hex(F.substring("turns", NAME + 1, TURN - NAME)), 16, 10).cast("long")
    nodes = pieces.select(
        F.substring(F.unhex(F.sha2(F.concat("root", "turns"), 256)), 1, NAME).alias("name"), F.col("root").alias("parent"),
        (F.col("start") + 1).alias("depth"), "conv_id", "n_convs", ((F.col("n_convs") - 1) * size).alias("saved"),
    )
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("saved")
    )
    nodes = stored(nodes.unionByName(root), path("nodes"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").na.fill(0, ["n_children"]).withColumn("leaves", (F.col("n_children") == 0).cast("long"))
    nodes = stored(nodes, path("counted"))
    below = graft(nodes, cuts[::-1], path)
    ends = every.select("conv_id", "turns").mapInArrow(end_names, f"conv_id {every.schema['conv_id'].dataType.simpleString()}, name binary")
    return nodes.join(below, "name", "left").select(
        "name", "parent", "depth", "conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_bytes"),
    ), ends


def graft(nodes: DataFrame, cuts: list[DataFrame], path) -> DataFrame:
    """`name, more_leaves, more_saved`: what lies below each node, from the lowest cuts up.

    `forest` has the totals of what hangs from a node within the present height. Where a
    forest hangs from a cut, all nodes between that cut and the one above it take its
    totals, and it becomes part of the forest that hangs from the cut above. Every node so
    meets each node below it exactly once.
    """
    totals = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    forest = nodes.where("parent is not null").groupBy(F.col("parent").alias("root"), (F.col("depth") - 1).alias("start")).agg(*totals)
    grafted = []
    for level, upper in enumerate(cuts):
        height = 1 << level
        forest = stored(forest, path(f"forest-{height}"))
        hung = upper.select(F.col("root").alias("above"), F.col("start").alias("above_start"), "names", F.element_at("names", -1).alias("root"))
        hung = stored(hung.join(forest.select("root", "leaves", "saved"), "root"), path(f"hung-{height}"))
        grafted.append(hung.select(F.explode("names").alias("name"), "leaves", "saved"))
        joined = hung.select(F.col("above").alias("root"), F.col("above_start").alias("start"), "leaves", "saved")
        forest = forest.where(F.col("start") % (2 * height) == 0).unionByName(joined).groupBy("root", "start").agg(*totals)
    # All of the trie hangs from the root.
    more = forest.where("start = 0").select(F.col("root").alias("name"), "leaves", "saved")
    for part in grafted:
        more = more.unionByName(part)
    return more.groupBy("name").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))


def end_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [(names_along(ROOT, turns) or [ROOT])[-1] for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(names, pa.binary())], ["conv_id", "name"])


def list_digests(ends: DataFrame) -> DataFrame:
    """`name, ends_sha256`: the digest of the conversation numbers that end at each node.

    The numbers are in ascending order and joined by commas. Short stretches of a list are
    written in parallel; a digest can only be taken from start to end, so one task reads the
    stretches of a node one after the other, but never holds its list.
    """
    stretch = F.floor(F.col("conv_id") / LISTED).alias("stretch")
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    stretches = ends.groupBy("name", stretch).agg(listed.alias("listed"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            names, digests = [], []
            for new, text in zip(batch.column("name").to_pylist(), batch.column("listed").to_pylist(), strict=True):
                if new != name:
                    if digest:
                        names.append(name)
                        digests.append(digest.hexdigest())
                    name, digest = new, hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["name", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()], pa.string())], ["name", "ends_sha256"])

    return stretches.repartition("name").sortWithinPartitions("name", "stretch").select("name", "listed").mapInArrow(read, "name binary, ends_sha256 string")


def shared_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversations, the parent named by its conversation.

    A node is named by the smallest `conv_id` that passes it and its depth. Besides the
    counts of `build_trie` there is a digest of the conversations that end at the node.
    """
    nodes, ends = build_trie(turns, conversations)
    nodes = stored(nodes, workspace(turns.sparkSession, "shared_turns")("nodes"))
    parents = nodes.where("n_children > 0").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(list_digests(ends), "name", "left").select(
        F.col("conv_id").cast("long").alias("conv_id"), "depth", F.col("parent_conv_id").cast("long").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
