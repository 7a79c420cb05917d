"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curated_lake.llm.common import stored


def both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to its least neighbour.

    The large star has one link for each edge; the small one adds links, so it is cleared
    of repeats.
    """
    near = both_ways(edges) if large else downwards(edges)
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    linked = near.join(least, "u")
    moved = linked.where(F.col("v") > F.col("u")) if large else linked
    links = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v")
    return links if large else links.unionAll(least.select("u", F.col("least").alias("v"))).where("u != v").distinct()


def downwards(edges: DataFrame) -> DataFrame:
    """The same edges, each from its larger to its smaller node."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def tangled(edges: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or both a smaller and a larger one."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    counted = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counted.agg(F.max((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))).first()[0] or False


def components(edges: DataFrame, path: Callable[[str], str]) -> DataFrame:
    """`node, component` for every node of `edges` (`u`, `v`); the component is its least node.

    Large and small stars alternate until every node hangs on the least one of its
    component; each round is written to `path`. A node with many neighbours is aggregated
    before it is shuffled.
    """
    number = 0
    current = stored(downwards(edges).where("u != v").distinct(), path("edges-0"))
    while tangled(current):
        number += 1
        current = stored(star(star(current, large=True), large=False), path(f"edges-{number}"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
