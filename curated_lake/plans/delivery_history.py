"""What the history of rating deliveries tells beyond each title's latest values.

Deliveries cover a fixed number of days, while titles and lines grow. So per-title and
per-genre work here is bounded by the days, and titles are reduced before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curated_lake.functions.parsing import parse_int, parse_rating
from curated_lake.plans.common import delivered
from curated_lake.plans.deliveries import DELIVERY_COLUMNS, history_intervals, is_late, parsed_effective_lines, parsed_values
from curated_lake.plans.films import genre_bridge, merged_from_sources
from curated_lake.session import run_dir
from curated_lake.sources.tables import RATING_DELIVERIES

MIN_VOTES = 1000
PERIODS = (7, 30, 90)
#: Log2 of a sketch's registers: 16 KB a day at most, and a relative error of about 0.8%.
SKETCH_LOG2 = 14
#: What another level of a title's rating costs, in squared rating points.
LEVEL_COST = 5.0


# --- late lines ---------------------------------------------------------------------------

def shown_until_late(deliveries: DataFrame) -> DataFrame:
    """Each late line beside the line that the lake showed for its title and day until then.

    That is, of the lines that had landed before, the one with the latest delivery date up
    to the late line's, and of that date the one that landed last. Two time axes meet here,
    so a title's late lines are compared with its lines: few, since copies are taken out
    and a title has at most a line or two for each day.
    """
    lines = deliveries.select(*DELIVERY_COLUMNS).dropDuplicates(["tconst", "deliveryDate", "landedAt"])
    late = lines.where(is_late())
    known = lines.join(late.select("tconst").distinct(), "tconst", "left_semi").alias("known")
    before = (F.col("known.deliveryDate") <= F.col("late.deliveryDate")) & (F.col("known.landedAt") < F.col("late.landedAt"))
    values = [F.col(f"known.{c}").alias(c) for c in ("deliveryDate", "landedAt", "averageRating", "numVotes")]
    own = ["tconst", "deliveryDate", "landedAt", "averageRating", "numVotes"]
    shown = (
        late.alias("late")
        .join(known, (F.col("late.tconst") == F.col("known.tconst")) & before, "left")
        .groupBy(*[F.col(f"late.{c}").alias(c) for c in own])
        .agg(F.max(F.when(F.col("known.tconst").isNotNull(), F.struct(*values))).alias("shown"))
    )
    old = shown.select("tconst", "deliveryDate", "landedAt", *parsed_values(shown), F.col("shown.deliveryDate").alias("shown_date"), "shown")
    rating, votes = parse_rating("shown.averageRating"), parse_int("shown.numVotes")
    return old.select(
        "tconst", F.col("deliveryDate").alias("deliverydate"), F.col("landedAt").alias("landedat"), "averagerating", "numvotes",
        "shown_date", rating.alias("shown_averagerating"), votes.alias("shown_numvotes"),
    )


def late_line_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each late delivery line, the rating that the lake showed until it landed."""
    return shown_until_late(delivered(spark, source_dir, RATING_DELIVERIES))


# --- leaders --------------------------------------------------------------------------------

def blocks_of(first: Column, last: Column, levels: int) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... days that cover the days `first` to `last`."""
    blocks = []
    for level in range(levels):
        size = 1 << level
        begin, end = F.floor((first + size - 1) / size), F.floor((last + 1) / size)
        for block, edge in ((begin, begin), (end - 1, end)):
            taken = (begin < end) & (edge % 2 == 1)
            blocks.append(F.when(taken, F.struct(F.lit(level).alias("level"), block.cast("int").alias("block"))))
    return F.filter(F.array(*blocks), lambda b: b.isNotNull())


def leader_periods(deliveries: DataFrame, bridge: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Unbroken runs of days on which one movie of a genre had the best delivered rating.

    A rating holds from its delivery day until the title's next one. Each such stretch is
    cut into few blocks of days, and the best movie of each block is found by a grouped
    minimum that combines before its shuffle. A day's leader is the best of the blocks that
    hold it. So neither a busy title nor a large genre gathers its movies in one task.
    """
    days = deliveries.agg(F.min("deliveryDate").alias("first"), F.max("deliveryDate").alias("last")).first()
    if days["first"] is None:
        return deliveries.sparkSession.createDataFrame([], "genero string, leader_from date, leader_to date, tconst string, averagerating double")
    n_days = (days["last"] - days["first"]).days + 1
    levels, origin = n_days.bit_length(), F.lit(days["first"])
    held = history_intervals(deliveries).where((F.col("numvotes") >= min_votes) & F.col("averagerating").isNotNull())
    begin = F.datediff("valid_from", origin)
    end = F.coalesce(F.datediff("valid_to", origin), F.lit(n_days)) - 1
    rank = F.struct((-F.col("averagerating")).alias("rating"), (-F.col("numvotes")).alias("votes"), "tconst")
    best = (
        held.select("tconst", rank.alias("rank"), F.explode(blocks_of(begin, end, levels)).alias("b"))
        .join(bridge, "tconst")
        .groupBy("genero", "b.level", "b.block")
        .agg(F.min("rank").alias("rank"))
    )
    within = F.sequence(F.col("block") * F.expr("shiftleft(1, level)"), (F.col("block") + 1) * F.expr("shiftleft(1, level)") - 1)
    daily = best.select("genero", "rank", F.explode(within).alias("day")).groupBy("genero", "day").agg(F.min("rank").alias("rank"))
    # One row for each genre and day is left. Days of a run differ from their number by the same.
    leader = F.struct("rank.tconst").alias("leader")
    numbered = daily.select("genero", "day", "rank", leader).withColumn(
        "run", F.col("day") - F.row_number().over(Window.partitionBy("genero", "leader").orderBy("day"))
    )
    return numbered.groupBy("genero", "leader", "run").agg(F.min("day").alias("from"), F.max("day").alias("to"), F.min_by(-F.col("rank.rating"), "day").alias("averagerating")).select(
        "genero", F.date_add(origin, F.col("from")).alias("leader_from"), F.date_add(origin, F.col("to")).alias("leader_to"), "leader.tconst", "averagerating"
    )


def genre_leader_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which movie led each genre by delivered rating, and from when to when."""
    bridge = genre_bridge(merged_from_sources(spark, source_dir))
    return leader_periods(delivered(spark, source_dir, RATING_DELIVERIES), bridge)


# --- distinct titles of any period ------------------------------------------------------------

def store_daily_sketches(deliveries: DataFrame, path: str) -> None:
    """Write one sketch of the delivered titles for each day; only days given are replaced."""
    sketches = deliveries.groupBy("deliveryDate").agg(F.hll_sketch_agg("tconst", SKETCH_LOG2).alias("titles"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("deliveryDate").parquet(path)


def titles_in_periods(sketches: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Distinct titles of the periods that end with each day, from the stored sketches alone."""
    number = F.unix_date("deliveryDate")
    # One sketch for each day: the window's rows do not grow with the titles.
    of_period = lambda days: F.hll_union_agg("titles").over(Window.orderBy(number).rangeBetween(1 - days, 0))
    found = F.array(*[F.struct(F.lit(days).alias("days"), F.hll_sketch_estimate(of_period(days)).alias("titles")) for days in periods])
    return sketches.select(F.col("deliveryDate").alias("deliverydate"), found.alias("found")).select("deliverydate", F.inline("found"))


def titles_in_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct titles of the last 7, 30 and 90 days, for each delivery day."""
    path = f"{run_dir(spark, 'sketches')}/titles_by_day"
    store_daily_sketches(delivered(spark, source_dir, RATING_DELIVERIES), path)
    return titles_in_periods(spark.read.parquet(path))


# --- change points ----------------------------------------------------------------------------

def level_starts(ratings: np.ndarray, cost: float = LEVEL_COST) -> list[int]:
    """Where the levels begin that describe a series at least cost.

    A split costs `cost` for each level and the squared distances from the levels' means.
    The best split up to each place follows from the best ones before it.
    """
    n = len(ratings)
    sums, squares = np.concatenate([[0], np.cumsum(ratings)]), np.concatenate([[0], np.cumsum(ratings**2)])
    best, came_from = np.zeros(n + 1), np.zeros(n + 1, dtype=int)
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = best[:end] + spread + cost
        came_from[end] = total.argmin()
        best[end] = total[came_from[end]]
    starts, end = [], n
    while end:
        end = int(came_from[end])
        starts.append(end)
    return starts[::-1]


def change_points(deliveries: DataFrame) -> DataFrame:
    """The days on which a title's delivered rating moved to a new level, with both levels.

    A series that varies by less than one level costs cannot be split, so only the others
    leave the JVM. A title has one rating for each delivery day at most.
    """
    rated = parsed_effective_lines(deliveries).where(F.col("averagerating").between(1, 10))
    series = (
        rated.groupBy("tconst")
        .agg(F.sort_array(F.collect_list(F.struct("deliverydate", "averagerating"))).alias("s"), (F.var_pop("averagerating") * F.count("*")).alias("spread"))
        .where(F.col("spread") > LEVEL_COST * 0.999)
        .select("tconst", F.col("s.deliverydate").alias("days"), F.col("s.averagerating").alias("ratings"))
    )

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for tconst, days, ratings in zip(frame["tconst"], frame["days"], frame["ratings"], strict=True):
                ratings = np.asarray(ratings, dtype=float)
                starts = level_starts(ratings)
                levels = [float(part.mean()) for part in np.split(ratings, starts[1:])]
                rows += [(tconst, days[at], before, after) for at, before, after in zip(starts[1:], levels, levels[1:], strict=False)]
            yield pd.DataFrame(rows, columns=["tconst", "shift_date", "level_before", "level_after"])

    return series.mapInPandas(split, "tconst string, shift_date date, level_before double, level_after double")


def rating_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a title's delivered rating moved to a lasting new level."""
    return change_points(delivered(spark, source_dir, RATING_DELIVERIES))
