"""Distribution profiles: the eight-statistic description and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The statistics of a profile, in their report order.
PROFILE_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def describe(df: DataFrame, column: str, by: list[str] | None = None, label: str = "statistic") -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of a numeric column.

    One row per statistic (and per group of `by`), values as doubles. Quartiles are exact:
    position p*(n-1) over the sorted values, interpolated linearly. Spark's `percentile`
    aggregates partially into a value-to-count map, so its memory grows with the number of
    distinct values, not rows; it suits discrete measures such as minutes. For continuous
    measures use `approx_quantiles`. Undefined statistics are null; count is 0 on no rows.
    """
    by = by or []
    x = F.col(column).cast("double")
    stats = df.groupBy(*by).agg(
        F.count(x).cast("double").alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(x).alias("max"),
    )
    values = [
        F.col("count"),
        F.col("mean"),
        F.col("std"),
        F.col("min"),
        F.col("_q")[0],
        F.col("_q")[1],
        F.col("_q")[2],
        F.col("max"),
    ]
    rows = F.array(
        *[F.struct(F.lit(name).alias(label), v.cast("double").alias(column)) for name, v in zip(PROFILE_STATISTICS, values)]
    )
    return stats.select(*by, F.inline(rows))


def approx_quantiles(df: DataFrame, column: str, fractions: list[float], rank_error: float) -> DataFrame:
    """Approximate quantiles whose rank lies within rank_error * n of the exact rank.

    Uses Spark's mergeable quantile summaries: each task builds a summary of bounded size,
    and summaries merge without gathering the values, so memory does not grow with n.
    Returned values are values present in the input. One row per fraction.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    q = df.agg(F.percentile_approx(column, fractions, accuracy).alias("_q"))
    rows = F.array(*[F.struct(F.lit(p).alias("fraction"), F.col("_q")[i].alias(column)) for i, p in enumerate(fractions)])
    return q.select(F.inline(rows))
