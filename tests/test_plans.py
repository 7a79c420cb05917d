"""Physical plans: filters reach the scan, columns are pruned, no Python runs in the
curation path, and top-k limits are applied before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from curated_lake.operators.topk import top_k_per_group
from curated_lake.plans.films import curated_movies, merged_from_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_filter_is_pushed_and_columns_pruned(spark, small_dir):
    plan = _plan(curated_movies(merged_from_sources(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(titleType), EqualTo(titleType,movie)" in plan
    assert "endYear" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_before_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    plan = _plan(top_k_per_group(df, ["g"], [F.desc("v")], 3))
    assert "WindowGroupLimit" in plan and "Partial" in plan
