"""List-valued columns to bridge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curated_lake.functions.parsing import split_tokens


def explode_distinct(df: DataFrame, key: str, list_col: str, out: str, sep: str = ",") -> DataFrame:
    """Distinct (key, token) pairs from a delimited list column.

    Tokens are split on every separator with no trimming, so empty tokens stay; a null list
    gives no row. The distinct aggregates partially on each map task first, so repeated
    tokens and repeated rows collapse before the shuffle.
    """
    return df.select(key, F.explode(split_tokens(list_col, sep)).alias(out)).distinct()
