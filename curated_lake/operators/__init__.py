"""Reusable DataFrame operators, parameterised by column names."""

from curated_lake.operators.cleaning import drop_incomplete, lowercase_columns, require_columns
from curated_lake.operators.latest import latest_by_key
from curated_lake.operators.multivalue import explode_distinct
from curated_lake.operators.profile import (
    PROFILE_STATISTICS,
    approx_quantiles,
    describe,
)
from curated_lake.operators.topk import top_k_per_group

__all__ = [
    "PROFILE_STATISTICS",
    "approx_quantiles",
    "describe",
    "drop_incomplete",
    "explode_distinct",
    "latest_by_key",
    "lowercase_columns",
    "require_columns",
    "top_k_per_group",
]
