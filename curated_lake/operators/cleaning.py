"""Column-name normalisation, schema checks and incomplete-row removal."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaError(ValueError):
    """A source lacks a required column, or two of its columns match one name."""


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping values and column order.

    Two names that become equal would make later references ambiguous, so they are an
    error here rather than a silent merge.
    """
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise SchemaError(f"columns {seen[low]!r} and {original!r} both lower-case to {low!r}")
        seen[low] = original
    return df.toDF(*lowered)


def column_positions(columns: list[str], expected: Iterable[str]) -> list[tuple[str, list[int]]]:
    """For each expected name, the 1-based positions of columns matching it, ignoring case."""
    lowered = [c.lower() for c in columns]
    return [(name, [i + 1 for i, c in enumerate(lowered) if c == name.lower()]) for name in expected]


def require_columns(df: DataFrame, expected: Iterable[str], source: str = "input") -> None:
    """Fail when an expected column is missing or matched by two columns, ignoring case."""
    for name, positions in column_positions(df.columns, expected):
        if not positions:
            raise SchemaError(f"{source}: required column {name!r} is missing")
        if len(positions) > 1:
            raise SchemaError(f"{source}: column {name!r} is ambiguous (positions {positions})")


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows where any required column is null, or NaN for floating-point columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    return df.where(cond)
