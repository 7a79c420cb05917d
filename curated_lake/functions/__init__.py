"""Column expressions shared by the jobs."""

from curated_lake.functions.parsing import (
    NO_VALUE,
    is_bad_int_text,
    parse_double,
    parse_int,
    parse_rating,
    primary_genre,
    split_tokens,
    title_key,
)

__all__ = [
    "NO_VALUE",
    "is_bad_int_text",
    "parse_double",
    "parse_int",
    "parse_rating",
    "primary_genre",
    "split_tokens",
    "title_key",
]
