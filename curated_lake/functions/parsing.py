"""Parsing rules for delivered text fields.

Every source field arrives as text. These expressions turn it into typed values the same
way in every job, without Python UDFs, so they stay inside whole-stage code generation and
give the same result whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sources' "no value" marker: a backslash followed by a capital N. It is text, not null.
NO_VALUE = "\\N"

# A plain decimal number with an optional sign, fraction and exponent, e.g. 1999, 1999.0, -1,
# .5, allowing white space around it.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The same, or a word for a special double value (NaN, inf, infinity) in any case.
_DOUBLE = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i)nan|(?i)[+-]?(inf|infinity))\s*$"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Text to a 32-bit integer: white space ignored, read as a decimal, truncated toward zero.

    Null for null, the no-value marker, NaN, anything that is not a number, and values whose
    truncation falls outside the 32-bit range. So `1999.0` gives 1999, `12.7` gives 12,
    ` 95` gives 95, and `unknown` or `99999999999` give null. The pattern check runs first,
    so words Spark's cast would accept (such as `7d`) stay null; the cast itself ignores
    the surrounding white space.
    """
    c = _col(c)
    d = F.when(c.rlike(_NUMBER), c.try_cast("double"))
    in_range = (d > F.lit(float(_INT_MIN) - 1.0)) & (d < F.lit(float(_INT_MAX) + 1.0))
    return F.when(in_range, d.cast("int"))


def parse_double(c: Column | str) -> Column:
    """Text to a double: `NaN` reads as NaN, infinities as infinities, anything else
    that is not a decimal number (such as `7,3` or the no-value marker) as null."""
    c = _col(c)
    return F.when(c.rlike(_DOUBLE), c.try_cast("double"))


def parse_rating(c: Column | str) -> Column:
    """Text to a double as parse_double, with NaN read as null, for delivered ratings."""
    d = parse_double(c)
    return F.when(~F.isnan(d), d)


def is_bad_int_text(c: Column | str) -> Column:
    """True when a field holds text that is neither null, the marker, nor an integer."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(NO_VALUE)) & parse_int(c).isNull()


def primary_genre(genres: Column | str) -> Column:
    """The first listed genre: the text before the first comma, or all of it."""
    return F.substring_index(_col(genres), ",", 1)


def split_tokens(c: Column | str, sep: str = ",") -> Column:
    """Split on every occurrence of a literal separator, keeping empty tokens, no trimming."""
    import re

    return F.split(_col(c), re.escape(sep), -1)


def title_key(c: Column | str) -> Column:
    """A title for matching: Unicode NFC, case-folded, outer white space removed and inner
    runs of white space made one space. Spark has no built-in Unicode normalisation or
    case folding, so this runs as an Arrow-batched pandas UDF."""
    from curated_lake.functions.titles import normalised_title

    return normalised_title(_col(c))
