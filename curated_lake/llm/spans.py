"""Positions of pattern matches in texts, as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,found:string,part:string>"


def find_spans(text: Column, pattern: str, part: int = 0) -> Column:
    """Leftmost, non-overlapping matches of a Java pattern as `array<SPAN>`.

    `start` and `end` count characters, `end` is exclusive, `found` is the match and
    `part` the given group of it. The gaps between matches give their positions.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(part)).alias("part"),
    )

    def placed(pieces: Column) -> Column:
        ends = running(F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["found"]), F.lit(0))), lambda a, b: a + b)
        spans = F.zip_with(pieces, ends, lambda p, end: F.struct(
            (end - F.length(p["found"])).alias("start"), end.alias("end"), p["found"].alias("found"), p["part"].alias("part")))
        # The last gap follows the last match and has none of its own.
        return F.slice(spans, 1, F.size(spans) - 1)

    return F.when(text.rlike(pattern), named(pieces, placed)).otherwise(no_spans())


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative `combine`, such as a sum or maximum.

    Each step combines every total with the one twice as far before it as in the step
    before, so n values take about log2(n) passes.
    """
    def widen(totals: Column, reach: Column) -> Column:
        further = F.transform(totals, lambda x, i: F.when(i >= reach, combine(F.get(totals, i - reach), x)).otherwise(x))
        return F.when(reach < F.size(totals), further).otherwise(totals)

    return F.aggregate(F.array(*[F.lit(1 << n) for n in range(31)]), values, widen)


def no_spans() -> Column:
    return F.expr(f"cast(array() as array<{SPAN}>)")


def tagged(spans: Column, rank: int, kind: str) -> Column:
    """Spans as `struct<rank,start,end,kind>`, ready to be put in order."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
    ))


def listed(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
