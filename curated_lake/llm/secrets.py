"""Secret scan: known shapes of credentials, and unknown strings of high entropy.

Strings that could be keys are scored by the Shannon entropy of a window that slides over
them. The counts of the window's characters are updated for the one character that enters
and the one that leaves. Each character class and length has its own threshold, and an allow
list suppresses strings known to be harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.llm.common import DOCUMENTS, id_and_text, read_table
from curated_lake.llm.spans import count_of, find_spans, listed, named, running, tagged

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"

#: A whole run of key characters, at least 20.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20

#: Patterns of the character classes, the first that fits counts, and per least length the
#: entropy in bits per character that all but about 4 in 1000 random keys of the class reach
#: in some window. Longer keys have more windows, so their best one reaches more.
LENGTHS = (20, 22, 24, 28, 32, 40)
BITS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", (2.80, 2.90, 2.94, 3.04, 3.10, 3.20)),
    (r"^([^A-Z0-9]+|[^a-z0-9]+)$", (3.13, 3.22, 3.28, 3.38, 3.44, 3.54)),
    (r"^([^A-Z]+|[^a-z]+)$", (3.32, 3.40, 3.44, 3.54, 3.62, 3.72)),
    (r"^[^0-9]+$", (3.52, 3.58, 3.62, 3.68, 3.78, 3.88)),
    (r"", (3.58, 3.64, 3.68, 3.78, 3.82, 3.92)),
)

#: Strings that are random by design and secret to nobody, or only placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"(?i)0123456789|abcdefghij",
    r"^[0-9+/_=-]+$",  # numbers, dates and rules, which are no keys
)


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any `window` characters of an ASCII text.

    A text shorter than the window has entropy 0.
    """
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    entering = F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(-1), window), codes).alias("old"))
    weight = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def slide(state: Column, step: Column) -> Column:
        new, old, counts = step["new"], step["old"], state["counts"]
        left = F.when(old >= 0, F.get(counts, old)).otherwise(F.lit(0))
        entered = F.get(counts, new) - (new == old).cast("int")
        total = state["total"] - F.when(old >= 0, weight(left) - weight(left - 1)).otherwise(F.lit(0.0)) + weight(entered + 1) - weight(entered)
        bits = F.log2(F.lit(float(window))) - total / window
        return F.struct(
            F.transform(counts, lambda n, code: n + (code == new).cast("int") - (code == old).cast("int")).alias("counts"),
            total.alias("total"),
            (state["seen"] + 1).alias("seen"),
            F.when(state["seen"] + 1 >= window, F.greatest(state["peak"], bits)).otherwise(state["peak"]).alias("peak"),
        )

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("seen"), F.lit(0.0).alias("peak"))
    return F.aggregate(F.slice(entering, 1, F.length(text)), start, slide, lambda state: state["peak"])


def is_random(text: Column) -> Column:
    """Whether a candidate's entropy passes the threshold of its character class and length."""
    threshold = F.lit(None).cast("double")
    for pattern, bits in reversed(BITS):
        bound = F.lit(bits[0])
        for length, more in zip(LENGTHS[1:], bits[1:], strict=True):
            bound = F.when(F.length(text) >= length, F.lit(more)).otherwise(bound)
        threshold = F.when(text.rlike(pattern), bound).otherwise(threshold)
    return peak_entropy(text) >= threshold


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets in each text: `id, known, spans`, both arrays ordered by position.

    `known` holds the spans of kinds `assign`, `access` and `hex`; `spans` adds strings of
    kind `entropy` that lie outside them. The allow list applies to the latter alone. Every
    row gives one row, with empty arrays for a null or empty text.
    """
    text = F.col("text")
    known = F.array_sort(F.concat(
        tagged(F.filter(find_spans(text, ASSIGNMENT, 2), lambda s: F.length(s["part"]) >= 6), 0, "assign"),
        tagged(find_spans(text, ACCESS_KEY), 1, "access"),
        tagged(find_spans(text, HEX_KEY), 2, "hex"),
    ), by_position)
    found = id_and_text(docs, id_col, text_col).select("id", known.alias("known"), find_spans(text, CANDIDATE).alias("candidates"))

    def unknown(s: Column) -> Column:
        harmless = F.lit(False)
        for pattern in allowed:
            harmless = harmless | s["found"].rlike(pattern)
        return F.when(~harmless, is_random(s["found"])).otherwise(F.lit(False))

    extra = tagged(F.filter(outside(F.col("candidates"), F.col("known")), unknown), 3, "entropy")
    return found.select("id", "known", F.array_sort(F.concat("known", extra), by_position).alias("spans"))


def outside(spans: Column, known: Column) -> Column:
    """The spans that overlap no known one.

    In the order of their starts, a span is free if all known ones before it have ended and
    the next known one starts after it.
    """
    place = lambda s, is_span: F.struct(s["start"].alias("start"), F.lit(is_span).alias("is_span"), s["end"].alias("end"), (s["found"] if is_span else F.lit("")).alias("found"))
    both = F.array_sort(F.concat(F.transform(known, lambda s: place(s, False)), F.transform(spans, lambda s: place(s, True))))

    def free(both: Column) -> Column:
        ended = running(F.transform(both, lambda s: F.when(s["is_span"], 0).otherwise(s["end"])), F.greatest)
        next_start = F.reverse(running(F.reverse(F.transform(both, lambda s: F.when(~s["is_span"], s["start"]))), F.least))
        around = F.zip_with(ended, next_start, lambda end, start: F.struct(end.alias("ended"), start.alias("next_start")))
        judged = F.zip_with(both, around, lambda s, a: F.struct(
            s.alias("span"), (s["is_span"] & (a["ended"] <= s["start"]) & (F.coalesce(a["next_start"], s["end"]) >= s["end"])).alias("free")))
        return F.transform(F.filter(judged, lambda j: j["free"]), lambda j: j["span"])

    return F.when((F.size(spans) > 0) & (F.size(known) > 0), named(both, free)).otherwise(F.transform(spans, lambda s: place(s, True)))


def by_position(a: Column, b: Column) -> Column:
    return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"])


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the known ones, and all spans."""
    found = find_secrets(read_table(spark, source_dir, DOCUMENTS))
    return found.select(
        F.col("id").alias("doc_id"),
        count_of(F.col("known"), "assign").alias("n_assign"),
        count_of(F.col("known"), "access").alias("n_access"),
        count_of(F.col("known"), "hex").alias("n_hex"),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
