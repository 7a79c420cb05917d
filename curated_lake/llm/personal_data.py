"""Personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Card numbers must pass the Luhn check and bank account numbers the mod-97 check. Words
shortly before a span raise its score, which decides about the kinds that no checksum or
fixed shape confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.llm.common import DOCUMENTS, id_and_text, read_table
from curated_lake.llm.spans import count_of, find_spans, listed

# A match starts where its run of characters starts, or where the last match ended; saying
# so keeps the search linear in long runs. No longer match is lost by possessive repeats.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Countries by the number of characters in their account numbers, blanks not counted.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
# The match is only the country and check digits; group 1 looks ahead over the whole number.
# A number that fails its check so hides none that starts inside it.
IBAN = (
    r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?=("
    + "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())
    + r")(?![A-Za-z0-9]))[A-Z]{2}[0-9]{2}"
)
SOCIAL_SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

OCTET = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"

#: Words that make a kind likelier when they stand within CONTEXT characters before it.
CONTEXT = 48
PAGE_LENGTH = 512
PAGE = rf"(?s).{{1,{PAGE_LENGTH}}}+"
CONTEXT_WORDS = {
    "email": r"(?i)\b(e-?mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(ip|address|host|server|client)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|t[eé]l[eé]phone|tel[eé]fono)\b",
    "iban": r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b",
    "ssn": r"(?i)\b(ssn|social|security)\b",
}
#: Score of a confirmed or proposed span without context, what context adds, and the least
#: score at which a kind outside the fixed ones is reported.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.4}
CONTEXT_BONUS, LEAST_SCORE = 0.2, 0.6


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Luhn check of a text of digits."""
    reverse = F.transform(F.split(F.reverse(number), ""), lambda c: c.cast("int"))
    doubled = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """ISO 7064 mod-97 check of an account number in capitals, blanks allowed."""
    compact = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda rest, v: F.when(v > 9, rest * 100 + v).otherwise(rest * 10 + v) % 97) == 1


def find_accounts(text: Column) -> Column:
    """Bank account numbers of their country's length that pass the mod-97 check."""
    whole = F.transform(find_spans(text, IBAN, 1), lambda s: F.struct(
        s["start"].alias("start"), (s["start"] + F.length(s["part"])).alias("end"), s["part"].alias("found")))
    return F.filter(whole, lambda s: passes_mod_97(s["found"]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in each text: `id, known, spans`, ordered by kind, then position.

    `known` holds emails, IP addresses, cards and phone numbers, whatever their score;
    `spans` adds bank accounts and social security numbers that score enough. Every row
    gives one row, with empty arrays for a null or empty text.
    """
    text = F.col("text")
    length = lambda s: F.length(digits(s["found"]))
    proposed = {
        "email": find_spans(text, EMAIL),
        "ip": F.filter(find_spans(text, IP), lambda s: s["found"].rlike(OCTET)),
        "card": F.filter(find_spans(text, CARD), lambda s: F.when(length(s).between(16, 19), passes_luhn(digits(s["found"]))).otherwise(F.lit(False))),
        "phone": F.filter(find_spans(text, PHONE), lambda s: length(s).between(8, 15)),
        "iban": find_accounts(text),
        "ssn": find_spans(text, SOCIAL_SECURITY),
    }
    found = id_and_text(docs, id_col, text_col).select("id", "text", *[spans.alias(kind) for kind, spans in proposed.items()])
    # Context is read from pages, since finding a place in a whole text means reading up to it.
    any_found = F.greatest(*[F.size(kind) for kind in proposed]) > 0
    found = found.withColumn("pages", F.when(any_found, F.regexp_extract_all("text", F.lit(PAGE), F.lit(0))))

    def scored(rank: int, kind: str) -> Column:
        def score(s: Column) -> Column:
            page, place = F.floor(s["start"] / PAGE_LENGTH).cast("int"), s["start"] % PAGE_LENGTH
            before = F.concat(F.right(F.coalesce(F.get("pages", page - 1), F.lit("")), F.lit(CONTEXT)), F.left(F.get("pages", page), place))
            return F.lit(SCORES[kind]) + F.when(F.right(before, F.lit(CONTEXT)).rlike(CONTEXT_WORDS[kind]), F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))

        return F.transform(F.col(kind), lambda s: F.struct(
            F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), score(s).alias("score")))

    ranks = {kind: rank for rank, kind in enumerate(proposed)}
    known = F.array_sort(F.concat(*[scored(ranks[kind], kind) for kind in ("email", "ip", "card", "phone")]))
    added = F.filter(F.concat(scored(ranks["iban"], "iban"), scored(ranks["ssn"], "ssn")), lambda s: s["score"] >= LEAST_SCORE)
    return found.select("id", known.alias("known"), added.alias("added")).select("id", "known", F.array_sort(F.concat("known", "added")).alias("spans"))


def personal_data_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the fixed kinds, all spans."""
    found = find_personal_data(read_table(spark, source_dir, DOCUMENTS))
    return found.select(
        F.col("id").alias("doc_id"),
        *[count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
