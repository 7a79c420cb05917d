"""The parsing rules on hand-made texts, including odd ones."""

from __future__ import annotations

import math

from curated_lake.functions.parsing import is_bad_int_text, parse_double, parse_int, parse_rating, primary_genre, split_tokens, title_key


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_parse_int(spark):
    cases = {
        "1999": 1999, "1999.0": 1999, " 95": 95, "95 ": 95, "12.7": 12, "-12.7": -12, "+7": 7, ".5": 0,
        "1e2": 100, "\\N": None, "NaN": None, "unknown": None, "7d": None, "": None, "99999999999": None,
        "2147483647": 2147483647, "-2147483648": -2147483648, "2147483648": None, "1,5": None,
    }
    got = dict(_one_column(spark, list(cases)).select("t", parse_int("t").alias("v")).collect())
    assert got == cases
    assert _one_column(spark, [None]).select(parse_int("t")).first()[0] is None


def test_parse_double_and_rating(spark):
    rows = _one_column(spark, ["7.3", "7,3", "NaN", "\\N", " 8.0 ", "x", "-inf"]).select(
        "t", parse_double("t").alias("d"), parse_rating("t").alias("r")
    ).collect()
    got = {r["t"]: (r["d"], r["r"]) for r in rows}
    assert got["7.3"] == (7.3, 7.3)
    assert got["7,3"] == (None, None)
    assert math.isnan(got["NaN"][0]) and got["NaN"][1] is None
    assert got["\\N"] == (None, None)
    assert got[" 8.0 "] == (8.0, 8.0)
    assert got["x"] == (None, None)
    assert got["-inf"][0] == float("-inf")


def test_bad_int_text(spark):
    rows = _one_column(spark, ["\\N", None, "unknown", "1999.0", " 95", "99999999999"]).select("t", is_bad_int_text("t").alias("b")).collect()
    assert {r["t"]: r["b"] for r in rows} == {"\\N": False, None: False, "unknown": True, "1999.0": False, " 95": False, "99999999999": True}


def test_genre_helpers(spark):
    df = _one_column(spark, ["Action,Drama", "Drama", "", "Action,", "\\N", None, "Comedy,Comedy"])
    rows = {r["t"]: (r["p"], r["s"]) for r in df.select("t", primary_genre("t").alias("p"), split_tokens("t").alias("s")).collect()}
    assert rows["Action,Drama"] == ("Action", ["Action", "Drama"])
    assert rows[""] == ("", [""])
    assert rows["Action,"] == ("Action", ["Action", ""])
    assert rows["\\N"] == ("\\N", ["\\N"])
    assert rows[None] == (None, None)
    assert rows["Comedy,Comedy"] == ("Comedy", ["Comedy", "Comedy"])


def test_title_key(spark):
    decomposed = "Café  Noir"
    df = _one_column(spark, [" Night  Road", "night road", decomposed, "Café noir", "STRASSE", "straße", None])
    keys = {r["t"]: r["k"] for r in df.select("t", title_key("t").alias("k")).collect()}
    assert keys[" Night  Road"] == keys["night road"] == "night road"
    assert keys[decomposed] == keys["Café noir"] == "café noir"
    assert keys["STRASSE"] == keys["straße"] == "strasse"
    assert keys[None] is None


def test_parse_same_without_ansi(spark):
    values = ["1999.0", "unknown", "99999999999", "7,3", "NaN"]
    expected = [str(r) for r in _one_column(spark, values).select(parse_int("t"), parse_double("t")).collect()]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [str(r) for r in _one_column(spark, values).select(parse_int("t"), parse_double("t")).collect()] == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
