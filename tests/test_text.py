"""Cleaning rules on single values, including inputs the rules must survive."""

import re

import pytest
from pyspark.sql import functions as F

from nosewise.functions import text as T


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("4.07", 4.07), ("4", 4.0), ("0", 0.0), (" 4.1 ", 4.1), ("6.5", None), ("excellent", None),
    ("N/A", None), (None, None), ("-0.5", None), ("1e0", 1.0),
])
def test_rating(spark, raw, expected):
    assert one(spark, T.parse_rating, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("15,234", 15234), ("500", 500), ("", None), (None, None), ("1201.0", 12010), ("1.5", 15), ("3.2k", None),
])
def test_plain_count(spark, raw, expected):
    assert one(spark, T.parse_plain_count, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("968", 968), ("10.5k", 10500), ("32.3k", 32299), ("1,201.0", 1201), (" 1.0K ", 1000), ("k", None),
    ("n/a", None), (None, None), ("12abc", None),
])
def test_display_count(spark, raw, expected):
    assert one(spark, T.parse_display_count, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2015", 2015), ("1800", None), ("2099", None), (None, None), ("2015.0", None), (" 1999 ", 1999),
])
def test_year(spark, raw, expected):
    assert one(spark, T.parse_year, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("GBP 76.50", 76.5), ("AED 345.00", 345.0), ("£89.99", 89.99), ("no price", None), (None, None),
    ("$1,234.50", 1234.5), ("US$99.00", 99.0), ("AED 1,245.00", 1245.0), ("-$5.00", 5.0),
])
def test_price(spark, raw, expected):
    assert one(spark, T.parse_price, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Sauvage 100ml", 100.0), ("no size", 100.0), (None, 100.0), ("3.4 fl oz", 100.5), ("1.7 oz", 100.0),
    ("1.7 fl oz", 50.3), ("2 ml", 100.0), ("1.7 oz (50 ml)", 50.0), ("3.4 Fl. Oz", 100.5), ("600ml", 100.0),
])
def test_bottle_size(spark, raw, expected):
    assert one(spark, T.parse_bottle_ml, raw) == expected


@pytest.mark.parametrize("raw,expected", [("4.5 out of 5 stars", 4.5), (None, None), ("great", None)])
def test_stars(spark, raw, expected):
    assert one(spark, T.parse_stars, raw) == expected


@pytest.mark.parametrize("ppm,band", [
    (0.15, "budget"), (0.45, "affordable"), (3.5, "luxury"), (7.0, "ultra_luxury"), (None, "unknown"),
    (0.30, "affordable"), (999.0, "unknown"), (-1.0, "unknown"), (1.0, "premium"),
])
def test_price_band(spark, ppm, band):
    assert one(spark, T.price_band, ppm, "double") == band


def test_unit_price(spark):
    df = spark.createDataFrame([(100.0, 100.0), (100.0, 0.0), (None, 100.0)], "p double, s double")
    assert [r[0] for r in df.select(T.unit_price("p", "s")).collect()] == [1.0, None, None]


def test_fill_currency(spark):
    df = spark.createDataFrame(
        [("", "USA"), ("nan", "UAE"), (None, "UK"), ("GBP", "UK"), (" ", "UAE"), ("NaN", "USA")], "c string, k string")
    assert [r[0] for r in df.select(T.fill_currency("c", "k")).collect()] == ["USD", "AED", None, "GBP", "AED", "USD"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (23.125,)], "v double")
    assert [r[0] for r in df.select(T.round_half_even("v", 0)).collect()][:3] == [2.0, 4.0, -2.0]


def test_listing_texts_keep_a_space_for_each_sign(spark):
    # Made-up listings: ASCII and other signs, and both apostrophes.
    texts = ["L'Homme’s \"Oud\" (100\u00a0ml) – $5.00/Oz\t№5", "ÉLAN & Co_\\^`|~ 😀x", "", None]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    plain = lambda t: None if t is None else re.sub(r"[^a-z0-9\s]", " ", re.sub("['’]", "", t.lower()), flags=re.ASCII)
    assert [r.t for r in made.select("i", T.normalize_listing_text("t").alias("t")).orderBy("i").collect()] == [plain(t) for t in texts]
    plan = made.select(T.normalize_listing_text("t").alias("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
