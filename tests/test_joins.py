"""As-of FX lookup, EUR conversion, market pairs, the merge and rate derivation."""

import datetime as dt

from pyspark.sql import functions as F

from nosewise.operators import analytics as A
from nosewise.operators import joins as J
from nosewise.sources import fx as FX


def _cache(spark, rows):
    return spark.createDataFrame(rows, "rate_date date, rates map<string,double>")


def test_as_of_tiers(spark):
    cache = _cache(spark, [
        (dt.date(2026, 5, 5), {"EUR": 1.0, "USD": 0.9}),
        (dt.date(2026, 5, 7), {"EUR": 1.0, "GBP": 1.2}),
    ])
    dates = spark.createDataFrame(
        [(dt.date(2026, 5, 6),), (dt.date(2026, 6, 1),), (dt.date(2026, 4, 12),), (dt.date(2026, 5, 7),)], "scrape_date date")
    got = {r["scrape_date"]: r for r in J.as_of_rates(dates, cache).collect()}
    assert got[dt.date(2026, 5, 6)]["rate_date"] == dt.date(2026, 5, 5)
    assert got[dt.date(2026, 5, 6)]["rate_source"] == "earlier"
    # A whole day's map is chosen: USD is absent on 05-07 and is not borrowed from 05-05.
    assert got[dt.date(2026, 6, 1)]["rates"] == {"EUR": 1.0, "GBP": 1.2}
    assert got[dt.date(2026, 4, 12)]["rate_source"] == "fallback"
    assert got[dt.date(2026, 4, 12)]["rates"]["USD"] == 0.853
    assert got[dt.date(2026, 5, 7)]["rate_source"] == "same_day"


def test_convert_to_eur(spark):
    rates = {"GBP": 1.17, "AED": 0.25, "EUR": 1.0, "USD": 0.0}
    df = spark.createDataFrame(
        [(100.0, "GBP"), (400.0, "AED"), (50.0, "eur "), (10.0, "XYZ"), (None, "GBP"), (10.0, "USD"), (10.0, None)],
        "p double, c string")
    m = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(v))])
    got = [r[0] for r in df.select(J.convert_to_eur(F.col("p"), F.col("c"), m)).collect()]
    assert got == [117.0, 100.0, 50.0, None, None, None, None]


def test_market_pairs_pick_earliest_then_cheapest(spark):
    rows = spark.createDataFrame([
        (dt.date(2026, 2, 2), "USA", "A", "B", 120.0),
        (dt.date(2026, 2, 1), "USA", "A", "B", 130.0),
        (dt.date(2026, 2, 1), "USA", "A", "B", 125.0),
        (dt.date(2026, 2, 3), "UAE", "A", "B", 90.0),
        (dt.date(2026, 2, 1), "UAE", "A", "B", None),
        (dt.date(2026, 2, 1), "USA", "C", "D", 10.0),
    ], "scrape_date date, country string, name string, brand string, price_eur double")
    got = J.market_pairs(rows).collect()
    assert [(r.name, r.price_eur_usa, r.price_eur_uae) for r in got] == [("A", 125.0, 90.0)]
    latest = J.market_pairs(rows, pick="latest").collect()
    assert [(r.name, r.price_eur_usa, r.price_eur_uae) for r in latest] == [("A", 120.0, 90.0)]


def test_arbitrage_golden_row(spark):
    rows = spark.createDataFrame([
        (dt.date(2026, 2, 1), "USA", "P", "B", 113.78), (dt.date(2026, 2, 1), "UAE", "P", "B", 90.66),
        (dt.date(2026, 2, 1), "USA", "Q", "B", 100.0), (dt.date(2026, 2, 1), "UAE", "Q", "B", 90.0),
    ], "scrape_date date, country string, name string, brand string, price_eur double")
    got = A.market_arbitrage(rows).collect()
    assert [(r.name, r.abs_gap_eur, r.abs_gap_pct, r.cheaper_in) for r in got] == [("P", 23.12, 25.5, "UAE")]


def test_merge_keeps_every_offer(spark):
    offers = spark.createDataFrame([
        (dt.date(2026, 1, 1), "A", "B", None, "USA"), (dt.date(2026, 1, 1), "A", "b", "x", "UAE"),
        (dt.date(2026, 1, 1), None, "B", "y", "USA"),
    ], "scrape_date date, name string, brand string, category string, country string")
    for c in J.OFFER_VALUE_COLUMNS[1:]:
        offers = offers.withColumn(c, F.lit(None).cast("string"))
    profiles = spark.createDataFrame([
        (dt.date(2026, 1, 1), "A", "B", "designer", 4.0), (dt.date(2026, 1, 1), "A", "B", "designer", 4.5),
        (dt.date(2026, 1, 1), None, "B", "niche", 3.0),
    ], "scrape_date date, name string, brand string, category string, rating double")
    for c in J.PROFILE_VALUE_COLUMNS:
        if c != "rating":
            profiles = profiles.withColumn(c, F.lit(None).cast("string"))
    got = J.merge_offers_profiles(offers, profiles).collect()
    # The repeated profile key repeats the USA offer; case matters and NULL never matches.
    assert len(got) == 4
    assert sorted((r.brand, r.category, r.rating) for r in got if r.name == "A") == [
        ("B", "designer", 4.0), ("B", "designer", 4.5), ("b", "x", None)]


def test_derive_rates_from_feed(spark):
    # Made-up feed bodies for the test: one good, one truncated, one not XML at all.
    good = ("<?xml version='1.0'?><E xmlns='urn:x'><Cube><Cube time='2026-04-13'>"
            "<Cube currency='USD' rate='1.1684'/><Cube currency='JPY' rate='160.0'/>"
            "<Cube currency='GBP' rate='0.8621'/></Cube></Cube></E>")
    feeds = spark.createDataFrame([
        (dt.date(2026, 4, 14), good), (dt.date(2026, 4, 15), good[:120]), (dt.date(2026, 4, 16), "<html>down</html>"),
        (dt.date(2026, 4, 17), None),
    ], "fetch_date date, xml string")
    got = {r.rate_date: r.rates for r in FX.derive_rates(feeds).collect()}
    assert list(got) == [dt.date(2026, 4, 14)]
    assert got[dt.date(2026, 4, 14)] == {"AED": 0.233049, "EUR": 1.0, "GBP": 1.159958, "USD": 0.855871}
