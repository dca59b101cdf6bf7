"""The rate cache: flattening it, and deriving daily EUR rates from stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosewise.functions import text as T

# Dirham per US dollar (the dirham's fixed peg).
AED_PER_USD = 3.6725
# Currencies kept in the rate cache.
CACHE_CURRENCIES = ["EUR", "USD", "GBP", "AED"]

# Shape of a reference-rate feed: Cube > Cube[@time] > Cube[@currency][@rate].
FEED_SCHEMA = "Cube STRUCT<Cube: ARRAY<STRUCT<_time: STRING, Cube: ARRAY<STRUCT<_currency: STRING, _rate: STRING>>>>>"


def history_rows(fx_rates: DataFrame) -> DataFrame:
    """One row per cache date and currency: rate_date, currency, rate_to_eur."""
    return fx_rates.select("rate_date", F.explode("rates").alias("currency", "rate_to_eur"))


def derive_rates(feeds: DataFrame) -> DataFrame:
    """Daily rate maps (rate_date, rates) derived from stored central-bank feeds.

    Bodies that do not parse as a feed with a dated Cube give nothing (permissive
    parsing never fails the job). Rates are filed under the fetch date; each EUR→X
    quote q gives X at 1/q, AED comes from the USD quote and the peg, EUR is 1.
    """
    parsed = feeds.select("fetch_date", F.from_xml("xml", FEED_SCHEMA, {"mode": "PERMISSIVE"}).alias("x"))
    dated = parsed.select(
        "fetch_date",
        F.get(F.filter(F.col("x.Cube.Cube"), lambda c: c["_time"].isNotNull()), 0).alias("day"),
    ).where(F.col("day").isNotNull())
    quotes = dated.select("fetch_date", F.explode_outer("day.Cube").alias("q")).select(
        "fetch_date", F.col("q._currency").alias("currency"), T.parse_float(F.col("q._rate")).alias("quote")
    )
    valid = quotes.where(F.col("quote") > 0)
    inverted = valid.select("fetch_date", "currency", T.round_half_even(F.lit(1.0) / F.col("quote"), 6).alias("rate"))
    aed = valid.where(F.col("currency") == "USD").select(
        "fetch_date", F.lit("AED").alias("currency"),
        T.round_half_even(F.lit(1.0) / (F.lit(AED_PER_USD) * F.col("quote")), 6).alias("rate"),
    )
    eur = dated.select("fetch_date", F.lit("EUR").alias("currency"), F.lit(1.0).alias("rate"))
    rows = inverted.where(F.col("currency").isin(*CACHE_CURRENCIES) & (F.col("currency") != "EUR")) \
        .unionByName(aed).unionByName(eur).distinct()
    # A date fetched twice with different quotes keeps, per currency, the larger rate (deterministic).
    per = rows.groupBy("fetch_date", "currency").agg(F.max("rate").alias("rate"))
    return per.groupBy(F.col("fetch_date").alias("rate_date")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("currency", "rate")))).alias("rates")
    )


def upsert_rate_days(cache: DataFrame, derived: DataFrame) -> DataFrame:
    """The cache without the derived dates, plus the derived dates."""
    kept = cache.join(derived.select("rate_date"), "rate_date", "left_anti")
    return kept.select("rate_date", F.col("rates").cast("map<string,double>").alias("rates")).unionByName(derived)
