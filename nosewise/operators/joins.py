"""Joins: the as-of FX lookup, the offer/profile merge, market pairs and missing products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nosewise.functions import text as T

# Rates (EUR per unit) used when no cached day is on or before a scrape date.
FALLBACK_RATES = {"EUR": 1.00, "USD": 0.853, "GBP": 1.160, "AED": 0.232}


def _fallback_map(rates: dict) -> F.Column:
    return F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))])


def as_of_rates(dates: DataFrame, fx_rates: DataFrame, fallback: dict | None = None) -> DataFrame:
    """Backward as-of lookup of the rate cache for each date of `dates`.

    A date takes the whole map of its own cache day, else of the latest earlier
    day however old, else the fallback map. The lookup runs on the distinct dates
    only (one row per calendar day), by ordering dates and cache days together and
    carrying the last cache day forward; its size is bounded by the calendar, not
    by the number of snapshot rows.

    Returns scrape_date, rates, rate_source ('same_day', 'earlier', 'fallback'), rate_date.
    """
    fallback = fallback or FALLBACK_RATES
    wanted = dates.select(F.col("scrape_date").alias("d")).where("d IS NOT NULL").distinct()
    wanted = wanted.select("d", F.lit(1).alias("kind"), F.lit(None).cast(
        "struct<rate_date:date,rates:map<string,double>>").alias("entry"))
    cache = fx_rates.select(
        F.col("rate_date").alias("d"),
        F.lit(0).alias("kind"),
        F.struct(F.col("rate_date"), F.col("rates").cast("map<string,double>").alias("rates")).alias("entry"),
    )
    # One ordered pass over calendar days; cache rows sort before dates of the same day.
    w = Window.orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = wanted.unionByName(cache).withColumn("chosen", F.last("entry", ignorenulls=True).over(w))
    out = carried.where("kind = 1").select(
        F.col("d").alias("scrape_date"),
        F.coalesce(F.col("chosen.rates"), _fallback_map(fallback)).alias("rates"),
        F.when(F.col("chosen.rate_date") == F.col("d"), "same_day")
        .when(F.col("chosen").isNotNull(), "earlier")
        .otherwise("fallback")
        .alias("rate_source"),
        F.col("chosen.rate_date").alias("rate_date"),
    )
    return out


def attach_fx(df: DataFrame, fx_rates: DataFrame, date_col: str = "scrape_date") -> DataFrame:
    """Add `_rates`, the as-of rate map of each row's date.

    The lookup table has one row per distinct date, so it is broadcast: its size is
    bounded by the number of calendar days in the data, never by row counts.
    """
    lookup = as_of_rates(df.select(F.col(date_col).alias("scrape_date")), fx_rates)
    lookup = lookup.select(F.col("scrape_date").alias("_fx_date"), F.col("rates").alias("_rates"))
    return df.join(F.broadcast(lookup), F.col(date_col) == F.col("_fx_date"), "left").drop("_fx_date")


def convert_to_eur(price, currency, rates) -> F.Column:
    """price × the rate of the trimmed, upper-cased currency, at 2 places; NULL if no or zero rate."""
    rate = F.try_element_at(rates, F.upper(T.strip(currency)))
    return F.when(price.isNotNull() & rate.isNotNull() & (rate != 0), T.round_half_even(price * rate, 2))


PROFILE_VALUE_COLUMNS = [
    "profile_url", "year", "rating", "votes", "gender", "fragrance_family", "main_accords",
    "perfumers", "top_notes", "middle_notes", "base_notes",
    "votes_love", "votes_like", "votes_ok", "votes_dislike", "votes_hate",
    "season_spring", "season_summer", "season_fall", "season_winter", "wear_day", "wear_night",
]

OFFER_VALUE_COLUMNS = [
    "country", "currency", "price", "price_eur", "bottle_size_ml", "price_per_ml",
    "stars", "reviews", "availability", "listing_url",
]

MERGED_COLUMNS = ["scrape_date", "name", "brand", "category", *OFFER_VALUE_COLUMNS, *PROFILE_VALUE_COLUMNS]


def merge_offers_profiles(offers: DataFrame | None, profiles: DataFrame) -> DataFrame:
    """Left join of clean offers with clean profiles on exact (name, brand, scrape_date).

    The offer's category wins, else the profile's. Without an offer table the
    profiles pass through with NULL offer columns. Both sides shuffle on the
    three-column key, which spreads a heavy brand over its products and days.
    """
    if offers is None:
        offer_types = {
            "country": "string", "currency": "string", "price": "double", "price_eur": "double",
            "bottle_size_ml": "double", "price_per_ml": "double", "stars": "double",
            "reviews": "bigint", "availability": "string", "listing_url": "string",
        }
        return profiles.select(
            "scrape_date", "name", "brand", "category",
            *[F.lit(None).cast(t).alias(c) for c, t in offer_types.items()],
            *PROFILE_VALUE_COLUMNS,
        )
    o = offers.alias("o")
    p = profiles.select(
        F.col("scrape_date").alias("p_date"), F.col("name").alias("p_name"),
        F.col("brand").alias("p_brand"), F.col("category").alias("p_category"),
        *PROFILE_VALUE_COLUMNS,
    )
    cond = (
        (F.col("o.name") == F.col("p_name"))
        & (F.col("o.brand") == F.col("p_brand"))
        & (F.col("o.scrape_date") == F.col("p_date"))
    )
    j = o.join(p, cond, "left")
    return j.select(
        F.col("o.scrape_date").alias("scrape_date"), F.col("o.name").alias("name"),
        F.col("o.brand").alias("brand"),
        F.coalesce(F.col("o.category"), F.col("p_category")).alias("category"),
        *[F.col(f"o.{c}").alias(c) for c in OFFER_VALUE_COLUMNS],
        *PROFILE_VALUE_COLUMNS,
    )


def market_pairs(rows: DataFrame, usa: str = "USA", uae: str = "UAE", extra: list | None = None,
                 pick: str = "earliest") -> DataFrame:
    """Each product's first priced USA row and first priced UAE row, side by side.

    'First' is the earliest scrape_date, or the last one with pick='latest'; ties go to
    the smaller price. One grouped aggregation with conditional min_by: partial aggregation
    runs before the shuffle, so a brand or product with many rows costs one small state per
    task. `extra` columns are carried from the USA row.
    """
    if pick not in ("earliest", "latest"):
        raise ValueError(f"pick is 'earliest' or 'latest', not {pick!r}")
    extra = extra or []
    priced = rows.where(F.col("price_eur").isNotNull())
    day = F.col("scrape_date") if pick == "earliest" else -F.unix_date("scrape_date")
    order = F.struct(day.alias("day"), F.col("price_eur"))
    usa_row = F.struct(F.col("price_eur").alias("p"), *[F.col(c) for c in extra])
    aggs = [
        F.min_by(F.when(F.col("country") == usa, usa_row), F.when(F.col("country") == usa, order)).alias("u"),
        F.min_by(F.when(F.col("country") == uae, F.col("price_eur")), F.when(F.col("country") == uae, order)).alias("a"),
    ]
    g = priced.groupBy("name", "brand").agg(*aggs)
    g = g.where(F.col("u").isNotNull() & F.col("a").isNotNull())
    return g.select(
        "name", "brand",
        F.col("u.p").alias("price_eur_usa"), F.col("a").alias("price_eur_uae"),
        *[F.col(f"u.{c}").alias(c) for c in extra],
    )


def missing_products(catalog: DataFrame, profiles_raw: DataFrame, offers_raw: DataFrame,
                     markets=("USA", "UAE")) -> DataFrame:
    """Catalog products absent from a date's profiles or from a market's offers.

    The scrape dates are a calendar-bounded set, collected once as a literal array.
    Each (product, source) gathers the set of dates it was seen on (at most one
    entry per day, merged partially before the shuffle); the missing dates are the
    difference, exploded. No product-by-date cross join is formed.
    """
    def dated(df):
        return df.select(F.col("scrape_date").try_cast("date").alias("scrape_date"), *[c for c in df.columns if c != "scrape_date"])

    prof, offs = dated(profiles_raw), dated(offers_raw)
    all_dates = sorted(
        r[0] for r in prof.select("scrape_date").union(offs.select("scrape_date")).distinct().collect()
        if r[0] is not None
    )
    sources = ["profile", *markets]
    products = catalog.select("name", "brand").distinct().select(
        "name", "brand", F.explode(F.array(*[F.lit(s) for s in sources])).alias("source")
    )
    seen = (
        prof.select("scrape_date", F.lit("profile").alias("source"), "name", "brand")
        .union(offs.select("scrape_date", F.col("country").alias("source"), "name", "brand"))
        .groupBy("name", "brand", "source").agg(F.collect_set("scrape_date").alias("seen"))
    )
    calendar = F.array(*[F.lit(d) for d in all_dates]) if all_dates else F.array().cast("array<date>")
    joined = products.join(seen, ["name", "brand", "source"], "left")
    missing = F.array_except(calendar, F.coalesce(F.col("seen"), F.array().cast("array<date>")))
    return joined.select(F.explode(missing).alias("scrape_date"), "source", "name", "brand")
