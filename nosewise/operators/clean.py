"""Typing and cleaning of raw profile and offer snapshots.

Each cleaner is one projection and one filter over the raw table, so Spark fuses
it into a single whole-stage-codegen stage with the scan; nothing shuffles except
the as-of FX join, whose build side is one row per scrape date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosewise.functions import text as T
from nosewise.functions.cache import per_context
from nosewise.operators import joins

# The five sentiment vote columns of a profile, in display order.
SENTIMENT_VOTES = ["love", "like", "ok", "dislike", "hate"]
# The four season vote columns of a profile.
SEASONS = ["spring", "summer", "fall", "winter"]
# The two time-of-day wear columns of a profile.
WEAR = ["day", "night"]

COUNT_COLUMNS = (
    [f"votes_{v}" for v in SENTIMENT_VOTES]
    + [f"season_{s}" for s in SEASONS]
    + [f"wear_{w}" for w in WEAR]
)

PROFILE_COLUMNS = [
    "scrape_date", "name", "brand", "category", "profile_url", "year", "rating", "votes",
    "gender", "fragrance_family", "main_accords", "perfumers",
    "top_notes", "middle_notes", "base_notes", *COUNT_COLUMNS,
]

OFFER_COLUMNS = [
    "scrape_date", "name", "brand", "category", "country", "currency", "price", "price_eur",
    "bottle_size_ml", "price_per_ml", "stars", "reviews", "availability", "listing_url",
]


def conform(df: DataFrame, columns: dict) -> DataFrame:
    """Add absent columns as typed NULLs so older snapshot forms read like new ones."""
    missing = [F.lit(None).cast(t).alias(c) for c, t in columns.items() if c not in df.columns]
    return df.select("*", *missing) if missing else df


RAW_PROFILE_TEXT = [
    "scrape_date", "name", "brand", "category", "profile_url", "year_raw", "gender_raw",
    "fragrance_family", "rating_raw", "votes_raw", "top_notes_raw", "middle_notes_raw",
    "base_notes_raw", "main_accords_raw", "perfumers",
    *[f"{c}_raw" for c in COUNT_COLUMNS],
]

RAW_OFFER_TEXT = [
    "scrape_date", "country", "currency", "name", "brand", "category", "price_raw",
    "bottle_size_raw", "stars_raw", "reviews_raw", "title_raw", "listing_url", "availability",
]


def _text_or_empty(c: str) -> F.Column:
    return F.coalesce(T.blank_to_null(c), F.lit(""))


@per_context
def _profile_columns() -> list:
    return [
        F.col("scrape_date").try_cast("date").alias("scrape_date"),
        "name", "brand", "category", "profile_url",
        T.parse_year("year_raw").alias("year"),
        T.parse_rating("rating_raw").alias("rating"),
        T.parse_plain_count("votes_raw").alias("votes"),
        F.coalesce(F.lower(T.strip("gender_raw")), F.lit("unknown")).alias("gender"),
        _text_or_empty("fragrance_family").alias("fragrance_family"),
        _text_or_empty("main_accords_raw").alias("main_accords"),
        _text_or_empty("perfumers").alias("perfumers"),
        _text_or_empty("top_notes_raw").alias("top_notes"),
        _text_or_empty("middle_notes_raw").alias("middle_notes"),
        _text_or_empty("base_notes_raw").alias("base_notes"),
        *[T.parse_display_count(f"{c}_raw").alias(c) for c in COUNT_COLUMNS],
    ]


def typed_profiles(raw: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """All raw profile rows typed, before empty rows are dropped."""
    raw = conform(raw, {c: "string" for c in RAW_PROFILE_TEXT})
    return raw.select(*_profile_columns(), *(["fetched_at"] if keep_fetched_at else []))


def clean_profiles(raw: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Profile cleaning: typed columns, rows with neither rating nor votes dropped."""
    typed = typed_profiles(raw, keep_fetched_at)
    return typed.filter(F.col("rating").isNotNull() | F.col("votes").isNotNull())


@per_context
def _offer_columns() -> list:
    return [
        F.col("scrape_date").try_cast("date").alias("scrape_date"),
        "name", "brand", "category", "country",
        T.fill_currency("currency", "country").alias("currency"),
        T.parse_price("price_raw").alias("price"),
        T.parse_bottle_ml("bottle_size_raw").alias("bottle_size_ml"),
        T.parse_stars("stars_raw").alias("stars"),
        T.parse_plain_count("reviews_raw").alias("reviews"),
        "availability", "listing_url",
    ]


@per_context
def _eur_columns() -> list:
    price_eur = joins.convert_to_eur(F.col("price"), F.col("currency"), F.col("_rates"))
    return [price_eur.alias("price_eur")]


def typed_offers(raw: DataFrame, fx_rates: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """All raw offer rows typed and converted to EUR, before empty rows are dropped."""
    raw = conform(raw, {c: "string" for c in RAW_OFFER_TEXT})
    base = raw.select(*_offer_columns(), *(["fetched_at"] if keep_fetched_at else []))
    with_rates = joins.attach_fx(base, fx_rates)
    out = with_rates.select("*", *_eur_columns()).withColumn(
        "price_per_ml", T.unit_price("price_eur", "bottle_size_ml")
    )
    return out.select(*OFFER_COLUMNS, *(["fetched_at"] if keep_fetched_at else []))


def clean_offers(raw: DataFrame, fx_rates: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Offer cleaning: typed, EUR-converted rows with neither price nor stars dropped."""
    typed = typed_offers(raw, fx_rates, keep_fetched_at)
    return typed.filter(F.col("price").isNotNull() | F.col("stars").isNotNull())


def with_price_band(offers: DataFrame) -> DataFrame:
    return offers.withColumn("price_band", T.price_band("price_per_ml"))
