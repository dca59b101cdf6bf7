"""Warehouse tables: brand and product dimensions, profile and price facts, feature store.

Surrogate ids are 64-bit hashes of natural keys, so loads in any order or repeated
loads produce the same ids, and every load is an upsert by natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosewise.functions import text as T
from nosewise.operators.analytics import latest_per_key
from nosewise.operators.clean import COUNT_COLUMNS

FACT_TEXT_COLUMNS = ["fragrance_family", "main_accords", "perfumers", "top_notes", "middle_notes", "base_notes"]


BRAND_COLUMNS = ["brand_id", "brand_name", "category"]


def brand_candidates(profiles: DataFrame) -> DataFrame:
    """One row per brand with a known category: its earliest one, ties to the smallest, and the key that orders it."""
    known = profiles.where(F.col("category").isNotNull() & F.col("brand").isNotNull())
    first = known.groupBy("brand").agg(F.min(F.struct("scrape_date", "category")).alias("first_key"))
    return first.select(F.xxhash64("brand").alias("brand_id"), F.col("brand").alias("brand_name"), "first_key.category", "first_key")


def brand_dimension(profiles: DataFrame) -> DataFrame:
    """One row per brand with a known category: its earliest category, ties to the smallest."""
    return brand_candidates(profiles).select(*BRAND_COLUMNS)


def product_candidates(profiles: DataFrame) -> DataFrame:
    """One candidate row per profiled (name, brand), with the key that orders it.

    `first_key` (scrape date, year missing, gender, URL) decides which snapshot
    describes the product; keeping it lets later loads merge in any order.
    """
    order = F.struct(F.col("scrape_date"), F.col("year").isNull().alias("no_year"), F.col("gender"), F.col("profile_url"))
    per = profiles.where(F.col("name").isNotNull() & F.col("brand").isNotNull()).groupBy("name", "brand").agg(
        F.min_by(F.struct("gender", "year", "profile_url"), order).alias("f"), F.min(order).alias("first_key")
    )
    return per.select(
        F.xxhash64(F.col("name"), F.col("brand")).alias("fragrance_id"),
        "name", "brand", F.xxhash64("brand").alias("brand_id"),
        T.blank_to_null(F.col("f.gender")).alias("gender"),
        F.col("f.year").alias("year"),
        F.lit(None).cast("double").alias("bottle_ml"),
        T.blank_to_null(F.col("f.profile_url")).alias("profile_url"),
        "first_key",
    )


PRODUCT_COLUMNS = ["fragrance_id", "name", "brand", "brand_id", "gender", "year", "bottle_ml", "profile_url"]


def product_dimension(profiles: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per profiled (name, brand) of a known brand, described by its first snapshot.

    The brand table has one row per brand; the planner broadcasts it when small and
    shuffles otherwise.
    """
    return of_known_brands(product_candidates(profiles), brands)


def of_known_brands(candidates: DataFrame, brands: DataFrame) -> DataFrame:
    return candidates.join(brands.select("brand_id"), "brand_id", "left_semi").select(*PRODUCT_COLUMNS)


def _resolve(rows: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select(F.col("name").alias("_pn"), F.col("brand").alias("_pb"), "fragrance_id")
    cond = (F.col("name") == F.col("_pn")) & (F.col("brand") == F.col("_pb"))
    return rows.join(p, cond, "inner").drop("_pn", "_pb")


PROFILE_FACT_SOURCE = ["scrape_date", "name", "brand", "rating", "votes", *FACT_TEXT_COLUMNS, *COUNT_COLUMNS, "fetched_at"]
PRICE_FACT_SOURCE = ["scrape_date", "name", "brand", "country", "currency", "price", "price_eur", "price_per_ml",
                     "stars", "reviews", "availability", "fetched_at"]


def finish_profile_facts(df: DataFrame) -> DataFrame:
    """The profile fact columns; blank text becomes NULL."""
    return df.select(
        "fragrance_id", "name", "brand", "scrape_date", "rating", "votes",
        *[T.blank_to_null(F.col(c)).alias(c) for c in FACT_TEXT_COLUMNS],
        *COUNT_COLUMNS,
    )


def finish_price_facts(df: DataFrame) -> DataFrame:
    """The price fact columns; blank currency or availability becomes NULL."""
    return df.select(
        "fragrance_id", "name", "brand", "scrape_date", "country",
        T.blank_to_null(F.col("currency")).alias("currency"),
        "price", "price_eur", "price_per_ml", "stars", "reviews",
        T.blank_to_null(F.col("availability")).alias("availability"),
    )


def profile_facts(profiles_with_fetch: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (name, brand, scrape_date) of resolved products; the latest fetch wins."""
    latest = latest_per_key(profiles_with_fetch.select(*PROFILE_FACT_SOURCE), ["name", "brand", "scrape_date"])
    return finish_profile_facts(_resolve(latest, products))


def price_facts(offers_with_fetch: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (name, brand, scrape_date, country) of resolved products; the latest fetch wins."""
    latest = latest_per_key(offers_with_fetch.select(*PRICE_FACT_SOURCE), ["name", "brand", "scrape_date", "country"])
    return finish_price_facts(_resolve(latest, products))


def table_counts(tables: dict) -> DataFrame:
    """table, rows for each named table (one small aggregate per table, unioned)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
