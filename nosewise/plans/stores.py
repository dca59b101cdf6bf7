"""Jobs that load and maintain stores: raw snapshot stores, the rate cache, catalog reads,
snapshot quality checks and extraction into the raw stores.

Jobs that write take a `store_dir` (a folder of tables they own); when it is not
given they start a fresh one under the session's shared folder (spark.checkpoint.dir).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.functions import text as T
from nosewise.operators import extract as X
from nosewise.operators import joins as J
from nosewise.operators import pricing as PR
from nosewise.plans import history as H
from nosewise.plans import pages as P
from nosewise.session import new_run_dir
from nosewise.sources import catalog as CAT
from nosewise.sources import fx as FX
from nosewise.sources import stores as S
from nosewise.sources.tables import read_table

log = logging.getLogger(__name__)

OFFER_KEY = ["scrape_date", "country", "name", "brand"]
PROFILE_KEY = ["scrape_date", "name", "brand"]
OFFER_PARTITIONS = ["scrape_date", "country"]
PROFILE_PARTITIONS = ["scrape_date"]


def _store(spark: SparkSession, store_dir: str | None, name: str) -> str:
    return f"{store_dir or new_run_dir(spark, 'stores')}/{name}"


def ensure_store(spark: SparkSession, data_dir: str, path: str, table: str, partition_by: list) -> DataFrame:
    """The store at `path`, first loaded from the data folder's table when absent."""
    if not S.table_exists(spark, path):
        S.write_table(read_table(spark, data_dir, table), path, partition_by)
    return S.read_stored(spark, path)


# ------------------------------------------------------------------ catalog and rates

def catalog_products(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """The catalog in list order, optionally only the first `limit` entries."""
    return CAT.catalog_products(read_table(spark, data_dir, "perfume_catalog"), limit)


def fx_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate cache flattened to one row per date and currency (no rows if unreadable)."""
    try:
        return FX.history_rows(read_table(spark, data_dir, "fx_rates"))
    except Exception:
        return spark.createDataFrame([], "rate_date date, currency string, rate_to_eur double")


def refresh_fx_cache(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the days derived from stored feeds into the rate cache; the cache as rows."""
    path = _store(spark, store_dir, "fx_cache")
    cache = ensure_store(spark, data_dir, path, "fx_rates", [])
    derived = FX.derive_rates(read_table(spark, data_dir, "fx_feeds"))
    updated = S.replace_table(spark, path, FX.upsert_rate_days(cache, derived), reads_itself=True)
    return FX.history_rows(updated)


def restate_eur_prices(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Refresh the rate cache from stored feeds and restate the EUR prices of the clean offers it changes.

    Rates are compared by scrape date first, and only dates whose rates changed are read and rewritten. Returns the old and new
    values of each changed row; a second run finds none. The cache is saved last, so a run that stops before is just repeated.
    """
    store_dir = store_dir or new_run_dir(spark, "stores")
    offers_path, cache_path = f"{store_dir}/offers", f"{store_dir}/fx_cache"
    if not S.table_exists(spark, offers_path):
        store_clean_offers(spark, data_dir, store_dir)
    offers = S.read_stored(spark, offers_path)
    old = ensure_store(spark, data_dir, cache_path, "fx_rates", [])
    new = FX.upsert_rate_days(old, FX.derive_rates(read_table(spark, data_dir, "fx_feeds"))).checkpoint(eager=True)

    dates = offers.select("scrape_date").distinct().checkpoint(eager=True)
    before, after = (J.as_of_rates(dates, rates).select("scrape_date", F.array_sort(F.map_entries("rates")).alias("rates")) for rates in (old, new))
    changed = before.exceptAll(after).select("scrape_date")
    rows = J.attach_fx(S.touched_partitions(offers, changed, ["scrape_date"]), new)
    rows = rows.withColumn("new_price_eur", J.convert_to_eur(F.col("price"), F.col("currency"), F.col("_rates")))
    rows = rows.withColumn("new_price_per_ml", T.unit_price("new_price_eur", "bottle_size_ml")).drop("_rates").checkpoint(eager=True)
    values = {"price_eur": "new_price_eur", "price_per_ml": "new_price_per_ml"}
    restated = rows.select(*(F.col(values.get(c, c)).alias(c) for c in offers.columns))
    if not rows.isEmpty():
        S.write_table(restated, offers_path, ["scrape_date"], touched_only=True)
    S.replace_table(spark, cache_path, new)
    return rows.where(~F.col("price_eur").eqNullSafe(F.col("new_price_eur"))).select(
        "scrape_date", "country", "name", "brand", "currency", "price", F.col("price_eur").alias("old_price_eur"), "new_price_eur",
        F.col("price_per_ml").alias("old_price_per_ml"), "new_price_per_ml")


# ------------------------------------------------------------------ raw snapshot stores

def append_offer_snapshots(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Older loader: append the re-scrape batches to the raw offer store, no deduplication."""
    path = _store(spark, store_dir, "raw_offers")
    ensure_store(spark, data_dir, path, "raw_offers", ["scrape_date"])
    out = S.append_rows(spark, path, read_table(spark, data_dir, "offer_batches"), ["scrape_date"])
    return out.select(*RAW_OFFER_ORDER)


def upsert_offer_snapshots(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the re-scrape batches into the raw offer store by key, rewriting touched partitions."""
    path = _store(spark, store_dir, "raw_offers")
    ensure_store(spark, data_dir, path, "raw_offers", OFFER_PARTITIONS)
    out = S.upsert_rows(spark, path, read_table(spark, data_dir, "offer_batches"), OFFER_KEY, OFFER_PARTITIONS)
    return out.select(*RAW_OFFER_ORDER)


RAW_OFFER_ORDER = ["scrape_date", "country", "currency", "name", "brand", "category", "price_raw", "bottle_size_raw",
                   "stars_raw", "reviews_raw", "title_raw", "listing_url", "availability", "fetched_at", "batch_id"]


def extract_profile_snapshots(spark: SparkSession, data_dir: str, date: str | None = None,
                              store_dir: str | None = None) -> DataFrame:
    """Raw profile rows from the stored pages, upserted into the raw profile store."""
    rows = P.profile_snapshot_rows(spark, data_dir, date).checkpoint(eager=True)
    path = _store(spark, store_dir, "raw_profiles")
    ensure_store(spark, data_dir, path, "raw_profiles", PROFILE_PARTITIONS)
    batch = rows.drop("page_id").withColumn("fetched_at", X.extraction_time())
    S.upsert_rows(spark, path, batch, PROFILE_KEY, PROFILE_PARTITIONS)
    return rows


def extract_offer_snapshots(spark: SparkSession, data_dir: str, date: str | None = None,
                            store_dir: str | None = None) -> DataFrame:
    """Raw offer rows from matched search result cards, upserted into the raw offer store."""
    rows = P.offer_snapshot_rows(spark, data_dir, date).checkpoint(eager=True)
    path = _store(spark, store_dir, "raw_offers")
    ensure_store(spark, data_dir, path, "raw_offers", OFFER_PARTITIONS)
    batch = rows.drop("page_id").withColumn("fetched_at", X.extraction_time())
    S.upsert_rows(spark, path, batch, OFFER_KEY, OFFER_PARTITIONS)
    return rows


# ------------------------------------------------------------------ derived tables

def _without_empty(spark: SparkSession, data_dir: str, raw: str, name: str, clean: DataFrame, store_dir: str | None) -> DataFrame:
    """Write clean rows by date and, beside them, how many empty rows were dropped."""
    path = _store(spark, store_dir, name)
    out = S.replace_table(spark, path, clean, ["scrape_date"])
    dropped = read_table(spark, data_dir, raw).count() - out.count()
    log.info("%s: %d empty rows dropped", name, dropped)
    S.write_table(spark.createDataFrame([(name, dropped)], "source string, dropped_rows long"), f"{path}_dropped")
    return out


def store_clean_profiles(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean profile rows written by date; rows with neither rating nor votes are dropped and counted."""
    return _without_empty(spark, data_dir, "raw_profiles", "profiles", H.clean_profile_snapshots(spark, data_dir), store_dir)


def store_clean_offers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean offer rows written by date; rows with neither price nor stars are dropped and counted."""
    return _without_empty(spark, data_dir, "raw_offers", "offers", H.clean_offer_snapshots(spark, data_dir), store_dir)


def store_merged(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Offers merged with profiles, written by date."""
    return S.replace_table(spark, _store(spark, store_dir, "merged"), H.merge_snapshots(spark, data_dir), ["scrape_date"])


def store_brands(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The brand table, upserted by brand name."""
    return S.upsert_rows(spark, _store(spark, store_dir, "brands"), H.brand_dimension(spark, data_dir), ["brand_name"])


def store_products(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The product table, upserted by name and brand."""
    return S.upsert_rows(spark, _store(spark, store_dir, "products"), H.product_dimension(spark, data_dir), ["name", "brand"])


def store_profile_facts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Profile facts, upserted by product and date."""
    return S.upsert_rows(spark, _store(spark, store_dir, "profile_facts"), H.profile_facts(spark, data_dir),
                         ["name", "brand", "scrape_date"], ["scrape_date"])


def store_price_facts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Price facts, upserted by product, date and market."""
    return S.upsert_rows(spark, _store(spark, store_dir, "price_facts"), H.price_facts(spark, data_dir),
                         ["name", "brand", "scrape_date", "country"], ["scrape_date"])


def store_quality_report(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The snapshot quality report, written as a table."""
    return S.replace_table(spark, _store(spark, store_dir, "quality_report"), snapshot_quality_report(spark, data_dir))


# ------------------------------------------------------------------ quality

def _utc_date(ts: str) -> F.Column:
    """Calendar date of a fetch time (stored as UTC wall-clock time)."""
    return F.to_date(F.col(ts))


def _quality(raw: DataFrame, source: str, keys: list, typed: DataFrame, checked: dict, kept: F.Column) -> DataFrame:
    date = F.col("scrape_date").try_cast("date")
    rows = raw.groupBy(date.alias("scrape_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(_utc_date("fetched_at") > date, 1)).alias("late_rows"),
    )
    distinct_rows = raw.distinct().groupBy(date.alias("scrape_date")).agg(F.count(F.lit(1)).alias("_dr"))
    distinct_keys = raw.select(*keys).distinct().groupBy(date.alias("scrape_date")).agg(F.count(F.lit(1)).alias("_dk"))
    bad = sum((F.col(r).isNotNull() & F.col(c).isNull()).cast("int") for r, c in checked.items())
    t = typed.groupBy("scrape_date").agg(
        F.count(F.when(~kept, 1)).alias("dropped_empty"),
        F.sum(bad).alias("bad_values"),
    )
    out = rows.join(distinct_rows, "scrape_date").join(distinct_keys, "scrape_date").join(t, "scrape_date", "left")
    return out.select(
        F.lit(source).alias("source"), "scrape_date", "raw_rows",
        (F.col("raw_rows") - F.col("_dr")).alias("exact_repeats"),
        (F.col("raw_rows") - F.col("_dk")).alias("repeated_keys"),
        F.coalesce("dropped_empty", F.lit(0)).cast("bigint").alias("dropped_empty"),
        F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values"),
        "late_rows",
    )


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and scrape date: rows, repeats, repeated keys, drops, bad values, late rows."""
    rp = read_table(spark, data_dir, "raw_profiles")
    ro = read_table(spark, data_dir, "raw_offers")
    tp = rp.select(
        F.col("scrape_date").try_cast("date").alias("scrape_date"),
        F.col("rating_raw").alias("r_in"), F.col("votes_raw").alias("v_in"), F.col("year_raw").alias("y_in"),
        *[e for e in _profile_checks()],
    )
    to = ro.select(
        F.col("scrape_date").try_cast("date").alias("scrape_date"),
        F.col("price_raw").alias("p_in"), F.col("stars_raw").alias("s_in"), *_offer_checks(),
    )
    prof = _quality(rp, "profiles", PROFILE_KEY, tp, {"r_in": "rating", "v_in": "votes", "y_in": "year"},
                    F.col("rating").isNotNull() | F.col("votes").isNotNull())
    offs = _quality(ro, "offers", OFFER_KEY, to, {"p_in": "price", "s_in": "stars"},
                    F.col("price").isNotNull() | F.col("stars").isNotNull())
    return prof.unionByName(offs)


def _profile_checks() -> list:
    return [T.parse_rating("rating_raw").alias("rating"), T.parse_plain_count("votes_raw").alias("votes"),
            T.parse_year("year_raw").alias("year")]


def _offer_checks() -> list:
    return [T.parse_price("price_raw").alias("price"), T.parse_stars("stars_raw").alias("stars")]


def quarantine_odd_prices(spark: SparkSession, data_dir: str, factor: float = 3.0, store_dir: str | None = None) -> DataFrame:
    """Set aside offers whose unit price is far from their product's median; the others are written as plausible offers."""
    offers = PR.with_median_price(H.clean_offer_snapshots(spark, data_dir)).checkpoint(eager=True)
    odd = PR.is_odd_price(factor)
    S.replace_table(spark, _store(spark, store_dir, "offers_plausible"), offers.where(~odd).drop("median_price_per_ml"), ["scrape_date"])
    out = S.replace_table(spark, _store(spark, store_dir, "offers_quarantined"), offers.where(odd), ["scrape_date"])
    return out.select("scrape_date", "country", "name", "brand", "price_eur", "bottle_size_ml", "price_per_ml", "median_price_per_ml", "listing_url")
