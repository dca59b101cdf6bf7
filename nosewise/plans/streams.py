"""Streaming jobs over a data folder: each runs its stream to completion and returns the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.operators.analytics import pick_per_key
from nosewise.operators.clean import OFFER_COLUMNS, PROFILE_COLUMNS
from nosewise.operators.extract import RAW_PROFILE_OUTPUT
from nosewise.plans.stores import PROFILE_PARTITIONS, ensure_store
from nosewise.session import new_run_dir
from nosewise.sources.stores import read_stored
from nosewise.sources.tables import read_table, table_path
from nosewise.streaming import ingest as I


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir or new_run_dir(spark, name)


def streaming_offer_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Raw offers streamed, cleaned and merged by key; the final offer table."""
    w = _work(spark, work_dir, "offer-stream")
    I.offer_ingest(spark, table_path(data_dir, "raw_offers"), read_table(spark, data_dir, "fx_rates"),
                   f"{w}/offers", f"{w}/checkpoint", max_files)
    return read_stored(spark, f"{w}/offers").select(*OFFER_COLUMNS, "fetched_at")


def streaming_profile_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Raw profiles streamed, cleaned and merged by key; the final profile table."""
    w = _work(spark, work_dir, "profile-stream")
    I.profile_upsert(spark, table_path(data_dir, "raw_profiles"), f"{w}/profiles", f"{w}/checkpoint", max_files)
    return read_stored(spark, f"{w}/profiles").select(*PROFILE_COLUMNS, "fetched_at")


def streaming_price_history(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Daily per-market listing counts and mean unit price, revised as late offers arrive."""
    w = _work(spark, work_dir, "price-history-stream")
    I.offer_ingest(spark, table_path(data_dir, "raw_offers"), read_table(spark, data_dir, "fx_rates"),
                   f"{w}/offers", f"{w}/checkpoint", max_files, history_table=f"{w}/history")
    return read_stored(spark, f"{w}/history").select("scrape_date", "country", "n_keys", "n_priced", "mean_ppm")


def streaming_page_extract(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Profile rows extracted from stored pages as they arrive, one per usable catalog page, also kept in the raw profile store."""
    w = _work(spark, work_dir, "page-stream")
    store = f"{w}/raw_profiles"
    ensure_store(spark, data_dir, store, "raw_profiles", PROFILE_PARTITIONS)
    I.page_extract(spark, table_path(data_dir, "product_pages"), read_table(spark, data_dir, "perfume_catalog"),
                   f"{w}/rows", f"{w}/checkpoint", max_files, profile_store=store)
    return pick_per_key(read_stored(spark, f"{w}/rows"), ["page_id"], ["batch_id"]).select(*RAW_PROFILE_OUTPUT)
