"""Structured Streaming jobs: clean incoming snapshots and keep keyed tables up to date.

Each job reads new files of a snapshot table as a stream and, per micro-batch
(foreachBatch), cleans the rows and merges them into a keyed Parquet table: per
key the row with the latest fetched_at wins, whatever batch it arrived in. That
merge is idempotent and order-independent, so a batch replayed after a failure,
late rows fetched days after their date, and any batch boundaries all give the
same final table. Progress (which files were read) lives in the checkpoint
location, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.operators import clean as C
from nosewise.operators import extract as X
from nosewise.operators.analytics import pick_per_key
from nosewise.sources import stores as S

OFFER_KEY = ["scrape_date", "country", "name", "brand"]
PROFILE_KEY = ["scrape_date", "name", "brand"]


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over `path`: a folder of arriving Parquet files, or one Parquet file."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return r.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path) or ".")
    return r.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now (in as many micro-batches as the source limits allow)."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def latest_clean_offers(batch: DataFrame, fx_rates: DataFrame) -> DataFrame:
    return C.clean_offers(batch, fx_rates, keep_fetched_at=True)


def offer_ingest(spark: SparkSession, source: str, fx_rates: DataFrame, table: str, checkpoint: str,
                 max_files: int | None = None, history_table: str | None = None) -> None:
    """Clean arriving raw offers and merge them into `table` by offer key (latest fetch wins).

    With `history_table`, also keep per (scrape_date, country) aggregates of the table
    up to date: each batch recomputes only the days it touched, so a late row revises
    its day's row in place.
    """
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = latest_clean_offers(batch, fx_rates)
        merged = S.merge_by_key(spark, table, cleaned, OFFER_KEY, ["fetched_at"], ["scrape_date"])
        if history_table:
            days = cleaned.select("scrape_date").distinct()
            touched = merged.join(days, "scrape_date", "left_semi")
            S.upsert_rows(spark, history_table, daily_price_rows(touched), ["scrape_date", "country"], ["scrape_date"])

    _run(stream, handle, checkpoint)


def daily_price_rows(offers: DataFrame) -> DataFrame:
    """Per scrape_date and country: keys held, keys priced and their mean unit price."""
    return offers.groupBy("scrape_date", "country").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count("price_per_ml").alias("n_priced"),
        F.avg("price_per_ml").alias("mean_ppm"),
    )


def profile_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Clean arriving raw profiles and merge them into `table` by (scrape_date, name, brand)."""
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = C.clean_profiles(batch, keep_fetched_at=True)
        S.merge_by_key(spark, table, cleaned, PROFILE_KEY, ["fetched_at"], ["scrape_date"])

    _run(stream, handle, checkpoint)


def page_extract(spark: SparkSession, source: str, catalog: DataFrame, table: str, checkpoint: str,
                 max_files: int | None = None, profile_store: str | None = None) -> None:
    """Extract raw profile rows from arriving stored pages; each page yields at most one row.

    Each micro-batch writes a partition of its own, named by its number, and leaves the others
    alone. A batch replayed after a failure replaces its partition. With `profile_store`, all rows
    extracted so far for the batch's dates are then upserted into that raw profile store, so it
    ends the same wherever one batch ends and the next begins.
    """
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = X.profile_rows(batch, catalog).withColumn("batch_id", F.lit(batch_id).cast("long"))
        S.write_table(rows, table, ["batch_id"], touched_only=True)
        if profile_store:
            extracted = S.read_stored(spark, table)
            of_days = S.touched_partitions(extracted, extracted.where(F.col("batch_id") == batch_id), ["scrape_date"])
            snapshots = pick_per_key(of_days, ["page_id"], ["batch_id"]).drop("page_id", "batch_id")
            S.upsert_rows(spark, profile_store, snapshots.withColumn("fetched_at", X.extraction_time()), PROFILE_KEY, ["scrape_date"])

    _run(stream, handle, checkpoint)
