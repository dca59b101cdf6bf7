"""Jobs that start from the tracker's own files instead of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nosewise.operators.clean import clean_offers, clean_profiles
from nosewise.operators.joins import merge_offers_profiles
from nosewise.session import new_run_dir
from nosewise.sources import files
from nosewise.sources.stores import replace_table


def rebuild_from_files(spark: SparkSession, profiles: str, offers: str, catalog: str, rates: str, store_dir: str | None = None) -> DataFrame:
    """The merged history from CSV snapshots and the JSON catalog and rate cache.

    Writes the catalog and the merged rows as tables under `store_dir` and returns the merged rows.
    """
    store_dir = store_dir or new_run_dir(spark, "rebuilt")
    replace_table(spark, f"{store_dir}/perfume_catalog", files.read_catalog(spark, catalog))
    priced = clean_offers(files.read_snapshots(spark, offers), files.read_rates(spark, rates))
    merged = merge_offers_profiles(priced, clean_profiles(files.read_snapshots(spark, profiles)))
    return replace_table(spark, f"{store_dir}/merged", merged, ["scrape_date"]).select(merged.columns)
