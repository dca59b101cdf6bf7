"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables a data folder holds, one Parquet dataset each.
TABLES = [
    "perfume_catalog",
    "raw_profiles",
    "raw_offers",
    "offer_batches",
    "product_pages",
    "search_pages",
    "fx_feeds",
    "fx_rates",
    "origin_lists",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose scrape_date is ISO text as scraped (also when stored partitioned by it).
TEXT_DATED = {"raw_profiles", "raw_offers", "offer_batches"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of `data_dir` as a DataFrame (lazy; columns pruned on use).

    Raw snapshot stores may be partitioned by scrape_date; partition discovery reads
    those values as dates, so they are turned back into the ISO text they were.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if name in TEXT_DATED and dict(df.dtypes).get("scrape_date") == "date":
        df = df.withColumn("scrape_date", F.date_format("scrape_date", "yyyy-MM-dd"))
    return df
