"""Reading the tracker's own files: CSV snapshots, the JSON catalog and the JSON rate cache."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.sources.stores import table_exists

CATALOG_SCHEMA = (
    "entry_no long, name string, brand string, category string, profile_url string, search_query string, "
    "bottle_ml double, size_ml double, size string, size_alternatives array<double>, size_strict boolean"
)


def read_snapshots(spark: SparkSession, path: str, known: str = "scrape_date") -> DataFrame:
    """Snapshot rows from comma-separated files with a header, all columns as text.

    Quoted texts may hold commas, doubled quotes and line breaks; a leading byte-order mark is dropped.
    Empty texts are NULL, as the format can't tell them apart. Files may order their columns
    differently: those with the same header (it names the column `known`) are read together. Each file is
    one task, since a line break may lie inside a text.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    headers = lines.where(F.contains("value", F.lit(known))).groupBy("file").agg(F.min_by("value", "line").alias("header"))
    parts = []
    for r in headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect():
        rows = spark.read.options(header=True, multiLine=True, escape='"').csv(r["files"])
        rows = rows.toDF(*(c.strip('\ufeff"') for c in rows.columns))
        parts.append(rows.select(*(F.nullif(c, F.lit("")).alias(c) for c in rows.columns)))
    if not parts:
        return spark.createDataFrame([], f"{known} string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalog entries from JSON arrays of objects; absent fields are NULL."""
    return spark.read.schema(CATALOG_SCHEMA).option("multiLine", True).json(path)


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """The rate cache (rate_date, rates) from a JSON object of dates; a missing or corrupt file is an empty cache."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], "rate_date date, rates map<string,double>")
    days = spark.read.text(path, wholetext=True).select(F.from_json("value", "map<string,map<string,double>>").alias("days"))
    days = days.select(F.explode("days").alias("day", "rates"))
    return days.select(F.col("day").try_cast("date").alias("rate_date"), "rates").where("rate_date is not null")
