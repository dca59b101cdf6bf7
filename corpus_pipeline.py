"""From raw documents to packed training sequences: each stage works on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.llm.copies import exact_copies
from nosewise.llm.overlap import overlap_groups
from nosewise.llm.packing import pack
from nosewise.llm.quality import fit_quality, keep_good, measured
from nosewise.llm.queries import quality_examples, tokenizer_file
from nosewise.llm.repeats import repeated_passages
from nosewise.llm.tables import free_name, numbered, stored, without


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the folder's labels, doesn't reject."""
    return keep_good(docs, fit_quality(quality_examples(spark, measured(docs), sf_dir)))


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are equal but for the case of A-Z, the one with the largest id; null ids come last."""
    number = free_name(docs, "number")
    rows = numbered(docs, number)
    copies = exact_copies(rows.select(F.struct("doc_id", F.col(number).alias("number")).alias("place"), "text"), "place")
    return without(rows, copies.where("not kept").select(F.col("place.number").alias(number)), number).drop(number)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose sets of five-word runs overlap by 80 percent, the one with the smallest id.

    Of rows that share this id one stays; rows without an id only stay where no other row of the group has one.
    """
    number = free_name(docs, "number")
    rows = numbered(docs, number)
    # Ids may repeat or be null, so rows are told apart by their number and only ordered by id.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(number).alias("number"))
    groups = overlap_groups(rows.select(place.alias("place"), "text"), "place", size=5, percent=80)
    dropped = groups.where("place <> component_id").select(F.col("place.number").alias(number))
    return without(rows, dropped, number).drop(number)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less passages of 200 bytes or more that occur elsewhere; those with nothing left go."""
    rest = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")
    found = repeated_passages(rest, "row", length=200, as_text=True).where("not cut or trim(text) <> ''")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens, with its token ids."""
    return pack(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", one_of_each_text),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeats),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; every stage's result is written and read again.

    Returns the pieces of packed sequences with their token ids (4 little-endian bytes each). Null texts count as
    empty, ids may be null or repeat, and further columns are carried along. No documents give no pieces.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
