"""The corpus operators applied to the tables of a data folder, each job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.llm.copies import exact_copies
from nosewise.llm.language import fit_languages, page_languages
from nosewise.llm.notices import NOTICES, PHRASES, licence_notices
from nosewise.llm.overlap import overlap_groups
from nosewise.llm.packing import pack
from nosewise.llm.pieces import encode
from nosewise.llm.quality import fit_quality, measured, score_quality
from nosewise.llm.repeats import repeated_passages
from nosewise.llm.resampling import resample
from nosewise.llm.tables import stored
from nosewise.llm.token_counts import count_tokens
from nosewise.llm.toxicity import fit_toxicity, score_toxicity
from nosewise.llm.vectors import similar_vectors

#: Most labelled texts of either kind that the toxicity model learns from.
TOXIC_EXAMPLES = 6_000
OTHER_EXAMPLES = 24_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(id_col: str) -> Column:
    """A third of all rows, by a checksum of their id, that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def quality_examples(spark: SparkSession, found: DataFrame, data_dir: str) -> DataFrame:
    """Statistics and label of the measured documents that have a label and aren't held out."""
    labels = _table(spark, data_dir, "labels").where(~_held_out("doc_id") & F.col("quality").isNotNull())
    examples = found.join(labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")), "id")
    return stored(examples.select("statistics", "label"), "examples")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, as the labels mark it."""
    found = measured(_table(spark, data_dir, "documents"))
    scores = score_quality(found, fit_quality(quality_examples(spark, found, data_dir)))
    return scores.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes under passages of 200 bytes or more that occur elsewhere, and a digest of the rest."""
    found = repeated_passages(_table(spark, data_dir, "documents"), length=200)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept_text")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, with a digest of every text."""
    return exact_copies(_table(spark, data_dir, "documents"), all_digests=True).withColumnRenamed("digest", "text_sha256")


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document's text is, as the labels mark it.

    Learns from at most TOXIC_EXAMPLES confirmed texts and, as unlabelled ones, OTHER_EXAMPLES of
    all documents, whatever their label; both are the first ones in the order of a hash of their id.
    How many texts are toxic is counted over all labels. Held-out documents take no part.
    """
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out("doc_id") & F.col("toxic").isNotNull())
    share = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    order = F.xxhash64("doc_id")
    confirmed = labels.where("toxic = 1").orderBy(order).limit(TOXIC_EXAMPLES)
    unlabelled = docs.where(~_held_out("doc_id") & F.col("doc_id").isNotNull()).orderBy(order).limit(OTHER_EXAMPLES)
    chosen = confirmed.select("doc_id", F.lit(1).alias("toxic")).unionByName(
        unlabelled.select("doc_id", F.lit(0).alias("toxic"))).distinct()
    weights = fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), prior=share or 0.0)
    return score_toxicity(docs, weights).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, exactly or with typing errors."""
    found = licence_notices(_table(spark, data_dir, "documents"))

    def labels(of: str, names: dict[str, str], field: str) -> Column:
        table = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
        return F.transform(F.col(of)[field], lambda x: table[x])

    base, fuzzy = labels("places", PHRASES, "phrase"), labels("spans", NOTICES, "notice")
    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    close = F.array_max(F.transform("spans", lambda s: 1 - s["errors"] / F.length(s["notice"])))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.col("places")["word"]).alias("first_word"), F.array_max(F.col("places")["word"]).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, fuzzy)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(close, F.lit(0.0))).alias("score"), "spans")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each web page; trigrams are learnt from the documents' declared languages."""
    docs = _table(spark, data_dir, "documents")
    languages = sorted(r.lang for r in docs.select("lang").dropna().distinct().collect())
    return page_languages(_table(spark, data_dir, "pages"), fit_languages(docs, languages), languages)


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return pack(_table(spark, data_dir, "documents"), tokenizer_file()).withColumnRenamed("crc32", "ids_crc32")


def group_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs overlap by 85 percent or more."""
    return overlap_groups(_table(spark, data_dir, "documents"), size=4, percent=85)


def link_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label whose cosine is 0.93 or more, and their groups."""
    return similar_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids by chunk, as a checksum, and whether they decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(_table(spark, data_dir, "documents"), model).select(
        "doc_id", "chunk", "first_token", "n_tokens", F.crc32("ids").alias("ids_crc32"), "restored")


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn so that their words are spread as in the benchmark's texts."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=5)


def measure_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether they exceed a context of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = count_tokens(_table(spark, data_dir, "documents"), tokenizer)
    return found.withColumn("over_limit", F.col("n_tokens") > 2048)
