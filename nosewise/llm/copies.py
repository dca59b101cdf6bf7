"""Exact copies, found by progressive refinement: length, then prefix hash, then full hash.

Each step only looks further into texts that still have a possible partner. What a step
learns is kept in a table of fixed size (a slot says that two or more texts fell into it),
so it can be sent to every task however large the corpus is; a shared slot merely lets a
text through to the next step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nosewise.llm import rolling
from nosewise.llm.tables import marked_slots, small_batches, stored, with_package

LENGTH_SLOTS = 1 << 16
PREFIX_SLOTS = 1 << 20
PREFIX_BYTES = 64


def _shared_slots(slots: DataFrame, n: int) -> np.ndarray:
    """Which of n slots hold two rows or more."""
    return marked_slots(slots.groupBy("slot").count().where("count > 1"), n)


def _normal(text: np.ndarray) -> bytes:
    """One text with A-Z lower-cased. Texts are copied one by one, as a whole batch may be large."""
    return text.tobytes().lower()


def _prefix_slot(text: np.ndarray) -> int:
    key = hashlib.blake2b(_normal(text[:PREFIX_BYTES]), digest_size=8, salt=str(len(text)).encode()[-16:])
    return int.from_bytes(key.digest(), "little") % PREFIX_SLOTS


def _prefixes(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        text, at = rolling.text_bytes(batch.column(0))
        rows = np.flatnonzero(lengths[np.diff(at) % LENGTH_SLOTS]).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array([_prefix_slot(text[at[i]:at[i + 1]]) for i in rows], pa.int64())], ["slot"])


def _digests(batches: Iterator[pa.RecordBatch], lengths: np.ndarray, prefixes: np.ndarray,
             every: bool) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        text, at = rolling.text_bytes(batch.column(1))
        open_ = lengths[np.diff(at) % LENGTH_SLOTS]
        open_[open_] = [prefixes[_prefix_slot(text[at[i]:at[i + 1]])] for i in np.flatnonzero(open_)]
        digests = [hashlib.sha256(_normal(text[b:e])).hexdigest() if o or every else None
                   for b, e, o in zip(at[:-1], at[1:], open_)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(open_), pa.array(digests, pa.string())], ["id", "open", "digest"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", all_digests: bool = False) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z.

    Returns one row for each input row: the id column, keep_id (the largest id of the group),
    group_size, kept, and digest (SHA-256 of the normalised text, as hex). Texts without
    a possible partner are settled before their full text is hashed and have no digest, unless
    `all_digests` asks for one. Null texts count as empty and are copies of each other. Where
    the largest id itself is repeated, one of its rows is kept; null ids come last.
    """
    with_package(docs.sparkSession)
    length = F.coalesce(F.octet_length(text_col), F.lit(0))
    lengths = _shared_slots(docs.select((length % LENGTH_SLOTS).cast("long").alias("slot")), LENGTH_SLOTS)
    prefixes = _shared_slots(
        docs.select(text_col).mapInArrow(partial(_prefixes, lengths=lengths), "slot long"), PREFIX_SLOTS)
    row = StructType([StructField("id", docs.schema[id_col].dataType)]).add("open", "boolean").add("digest", "string")
    hashed = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        partial(_digests, lengths=lengths, prefixes=prefixes, every=all_digests), row)
    hashed = stored(hashed.withColumn("row", F.monotonically_increasing_id()), "digests")
    best = F.max(F.struct("id", "row"))
    groups = hashed.where("open").groupBy(F.col("digest").alias("of")).agg(best.alias("best"), F.count("*").alias("n")) \
        .where("n > 1")

    def own(shared: str, alone: Column) -> Column:
        return F.when(F.col("n").isNotNull(), F.col(shared)).otherwise(alone)

    # Settled rows get a key of their own, so that they do not meet in one task.
    key = F.coalesce(F.when(F.col("open"), F.col("digest")), F.concat(F.lit("row "), F.col("row")))
    return hashed.withColumn("key", key).join(groups, F.col("key") == F.col("of"), "left").select(
        F.col("id").alias(id_col), own("best.id", F.col("id")).alias("keep_id"),
        own("n", F.lit(1)).cast("long").alias("group_size"),
        own("best.row", F.col("row")).eqNullSafe(F.col("row")).alias("kept"), "digest")
