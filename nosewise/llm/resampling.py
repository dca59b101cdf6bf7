"""Drawing documents so that their runs of words are spread as in a target corpus.

Runs of one to three words are counted in buckets, over all documents and over all target texts. A document's
weight sums what its runs gain in likelihood under the target. Random noise that only depends on the
document's id makes the highest scores a weighted draw without replacement. The lowest drawn score is found
by counting: each job splits the interval that must hold it, and ties go on to the id.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nosewise.llm.sums import summed
from nosewise.llm.tables import stored, with_package
from nosewise.operators.numbering import numbered_in_order

#: A-Z become a-z, other ASCII signs than letters and digits become spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Each counting job splits an interval into 2 to this power parts.
SPLIT_BITS = 10


def _runs(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of one to three words."""
    words = (text or "").encode().translate(_WORDS).split()
    later = [b" " + w for w in words[1:]]
    one = [*map(crc32, words)]
    two = [*map(crc32, later, one)]  # goes on from the first word's checksum
    return len(words), np.array(one + two + [*map(crc32, later[1:], two)], np.int64) % buckets


def _counted(batches: Iterator[pa.RecordBatch], buckets: int) -> np.ndarray:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for text in batch.column(0):
            counts += np.bincount(_runs(text.as_py(), buckets)[1], minlength=buckets)
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log-likelihood that a run in each bucket gains under the target; each bucket counts one run more."""
    n, m, buckets = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (n + buckets) / ((s + 1) * (m + buckets))))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def noise(key: str) -> int:
    """Thousandths of a Gumbel variate that only depends on the key."""
    h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _scored(batches: Iterator[pa.RecordBatch], gain: np.ndarray, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            n, runs = _runs(text.as_py(), len(gain))
            weight = int(gain[runs].sum())
            rows.append((n, len(runs), weight, weight + noise(f"{seed}:{'' if key is None else key}")))
        cols = np.array(rows, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, cols)], ["id", "n_words", "n_features", "weight", "score"])


def _nth(rows: DataFrame, key: Column, k: int) -> tuple[int, int, int]:
    """The k-th largest value of an integer column, how many rows are above it, and how many have it."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    shift, within, above = max(0, (low ^ high).bit_length() - SPLIT_BITS), F.lit(True), 0
    while True:
        part = F.shiftright(key, shift)
        for value, n in sorted(rows.where(within).groupBy(part.alias("part")).count().collect(), reverse=True):
            if above + n >= k:
                break
            above += n
        if not shift:
            return value, above, n
        within, shift = part == value, max(0, shift - SPLIT_BITS)


def highest(rows: DataFrame, keys: list[Column], k: int) -> Column:
    """Which rows are the k highest by some integer columns; the last one must tell all rows apart."""
    taken, tied = F.lit(False), F.lit(True)
    for key in keys:
        if k <= 0:
            break
        value, above, n = _nth(rows.where(tied), key, k)
        taken, tied, k = taken | (tied & (key > value)), tied & (key == value), k - above
        if n == k:
            return taken | tied
    return taken


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
             seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw `percent` of the documents that have `min_words` words, likelier ones in the target's texts first.

    Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased. Returns one row
    for each document: the id column (whole numbers), n_features (runs of one to three words), weight, score
    and rank (from 1 by falling score, then rising id; null if not drawn). Null and empty texts have no runs and weight
    0. Rows with one id have the same noise; of such rows with equal scores any may be drawn. Null ids come
    last among ties. Without target texts all runs count as equally likely there; no documents give no rows.
    """
    spark, kind = with_package(docs.sparkSession), docs.schema[id_col].dataType
    count = partial(_counted, buckets=buckets)
    gain = gains(summed(docs.select(text_col), count), summed(target.select(text_col), count))
    row = StructType().add("id", kind)
    for c in ("n_words", "n_features", "weight", "score"):
        row.add(c, "long")
    scored = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(partial(_scored, gain=gain, seed=seed), row)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    falling_id = F.coalesce(F.bitwise_not(F.col("id").cast("long")), F.lit(-2**63))
    drawn = highest(eligible, [F.col("score"), falling_id, F.col("row")], percent * eligible.count() // 100)
    drawn = drawn & (F.col("n_words") >= min_words)
    out = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    ranked = numbered_in_order(scored.where(drawn), [F.desc("score"), falling_id.desc()], "rank", first=1)
    return ranked.select(*out, "rank").unionByName(scored.where(~drawn).select(*out, F.lit(None).cast("long").alias("rank")))
