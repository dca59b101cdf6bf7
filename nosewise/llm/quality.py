"""Quality scores from document statistics: a Gaussian-kernel ridge model, calibrated.

Random Fourier features turn the Gaussian kernel into a plain linear model of fixed width,
whose normal equations are sums over rows and so are added up by Spark. The raw scores are
then turned into probabilities by isotonic regression over a histogram of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nosewise.llm import rolling
from nosewise.llm.sums import summed
from nosewise.llm.tables import small_batches, stored, with_package

#: Kinds of bytes: lower case, upper case, digits, white space, line ends, beyond ASCII, sentence marks, other marks.
_KIND = np.full(256, 7, np.uint8)
for _k, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 11, 12, 13, 32), (10,), range(128, 256), b",.;:'\"-?")):
    _KIND[list(_bytes)] = _k
STATISTICS = 22
FEATURES = 256
WIDTH = 4.0
RIDGE = 1e-3
BINS = 400
#: Rows that are lifted to FEATURES columns at once, so that a task's memory doesn't grow with its rows.
ROWS_AT_ONCE = 2048


def statistics(column: pa.Array) -> np.ndarray:
    """STATISTICS numbers for each text: kinds of bytes, word lengths, repetition, lines. An empty text has zeros."""
    out = []
    for _, x, at in rolling.blocks(*rolling.text_bytes(column)):
        rows = np.zeros((len(at) - 1, STATISTICS))
        out.append(rows)
        if not len(x):
            continue
        kind = _KIND.take(x)
        words, before = rolling.word_hashes(x, at)
        s, e = rolling.word_spans(x, at)
        sizes, plain = e - s, kind[e - 1]
        marks = np.r_[0, np.cumsum((kind[:-1] == 7) & (kind[1:] == 7)), 0]
        for i, (b, end, w0, w1) in enumerate(zip(at[:-1], at[1:], before[:-1], before[1:])):
            n, m = end - b, w1 - w0
            if not n:
                continue
            r = rows[i]
            r[:8] = np.bincount(kind[b:end], minlength=8) / n
            r[8], r[9] = np.log1p(n), np.log1p(m)
            r[20] = (marks[end - 1] - marks[b]) / n
            if not m:
                continue
            own, length = np.sort(words[w0:w1]), sizes[w0:w1]
            new = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            counts = np.diff(np.r_[new, m])
            r[10], r[11], r[12] = length.mean() / 10, length.std() / 10, length.max() / n
            r[13], r[14] = len(new) / m, counts.max() / m
            r[15] = np.log(len(new)) / np.log(m + 1)
            r[16] = np.mean(words[w0 + 1:w1] == words[w0:w1 - 1]) if m > 1 else 0
            last = np.bincount(plain[w0:w1], minlength=8) / m
            r[17], r[18], r[19] = last[6], last[7], last[1]
            r[21] = np.square(counts / m).sum()
    return np.concatenate(out) if out else np.zeros((0, STATISTICS))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = statistics(batch.column(1))
        values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), STATISTICS).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "statistics"])


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored statistics of each whole text: id, statistics array<double>."""
    with_package(docs.sparkSession)
    row = StructType([StructField("id", docs.schema[id_col].dataType),
                      *StructType.fromDDL("statistics array<double>")])
    return stored(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(_measured, row), "statistics")


@dataclass
class QualityModel:
    """Fitted arrays of fixed size."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features: inner products approximate a Gaussian kernel over scaled statistics."""
        draw = np.random.default_rng(11)
        turn = draw.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
        shift = draw.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((rows - self.mean) / self.scale @ turn + shift) * np.sqrt(2 / FEATURES)
        return np.c_[waves, np.ones(len(rows))]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        parts = range(0, max(len(rows), 1), ROWS_AT_ONCE)
        raw = np.concatenate([self.lifted(rows[i:i + ROWS_AT_ONCE]) @ self.weights for i in parts])
        return np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return self.levels[self.bins(rows)]


def _added(batches: Iterator[pa.RecordBatch], part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of an array that `part` makes of the statistics and labels of ROWS_AT_ONCE rows."""
    total = part(np.zeros((0, STATISTICS)), np.zeros(0))
    for batch in batches:
        x = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
        y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
        for i in range(0, len(y), ROWS_AT_ONCE):
            total = total + part(x[i:i + ROWS_AT_ONCE], y[i:i + ROWS_AT_ONCE])
    return total


def isotonic(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The non-decreasing rates nearest to positive / total, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for p, n in zip(positive.tolist(), total.tolist()):
        pools.append([p, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            p, n, k = pools.pop()
            pools[-1] = [pools[-1][0] + p, pools[-1][1] + n, pools[-1][2] + k]
    return np.concatenate([np.full(int(k), p / n if n else 0.5) for p, n, k in pools])


def fit_quality(examples: DataFrame) -> QualityModel:
    """Fit on rows with `statistics` and `label` (0 or 1): three sums over all rows, nothing sampled.

    Without any example the model gives 0.5 for every text.
    """
    def moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.stack([x.sum(0), np.square(x).sum(0), np.full(STATISTICS, len(x))])

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.lifted(x)
        return np.c_[z.T @ z, z.T @ (2 * y - 0.5)]  # labels at 1.5 and -0.5 keep raw scores inside the bins' range

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = model.bins(x)
        return np.stack([np.bincount(at, y, BINS), np.bincount(at, minlength=BINS)])

    total, squares, n = summed(examples, partial(_added, part=moments))
    n = np.maximum(n, 1)
    mean = total / n
    model = QualityModel(mean, np.sqrt(np.maximum(squares / n - mean ** 2, 0)) + 1e-6,
                         np.zeros(FEATURES + 1), np.full(BINS, 0.5))
    sums = summed(examples, partial(_added, part=equations))
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * n[0] / FEATURES * np.eye(FEATURES + 1) + 1e-9 * np.eye(FEATURES + 1), sums[:, -1])
    positive, count = summed(examples, partial(_added, part=histogram))
    if count.sum():
        rate = positive.sum() / count.sum()  # a little of the mean rate steadies bins with few rows
        model.levels = isotonic(positive + 0.01 * rate, count + 0.01)
    return model


def _scored(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["id", "score"])


def score_quality(statistics: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """id and score (0 to 1, higher: better) for each row of measured()."""
    row = StructType([StructField(id_col, statistics.schema["id"].dataType)]).add("score", "double")
    return statistics.select("id", "statistics").mapInArrow(lambda b: _scored(b, model), row)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows, all columns unchanged, whose whole text scores at least `least`."""
    with_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(model.scores(statistics(batch.column(at))) >= least))

    return docs.mapInArrow(good, docs.schema)
