"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts are trusted as examples; every other text is unlabelled and may
be toxic too, at a known rate (the class prior). The risk of calling a text clean is
estimated from the unlabelled texts less the toxic ones' expected part in it, and never
allowed below zero, which would reward over-fitting. Several small numpy classifiers learn
in parallel from all confirmed examples and separate shares of the unlabelled ones, and the
median of their scores counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nosewise.llm import rolling
from nosewise.llm.sums import summed
from nosewise.llm.tables import stored, with_package

SLOTS = 1 << 18
CHOSEN = 256
LEAST_EXCESS = 4.0
MEMBERS = 4
STEPS = 400
#: Words are letters and digits; all bytes beyond ASCII belong to words.
APART = np.ones(256, bool)
APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Besides whole words, their first bytes, so that inflected forms share what is learnt.
STEMS = (4, 5, 6)


def word_slots(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed slots of the words and stems of a block's texts, and the text of each."""
    low = rolling.LOWER.take(x)
    s, e = rolling.word_spans(low, at, APART)
    total, down = rolling.running(low)
    text = np.searchsorted(at, s, "right") - 1
    slots, texts = [], []
    for size in (None, *STEMS):
        own = slice(None) if size is None else e - s > size
        b = s[own]
        end = e[own] if size is None else b + size
        h = rolling.mix((total[end] - total[b]) * down[b] + np.uint64(0 if size is None else size))
        slots.append((h >> np.uint64(64 - 18)).astype(np.int64))
        texts.append(text[own])
    return np.concatenate(slots), np.concatenate(texts)


def _example_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for _, x, at in rolling.blocks(*rolling.text_bytes(batch.column(0))):
            slots, texts = word_slots(x, at) if len(x) else (np.zeros(0, np.int64),) * 2
            own = np.unique(texts * SLOTS + slots)
            cuts = np.searchsorted(own, np.arange(len(at)) * SLOTS)
            out += [(own[b:e] % SLOTS).astype(np.int32) for b, e in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(out, pa.list_(pa.int32())), batch.column(1)], ["slots", "toxic"])


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros((2, SLOTS + 1))
    for b in batches:
        toxic = b.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        sizes = np.diff(b.column("slots").offsets.to_numpy())
        flat = b.column("slots").flatten().to_numpy()
        of = np.repeat(toxic, sizes)
        for i, own in enumerate((flat[~of], flat[of])):
            counts[i, :SLOTS] += np.bincount(own, minlength=SLOTS)
            counts[i, SLOTS] += (toxic == bool(i)).sum()
    return counts


def _sigmoid(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_member(x: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Weights and offset of a linear classifier with the least non-negative positive-unlabelled risk."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    p, u = x[toxic], x[~toxic]
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = -1
    mean, square, late = np.zeros_like(w), np.zeros_like(w), np.zeros_like(w)
    if not len(p) or not len(u):
        return w
    for step in range(1, STEPS + 1):
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)  # sigmoid loss of calling a text clean
        slope_p = p.T @ (sp * (1 - sp)) / len(p)
        as_clean = u.T @ (su * (1 - su)) / len(u) - prior * slope_p
        if su.mean() - prior * sp.mean() < 0:
            grad = -as_clean  # below zero: step back out of the over-fitted part
        else:
            grad = as_clean - prior * slope_p
        grad = grad + 1e-5 * np.r_[w[:-1], 0]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad ** 2
        w -= 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        w[:-1] = np.maximum(w[:-1], 0)  # chosen words speak for toxicity only, so a long text can't outweigh them
        late += w * (step > STEPS // 2)
    return late / (STEPS - STEPS // 2)  # the mean of the later steps evens out their swings


def fit_toxicity(examples: DataFrame, text_col: str = "text", toxic_col: str = "toxic",
                 prior: float | None = None) -> np.ndarray:
    """A table of slot weights by member (SLOTS + 1 rows, the last one offsets).

    `examples` has texts and whether each is confirmed toxic (1) or unlabelled (0). `prior` is the
    share of toxic texts among the unlabelled; by default the share of confirmed ones among all.
    Word slots are chosen by how much more often toxic examples hold them.
    """
    with_package(examples.sparkSession)
    rows = stored(examples.select(text_col, F.col(toxic_col).cast("int").alias("toxic"))
                  .mapInArrow(_example_slots, "slots array<int>, toxic int"), "examples")
    clean, toxic = summed(rows, _slot_counts)
    n_clean, n_toxic = max(1.0, clean[-1]), max(1.0, toxic[-1])
    prior = prior if prior is not None else toxic[-1] / max(1.0, clean[-1] + toxic[-1])
    # How many standard deviations more toxic examples hold a slot than unlabelled texts would.
    expected = clean[:-1] / n_clean * n_toxic
    excess = (toxic[:-1] - expected) / np.sqrt(expected + 1)
    chosen = np.argsort(-excess, kind="stable")[:CHOSEN]
    chosen = np.sort(chosen[excess[chosen] > LEAST_EXCESS])

    def member(key: tuple, table: pa.Table) -> pa.Table:
        slots = table.column("slots").combine_chunks()
        row = np.repeat(np.arange(len(slots)), np.diff(slots.offsets.to_numpy()))
        flat = slots.flatten().to_numpy()
        held = np.isin(flat, chosen)
        x = np.zeros((len(slots), len(chosen)), np.float32)
        x[row[held], np.searchsorted(chosen, flat[held])] = 1
        w = fit_member(x, table.column("toxic").to_numpy().astype(bool), prior)
        return pa.table({"member": pa.array([key[0].as_py()], pa.int32()),
                         "weights": pa.array([w.astype(float)], pa.list_(pa.float64()))})

    share = F.array(F.pmod(F.xxhash64("slots"), F.lit(MEMBERS)).cast("int"))
    everyone = F.sequence(F.lit(0), F.lit(MEMBERS - 1))
    members = rows.withColumn("member", F.explode(F.when(F.col("toxic") == 1, everyone).otherwise(share))) \
        .groupBy("member").applyInArrow(member, "member int, weights array<double>").orderBy("member").collect()
    weights = np.zeros((SLOTS + 1, max(1, len(members))), np.float32)
    if not members:
        weights[-1] = -1
    for i, m in enumerate(members):
        weights[np.r_[chosen, SLOTS], i] = m["weights"]
    return weights


def _scored(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    useful = np.abs(weights[:-1]).sum(1) > 0
    for batch in batches:
        out = [np.zeros(0)]
        for _, x, at in rolling.blocks(*rolling.text_bytes(batch.column(1))):
            raw = np.tile(weights[-1].astype(float), (len(at) - 1, 1))
            if len(x):
                slots, texts = word_slots(x, at)
                held = useful[slots]
                own = np.unique(texts[held] * SLOTS + slots[held])
                np.add.at(raw, own // SLOTS, weights[own % SLOTS])
            out.append(np.median(_sigmoid(raw), axis=1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(out))], ["id", "score"])


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and score (0 to 1, higher: likelier toxic) of each whole text; an empty text scores as one without words."""
    spark = with_package(docs.sparkSession)
    shared = spark.sparkContext.broadcast(weights)  # a table of fixed size
    row = StructType([StructField(id_col, docs.schema[id_col].dataType)]).add("score", "double")
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(lambda b: _scored(b, shared.value), row)
