"""The language of web pages, by fusing what text, markup, address and host say.

Text likelihoods come from byte trigrams counted over a labelled corpus. Two more grouped
aggregations over all pages turn other signs into evidence: how often each declared markup
language goes with each language of the text, and which languages a host serves, smoothed
towards its address suffix and that towards all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nosewise.llm import rolling
from nosewise.llm.sums import summed
from nosewise.llm.tables import stored, with_package

SLOTS = 1 << 14
#: A text says no more than so many independent trigrams would.
TEXT_WEIGHT = 60.0
#: How many pages a suffix' or the corpus' shares count for against a host's own pages.
PRIOR_PAGES = 5.0
_HIDDEN = re.compile(rb"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
_DECLARED = re.compile(rb"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})")


def _trigrams(x: np.ndarray) -> np.ndarray:
    x = rolling.LOWER.take(x).astype(np.uint32)
    h = (x[:-2] * np.uint32(65599 * 65599 % 2**32) + x[1:-1] * np.uint32(65599) + x[2:]) * np.uint32(2654435761)
    return (h >> np.uint32(18)).astype(np.int64)


def fit_languages(docs: DataFrame, languages: list[str], lang_col: str = "lang", text_col: str = "text") -> np.ndarray:
    """Log-probabilities of trigram slots for each language, from every labelled text."""
    with_package(docs.sparkSession)

    def counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((len(languages), SLOTS))
        for b in batches:
            data, at = rolling.text_bytes(b.column(1))
            for lang, s, e in zip(b.column(0).to_pylist(), at[:-1], at[1:]):
                if e - s > 2:
                    out[languages.index(lang)] += np.bincount(_trigrams(data[s:e]), minlength=SLOTS)
        return out

    total = summed(docs.where(F.col(lang_col).isin(languages)).select(lang_col, text_col), counts) + 0.5
    return np.log(total / total.sum(1, keepdims=True))


def _visible(html: bytes) -> bytes:
    return _HIDDEN.sub(b" ", html)


def _evidence(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, declared, hosts, suffixes = [], [], [], []
        for url, html in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            html = (html or "").encode()
            x = np.frombuffer(_visible(html), np.uint8)
            logs = np.zeros(len(model))
            if len(x) > 2:
                own = _trigrams(x)
                logs = model[:, own].mean(1) * min(len(own), TEXT_WEIGHT)
            p = np.exp(logs - logs.max())
            text.append((p / p.sum()).tolist())
            tag = _DECLARED.search(html)
            declared.append(tag[1].decode().lower() if tag else None)
            try:
                host = urlsplit(url or "").hostname
            except ValueError:
                host = None
            hosts.append(host)
            suffixes.append(host.rpartition(".")[2] if host else None)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(text, pa.list_(pa.float64())), pa.array(declared, pa.string()),
            pa.array(hosts, pa.string()), pa.array(suffixes, pa.string())], ["id", "text", "declared", "host", "suffix"])


def page_languages(pages: DataFrame, model: np.ndarray, languages: list[str], id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The likeliest language of each page: id, lang, confidence, text_lang, declared, host.

    A page's own text doesn't count in its host's shares. Missing text, markup or addresses are
    no evidence; with none at all the corpus' commonest language wins, and ties go to the first language.
    Without languages to choose from all of these are null. Repeated rows each count as a page.
    """
    if not languages:
        unknown = [F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("confidence", "double"), ("text_lang", "string"), ("declared", "string"), ("host", "string"))]
        return pages.select(id_col, *unknown)
    with_package(pages.sparkSession)
    row = StructType([StructField("id", pages.schema[id_col].dataType), *StructType.fromDDL(
        "text array<double>, declared string, host string, suffix string")])
    found = stored(pages.select(F.col(id_col), F.col(url_col), F.col(html_col)).mapInArrow(
        lambda b: _evidence(b, model), row), "evidence")
    n = len(languages)

    def shares(*keys: str) -> DataFrame:
        """Pages by language, added up by key: a small array for each key and task."""
        sums = F.array(*[F.sum(F.col("text")[i]) for i in range(n)])
        return found.groupBy(*keys).agg(sums.alias("_".join(("n", *keys)))).dropna(subset=list(keys))

    def smoothed(own: str, wider: Column, less: Column | None = None) -> Column:
        """Shares of `own` counts with PRIOR_PAGES more pages dealt as in `wider`."""
        counts = F.coalesce(F.col(own), F.array(*[F.lit(0.0)] * n))
        if less is not None:
            counts = F.when(F.col(own).isNull(), counts).otherwise(
                F.zip_with(counts, less, lambda a, b: F.greatest(a - b, F.lit(0.0))))
        mass = F.zip_with(counts, wider, lambda a, b: a + b * PRIOR_PAGES)
        return F.transform(mass, lambda a: a / F.aggregate(mass, F.lit(0.0), lambda x, y: x + y))

    total = np.array(found.agg(*[F.coalesce(F.sum(F.col("text")[i]), F.lit(0.0)) for i in range(n)]).first()) + 1.0
    everywhere = F.array(*[F.lit(float(x)) for x in total / total.sum()])
    joined = found.join(shares("suffix"), "suffix", "left").join(shares("host"), "host", "left") \
        .join(shares("declared"), "declared", "left")
    # P(declared | language), but for a constant: the declared language's shares over those of all pages.
    said = F.when(F.col("n_declared").isNull(), F.array(*[F.lit(1.0)] * n)).otherwise(
        F.zip_with(smoothed("n_declared", everywhere, F.col("text")), everywhere, lambda a, b: a / b))
    joined = joined.withColumn("wide", smoothed("n_suffix", everywhere, F.col("text")))
    joined = joined.withColumn("prior", smoothed("n_host", F.col("wide"), F.col("text"))).withColumn("said", said)
    joined = joined.withColumn("p", F.array(*[F.col("text")[i] * F.col("prior")[i] * F.col("said")[i] for i in range(n)]))
    best = F.array_max("p")
    names = F.array(*[F.lit(x) for x in languages])

    def name(shares_: Column) -> Column:
        return F.element_at(names, F.array_position(shares_, F.array_max(shares_)).cast("int"))

    return joined.select(
        F.col("id").alias(id_col), name(F.col("p")).alias("lang"),
        (best / F.aggregate("p", F.lit(0.0), lambda x, y: x + y)).alias("confidence"),
        name(F.col("text")).alias("text_lang"), "declared", "host")
