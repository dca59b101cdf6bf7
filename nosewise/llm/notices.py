"""Licence notices in texts: exact phrases by words, and short notices with typing errors.

A notice with at most k errors, cut into k + 1 pieces, has at least one piece without any
(pigeonhole). Those pieces are searched as plain bytes, and only around them does the regex
library match the whole notice with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nosewise.llm import rolling
from nosewise.llm.tables import with_package

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices searched with errors: one for each ERROR_EVERY letters.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "under the apache license": "apache",
    "under the mit license": "mit",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
}
ERROR_EVERY = 10
#: Bytes between words, once A-Z are lower-cased.
APART = np.ones(256, bool)
APART[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
_PLAIN = np.where(APART, 32, np.arange(256)).astype(np.uint8)


@lru_cache
def _phrase_words(phrases: tuple[str, ...]) -> list[np.ndarray]:
    out = []
    for p in phrases:
        x = np.frombuffer(p.encode(), np.uint8)
        out.append(rolling.word_hashes(x, np.array([0, len(x)]), APART)[0])
    return out


def _spaced(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with one space for each run of bytes between words, and where each byte left stood before."""
    apart = APART[x]
    again = np.r_[False, apart[1:] & apart[:-1]][:len(x)]
    again[at[:-1][at[:-1] < len(x)]] = False  # a run ends with its text
    left = np.flatnonzero(~again)
    return _PLAIN[x[left]], left


@lru_cache
def _seeds(notices: tuple[str, ...]) -> list[tuple[int, int, bytes, int, int, regex.Pattern]]:
    """(notice, errors allowed, piece, where it stands in the notice, the notice's length, its pattern)."""
    out = []
    for i, text in enumerate(notices):
        t = _spaced(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))[0].tobytes()
        k = len(t) // ERROR_EVERY
        pattern = regex.compile(rb"(?b)(?:" + regex.escape(t) + b"){e<=%d}" % k)
        cuts = [len(t) * j // (k + 1) for j in range(k + 2)]
        out += [(i, k, t[b:e], b, len(t), pattern) for b, e in zip(cuts, cuts[1:])]
    return out


def _fuzzy(x: np.ndarray, at: np.ndarray, notices: tuple[str, ...]) -> list[tuple[int, int, int, int, int]]:
    """(text, notice, begin, end, errors) of each notice in a block, begin and end within the text.

    Texts are searched with one space for each run of bytes between words, so that wrapped lines
    cost no errors, and also as they are, where the three bytes of " & " come closer to " and ".
    """
    found = set()
    for y, left in (_spaced(x, at), (_PLAIN[x], np.arange(len(x)))):
        plain, starts = y.tobytes(), np.searchsorted(left, at)
        for i, k, piece, offset, size, pattern in _seeds(notices):
            p = plain.find(piece)
            while p >= 0:
                t = int(np.searchsorted(starts, p, "right")) - 1
                m = pattern.search(plain, max(int(starts[t]), p - offset - k), min(int(starts[t + 1]), p - offset + size + k))
                if m:
                    begin, end = int(left[m.start()] - at[t]), int(left[m.end() - 1] + 1 - at[t])
                    found.add((t, i, begin, end, sum(m.fuzzy_counts)))
                p = plain.find(piece, p + 1)
    best = []
    for own in sorted(found):  # of overlapping finds of one notice, the one with the fewest errors
        if not best or own[:2] != best[-1][:2] or own[2] >= best[-1][3]:
            best.append(own)
        elif own[4] < best[-1][4]:
            best[-1] = own
    return best


def _searched(batches: Iterator[pa.RecordBatch], phrases: tuple, notices: tuple) -> Iterator[pa.RecordBatch]:
    place = pa.struct([("phrase", pa.string()), ("word", pa.int64())])
    span = pa.struct([("notice", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("errors", pa.int32())])
    for batch in batches:
        n_words, places, spans = [], [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
        for first, x, at in rolling.blocks(*rolling.text_bytes(batch.column(1))):
            x = rolling.LOWER.take(x)
            words, before = rolling.word_hashes(x, at, APART) if len(x) else (np.zeros(0, np.uint64), at)
            n_words.append(np.diff(before))
            for text, own in zip(phrases, _phrase_words(phrases)):
                hits = np.flatnonzero(words[:len(words) - len(own) + 1] == own[0]) if len(words) >= len(own) else []
                for w in hits:
                    t = int(np.searchsorted(before, w, "right")) - 1
                    if w + len(own) <= before[t + 1] and (words[w:w + len(own)] == own).all():
                        places[first + t].append({"phrase": text, "word": int(w - before[t])})
            for t, i, b, e, errors in _fuzzy(x, at, notices):
                spans[first + t].append({"notice": notices[i], "begin": b, "end": e, "errors": errors})
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])),
            pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))], ["id", "n_words", "places", "spans"])


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Search each whole text, A-Z lower-cased, for phrases word by word and for notices with errors.

    Words are runs of digits, a-z and characters beyond ASCII. Returns one row for each input row:
    the id column, n_words, places (phrase and number of its first word, from 0) and spans (notice,
    begin and end in bytes, errors; line breaks, indentation and comment marks between words
    count as one space). Null and empty texts have no words, places or spans.
    """
    with_package(docs.sparkSession)
    row = StructType([StructField(id_col, docs.schema[id_col].dataType), *StructType.fromDDL(
        "n_words long, places array<struct<phrase:string,word:long>>, "
        "spans array<struct<notice:string,begin:long,end:long,errors:int>>")])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        partial(_searched, phrases=tuple(phrases), notices=tuple(notices)), row)
