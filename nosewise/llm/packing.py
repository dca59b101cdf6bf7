"""Pack tokenised documents into training sequences of fixed length, best fit first.

Documents and open sequences are put in the order of their length and room. In each round
the longest documents left look up their successor, the sequences with the least room that
still holds them; where several want the same one, ranks decide; then the room is updated.
Documents of one length are interchangeable, and so are sequences with equal room. So the
sweep moves whole classes, at most as many as a sequence has tokens, and its result is a
short list of moves. Which document is which in its class is settled by ranks that the
tasks give out by themselves, so no step ever holds the documents of a class together.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nosewise.llm.tables import small_batches, stored, with_package

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDE = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Most words whose ids a worker remembers.
REMEMBERED = 100_000


class Words(dict):
    """Token ids (little-endian, 4 bytes each) of a space and a word, worked out once for each word.

    A single space always begins a new token unless white space stands beside it, so a text's
    ids are its words' ids joined. New words go through tiktoken with the tokenizer file's
    vocabulary, which is several times faster; texts with a special token's name don't.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        self.special = [t["content"] for t in content["added_tokens"]]
        # Byte-level vocabularies write a byte that isn't printable as the next free character from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in printable} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {bytes(byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in self.special}
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def plain(self, text: str) -> bytes:
        return np.array(self.fast.encode_ordinary(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _WIDE.search(text):
            first, *rest = _CUT.split(text)
            return self.plain(first) + b"".join(map(self.__getitem__, (r[1:] for r in rest)))
        first, *rest = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, rest))


words = lru_cache(1)(Words)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int,
            with_ids: bool) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    known, task, ranks = words(tokenizer), TaskContext.get().partitionId(), Counter()
    end = np.array([end_id], "<u4").tobytes()
    for batch in small_batches(batches):
        rows: list[tuple] = []
        for i, text in enumerate(batch.column(1)):
            ids = known.ids(text.as_py() or "") + end
            n = len(ids) // 4
            starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
            for k, (b, e) in enumerate(zip(starts, [*starts[1:], n])):
                own = ids[4 * b:4 * e]
                rows.append((i, k, b, e - b, zlib.crc32(own), ranks[e - b], own if with_ids else None))
                ranks[e - b] += 1
        of, piece, start, length, crc, rank, own = zip(*rows) if rows else [[]] * 7
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
            pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array([task] * len(rows), pa.int32()),
            pa.array(rank, pa.int64()), pa.array(own, pa.binary())],
            ["id", "piece", "start", "length", "crc32", "task", "rank", "ids"])


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Moves that place counts[n] documents of n tokens: rows of (length, first rank, first sequence, offset).

    Documents of that length from that rank on go one by one to the sequences from the first one on.
    """
    moves, room, opened = [], {}, 0  # room: ranges of sequences (first, how many) by room left
    order: list[int] = []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(order, length)
            size = order[at] if at < len(order) else capacity
            fits = size // length
            if at < len(order):
                first, n = room[size].pop()
                if not room[size]:
                    del room[size]
                    order.pop(at)
            else:
                first, n = opened, -(-left // fits)
                opened += n
            full = min(n, left // fits)  # these take as many documents as fit, the next one the remainder
            used, each = (full, fits) if full else (1, left)
            for k in range(each):
                moves.append((length, rank, first, capacity - size + k * length))
                rank += used
            left -= used * each
            for rest, b, m in ((size - each * length, first, used), (size, first + used, n - used)):
                if rest and m:
                    if rest not in room:
                        room[rest] = []
                        insort(order, rest)
                    room[rest].append((b, m))
    return np.array(moves, np.int64).reshape(-1, 4)


def _placing(moves: np.ndarray) -> Callable[[Column, Column], Column]:
    """Tells the sequence and the offset of each piece from its length and its rank among pieces of that length."""
    order = np.lexsort((moves[:, 1], moves[:, 0]))
    length, first, sequence, offset = moves[order].T
    key = (length << 44) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(n: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, rank = n.to_numpy(), rank.to_numpy()
        at = np.searchsorted(key, (n << 44) + rank, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank - first[at], "offset": offset[at]})

    return place


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
         end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with `end_id` and pack them into sequences of `capacity` tokens.

    `tokenizer` is the path of a byte-level BPE tokenizer file on every machine. Only longer documents
    are cut; their first piece takes the remainder. Returns a row for each piece: the id column, piece,
    start, length, crc32 of its ids (unsigned, 4 little-endian bytes each), sequence_id, offset, and
    ids as bytes if asked for. Null and empty texts are one end token; repeated rows are packed each.
    """
    with_package(docs.sparkSession)
    row = StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(
        "piece int, start long, length long, crc32 long, task int, rank long, ids binary")])
    pieces = stored(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(partial(
        _pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity, with_ids=with_ids), row), "pieces")
    held = pieces.groupBy("task", "length").count()
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = _placing(best_fit(counts, capacity))("length", F.col("rank") + F.col("before"))  # ids stay out of Python here
    return pieces.join(offsets, ["task", "length"]).select(
        F.col("id").alias(id_col), "piece", "start", "length", "crc32", *(["ids"] if with_ids else []), place.alias(f"{id_col}_place")) \
        .select("*", f"`{id_col}_place`.*").drop(f"{id_col}_place")
