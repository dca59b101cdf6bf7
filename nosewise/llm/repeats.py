"""Long passages that occur more than once anywhere in a corpus, found by prefix-free parsing.

Every stretch of `length` bytes is named by its trigger: the place inside it whose
rolling hash is least. Stretches with one trigger start side by side, so triggers cut
each text into phrases. Phrases with the bytes that their stretches cover form a
dictionary, the texts become a parse over it, and copied passages give equal entries.

1. A phrase whose trigger string occurs once holds no repeated stretch.
2. A dictionary entry that occurs twice in the parse is repeated as a whole.
3. What is left are entries at the edges of copied passages. Their suffixes, cut at
   `length` bytes and ordered by fingerprint, are merged over the whole corpus;
   equal neighbours in that order are repeated stretches.

Each step asks the same question of a set of 64-bit values: which occur elsewhere?
Every part of the corpus sends its distinct values, dealt by value, so that a string
shared by a third of all texts costs one value for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from nosewise.llm import rolling
from nosewise.llm.tables import small_batches, stored, tasks, with_package

#: Bytes of text that are handled together; more makes the exchanged values denser.
PART_BYTES = 8 << 20


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many texts each: their ids, where each ends, and all bytes, compressed."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        data, at = rolling.text_bytes(batch.column(1))
        first = 0
        while first < batch.num_rows:
            end = max(first + 1, int(np.searchsorted(at, at[first] + PART_BYTES, "right")) - 1)
            raw = data[at[first]:at[end]].tobytes()
            ids = batch.column(0).slice(first, end - first)
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([(at[first:end + 1] - at[first]).tolist()], pa.list_(pa.int64())),
                pa.array([pa.compress(raw, "zstd", asbytes=True)], pa.binary()),
            ], ["part", "ids", "at", "texts"])
            number += 1
            first = end


def _unpacked(at: list, texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    at = np.array(at, np.int64)
    raw = pa.decompress(texts, decompressed_size=int(at[-1]), codec="zstd", asbytes=True) if at[-1] else b""
    return np.frombuffer(raw, np.uint8), at


def _least(a: np.ndarray, width: int) -> np.ndarray:
    """The least value in each window of `width` neighbours."""
    n = len(a)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = a
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def phrases(x: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of a block: first start, end of the starts, trigger string, dictionary entry; and the running sum."""
    k = max(1, length // 4)
    total, down = rolling.running(x)
    none = np.zeros(0, np.int64)
    if len(x) < length:
        return none, none, none.astype(np.uint64), none.astype(np.uint64), total
    grams = rolling.mix((total[k:] - total[:-k]) * down[:len(x) - k + 1])
    bits = np.uint64(int(len(x)).bit_length())
    backwards = np.arange(len(grams) - 1, -1, -1, dtype=np.uint64)  # of equal strings the last one is the trigger
    least = _least(((grams >> bits) << bits) | backwards, length - k + 1)
    inside = np.zeros(len(least) + 2, bool)  # stretches that lie within one text
    for b, e in zip(at[:-1].tolist(), at[1:].tolist()):
        if e - b >= length:
            inside[b + 1:e - length + 2] = True
    turn = np.ones(len(least) + 1, bool)
    turn[1:-1] = least[1:] != least[:-1]
    first = np.flatnonzero(inside[1:-1] & (turn[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (turn[1:] | ~inside[2:])) + 1
    trigger = len(grams) - 1 - (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    entry = rolling.mix((total[end - 1 + length] - total[first]) * down[first] + (end - first).astype(np.uint64))
    # Triggers are least values, so they are spread again before they are dealt by value.
    return first, end, rolling.mix(grams[trigger]), entry, total


def _dealt(values: np.ndarray, ways: int) -> np.ndarray:
    """Where the values of each of `ways` equal ranges begin in the ascending array."""
    bounds = [(i << 64) // ways for i in range(1, ways)]
    return np.r_[0, np.searchsorted(values, np.array(bounds, np.uint64)), len(values)]


def _sent(part: int, values: np.ndarray, ways: int) -> pa.RecordBatch:
    """A part's distinct values, a row for each range: ascending steps by byte plane, which compress well."""
    distinct, counts = np.unique(values, return_counts=True)
    cuts = _dealt(distinct, ways)
    ways_, steps, again = [], [], []
    for i in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
        own = distinct[cuts[i]:cuts[i + 1]]
        ways_.append(i)
        steps.append(np.diff(own, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes())
        again.append(np.packbits(counts[cuts[i]:cuts[i + 1]] > 1).tobytes())
    return pa.RecordBatch.from_arrays([
        pa.array(ways_, pa.int32()), pa.array([part] * len(ways_), pa.int64()), pa.array(steps, pa.binary()),
        pa.array(again, pa.binary())], ["way", "part", "steps", "again"])


_SENT = "way int, part long, steps binary, again binary"


def _compared(rows: pa.Table) -> pa.Table:
    """For the values of one range: does each occur twice or more, and is this part its first holder?"""
    parts = rows.column("part").to_numpy()
    rows = rows.take(pa.array(np.argsort(parts, kind="stable")))
    held, twice = [], []
    for steps, again in zip(rows.column("steps").to_pylist(), rows.column("again").to_pylist()):
        own = np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
        held.append(np.cumsum(own, dtype=np.uint64))
        twice.append(np.unpackbits(np.frombuffer(again, np.uint8), count=len(own)).astype(bool))
    values, twice_all = np.concatenate(held), np.concatenate(twice)
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    begins = np.flatnonzero(new)
    repeated = (np.diff(np.r_[begins, len(values)]) > 1) | np.logical_or.reduceat(twice_all[order], begins)
    found, leads = np.zeros(len(values), bool), np.zeros(len(values), bool)
    found[order] = np.repeat(repeated, np.diff(np.r_[begins, len(values)]))
    leads[order[begins]] = True
    cuts = np.cumsum([0, *map(len, held)])
    flags = [(np.packbits(found[b:e]).tobytes(), np.packbits(leads[b:e]).tobytes()) for b, e in zip(cuts, cuts[1:])]
    return pa.table({"way": rows.column("way"), "part": rows.column("part"),
                     "found": pa.array([f for f, _ in flags], pa.binary()),
                     "leads": pa.array([f for _, f in flags], pa.binary())})


def _answers(sent: DataFrame, name: str) -> DataFrame:
    """One row for each part with the answers for its values, in the order of the ranges."""
    found = sent.groupBy("way").applyInArrow(_compared, "way int, part long, found binary, leads binary")
    return found.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("way", "found", "leads"))).alias(name))


def _read(values: np.ndarray, answers: list | None, ways: int) -> tuple[np.ndarray, np.ndarray]:
    """The answers for an array of values that was sent."""
    distinct, back = np.unique(values, return_inverse=True)
    cuts = _dealt(distinct, ways)
    found, leads = np.zeros(len(distinct), bool), np.zeros(len(distinct), bool)
    for a in answers or []:
        b, e = cuts[a["way"]], cuts[a["way"] + 1]
        found[b:e] = np.unpackbits(np.frombuffer(a["found"], np.uint8), count=e - b)
        leads[b:e] = np.unpackbits(np.frombuffer(a["leads"], np.uint8), count=e - b)
    return found[back], leads[back]


class _Part:
    """The phrases of one part, with what is known of them."""

    def __init__(self, at: list, texts: bytes, length: int) -> None:
        self.data, self.at = _unpacked(at, texts)
        self.length = length
        found = [(first, x, *phrases(x, inner, length)[:4], self.at[first])
                 for first, x, inner in rolling.blocks(self.data, self.at)]
        self.first = np.concatenate([np.zeros(0, np.int64), *(f[2] + f[6] for f in found)])
        self.end = np.concatenate([np.zeros(0, np.int64), *(f[3] + f[6] for f in found)])
        self.triggers, self.entries = (
            np.concatenate([np.zeros(0, np.uint64), *(f[i] for f in found)]) for i in (4, 5))

    def values(self) -> np.ndarray:
        return np.concatenate([self.triggers, self.entries])

    def settle(self, answers: list | None, ways: int) -> None:
        """Which phrases are repeated as a whole, and which need their suffixes compared."""
        found, leads = _read(self.values(), answers, ways)
        n = len(self.first)
        self.whole = found[n:]
        shown = np.zeros(n, bool)  # one place of each entry stands for all
        shown[np.unique(self.entries, return_index=True)[1]] = True
        self.compare = found[:n] & (~self.whole | (leads[n:] & shown))

    def suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the stretches of the phrases to compare, and where each starts."""
        prints, starts = [], []
        first, end = self.first[self.compare], self.end[self.compare]
        for number, x, _ in rolling.blocks(self.data, self.at):
            base = self.at[number]
            b, e = np.searchsorted(first, (base, base + len(x)))
            if b == e:
                continue
            counts = end[b:e] - first[b:e]
            p = np.repeat(first[b:e] - base - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            total, down = rolling.running(x)
            prints.append(rolling.mix((total[p + self.length] - total[p]) * down[p]))
            starts.append(p + base)
        if not prints:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return np.concatenate(prints), np.concatenate(starts)

    def removed(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the maximal runs of bytes under repeated stretches; `starts` are found one by one."""
        begin = np.concatenate([self.first[self.whole], starts])
        end = np.concatenate([self.end[self.whole], starts + 1]) - 1 + self.length
        order = np.argsort(begin, kind="stable")
        begin, end = begin[order], np.maximum.accumulate(end[order]) if len(order) else end
        text = np.searchsorted(self.at, begin, "right")
        new = np.ones(len(begin), bool)
        new[1:] = (begin[1:] > end[:-1]) | (text[1:] != text[:-1])
        return begin[new], end[np.r_[new[1:], True]] if len(new) else end


def _phrase_values(batches: Iterator[pa.RecordBatch], length: int, ways: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            yield _sent(r["part"], _Part(r["at"], r["texts"], length).values(), ways)


def _suffix_values(batches: Iterator[pa.RecordBatch], length: int, ways: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            part = _Part(r["at"], r["texts"], length)
            part.settle(r["phrases"], ways)
            yield _sent(r["part"], part.suffixes()[0], ways)


def _results(batches: Iterator[pa.RecordBatch], length: int, ways: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            r = {c: batch.column(c)[i].as_py() for c in ("at", "texts", "phrases", "suffixes")}
            part = _Part(r["at"], r["texts"], length)
            part.settle(r["phrases"], ways)
            prints, starts = part.suffixes()
            begin, end = part.removed(starts[_read(prints, r["suffixes"], ways)[0]])
            raw, at = part.data.tobytes(), part.at
            cuts = np.searchsorted(begin, at)
            kept, spans = [], []
            for b, e, i0, i1 in zip(at[:-1].tolist(), at[1:].tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                own = list(zip(begin[i0:i1].tolist(), end[i0:i1].tolist()))
                edges = [b, *(x for pair in own for x in pair), e]
                kept.append(b"".join(raw[x:y] for x, y in zip(edges[::2], edges[1::2])))
                spans.append([{"begin": x - b, "end": y - b} for x, y in own])
            yield pa.RecordBatch.from_arrays([
                batch.column("ids")[i].values, pa.array(np.diff(at), pa.int64()), pa.array(kept, pa.binary()),
                pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                ["id", "n_bytes", "kept_text", "removed"])


def _characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = []
        for kept, removed in zip(batch.column("kept_text").to_pylist(), batch.column("removed").to_pylist()):
            cuts, gone = [0], 0
            for span in removed:
                cuts.append(span["begin"] - gone)
                gone += span["end"] - span["begin"]
            # Each stretch is whole UTF-8 but for a character that a cut parts at either end.
            texts.append("".join(kept[b:e].decode(errors="ignore") for b, e in zip(cuts, [*cuts[1:], len(kept)])))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array([bool(r) for r in batch.column("removed").to_pylist()], pa.bool_())],
                                         ["id", "text", "cut"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                      as_text: bool = False) -> DataFrame:
    """Find every byte under a stretch of `length` bytes that also starts anywhere else in the corpus.

    Texts are taken as UTF-8 bytes; a stretch never crosses two texts, may overlap its copy,
    and all copies count, the first one too. Returns one row for each input row: the id
    column, n_bytes, kept_text (the remaining bytes joined) and removed (begin and end of
    each maximal run, in bytes). A null text is empty; texts shorter than `length` keep all
    bytes. Ids may repeat or be null: each row is judged on its own, and whole repeated rows
    are copies of each other. One text is handled in one task.

    With `as_text` the other columns are text (what remains, as characters; one that the edge of a
    removed passage parts goes as a whole) and cut (was anything removed?).
    """
    spark = with_package(docs.sparkSession)
    kind, ways = docs.schema[id_col].dataType, tasks(spark)
    packed = StructType([
        StructField("part", LongType()), StructField("ids", ArrayType(kind)),
        StructField("at", ArrayType(LongType())), StructField("texts", BinaryType())])
    parts = stored(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(_parts, packed), "texts")
    sent = parts.mapInArrow(partial(_phrase_values, length=length, ways=ways), _SENT)
    answered = parts.join(stored(_answers(sent, "phrases"), "phrases"), "part", "left")
    sent = answered.mapInArrow(partial(_suffix_values, length=length, ways=ways), _SENT)
    answered = answered.join(_answers(sent, "suffixes"), "part", "left")
    row = StructType([StructField(id_col, kind), *StructType.fromDDL(
        "n_bytes long, kept_text binary, removed array<struct<begin:long,end:long>>")])
    results = partial(_results, length=length, ways=ways)
    if as_text:  # in the same Python worker, whose memory then serves both steps
        row = StructType([row[id_col], *StructType.fromDDL("text string, cut boolean")])
        return answered.mapInArrow(lambda batches: _characters(results(batches)), row)
    return answered.mapInArrow(results, row)
