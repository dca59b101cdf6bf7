"""Texts whose sets of word runs overlap almost wholly (Jaccard similarity), and their groups.

1. Each set is ordered by hash, but runs that are common in the corpus come last. Two sets that are
   similar enough share a run among the first few of that order, so common passages bring few texts
   together. Runs with low hashes are counted first. The others are counted only in texts that have
   too few rare ones among those, as near copies do.
2. Texts that share such a run form a tile, in bands of size; only near bands can match.
3. At the first run that two sets share, all they have in common is still to come. So what is left of either
   set from there on bounds their overlap. A near copy's own changes stand first in its set and lower that
   bound, which keeps apart copies of one text that have changed too much.
4. Hashed bitmaps bound each pair's overlap once more by counting bits. The pairs left are
   decided by intersecting the whole sorted sets.
5. Each text is first compared with one neighbour from each of its tiles, and with the text there that has the
   fewest changes of its own: whatever is similar to any copy is most likely similar to that one. The order by
   size is blurred in several ways, so texts that share many tiles meet different neighbours there. Then the
   texts outside a tile's largest group are compared with all texts of other groups there. So no link between
   groups is lost, and a large group of copies never gives all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nosewise.llm import rolling
from nosewise.llm.components import components
from nosewise.llm.tables import Marks, discard, marked_slots, small_batches, stored, tasks, with_package

#: Runs in so many texts or more are common; each step makes them come later in a set's order.
COMMON = 8, 64, 512, 4096
COMMON_SLOTS_LOG = 24
BITMAP_BITS = 1024
SUSPECT_SLOTS_LOG = 23
#: In how many orders the texts of tiles stand, so that texts that share all tiles meet few others in all.
ORDERS = 4


def _first(n: int, percent: int) -> int:
    """Among how many of a set's n runs, in the common order, one is shared with each set that is similar enough."""
    return n + percent * n // -100 + 1


def _slots(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(16)).astype(np.int64) & ((1 << COMMON_SLOTS_LOG) - 1)


def _runs_to_count(batches: Iterator[pa.RecordBatch], size: int, percent: int, common: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The runs of each text with low hashes; or, knowing which of those are common, the others where too few are rare."""
    below = np.uint64(min(1.0, 0.015 * (100 - percent)) * (2**64 - 2**12))
    for b in small_batches(batches):
        chosen = [np.zeros(0, np.uint64)]
        for own in rolling.shingle_sets(*rolling.text_bytes(b.column(0)), size):
            low = np.searchsorted(own, below)
            if common is None:
                chosen.append(own[:low].copy())
            elif np.count_nonzero(common[_slots(own[:low])] == 0) < _first(len(own), percent):
                chosen.append(own[low:].copy())
        runs, n = np.unique(np.concatenate(chosen), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n)], ["run", "n"])


def _common_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up the counts of runs that were dealt to one task, and keep the common ones."""
    rows = [np.stack([c.to_numpy() for c in b.columns]) for b in batches if b.num_rows]
    if rows:
        run, n = np.concatenate(rows, axis=1)
        order = np.argsort(run)
        run, n = run[order], n[order]
        first = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        total = np.add.reduceat(n, first)
        keep = total >= least
        yield pa.RecordBatch.from_arrays([pa.array(run[first][keep]), pa.array(total[keep])], ["run", "count"])


def _commonness(texts: DataFrame, size: int, percent: int) -> np.ndarray:
    """How common the runs of each slot are, in the steps of COMMON; a table of fixed size."""
    spark = texts.sparkSession
    slot = F.shiftrightunsigned("run", 16).bitwiseAND(F.lit((1 << COMMON_SLOTS_LOG) - 1))

    def counted(runs: DataFrame) -> np.ndarray:
        made: list[str] = []
        counts = runs.repartition(tasks(spark), "run").mapInArrow(partial(_common_runs, least=COMMON[0]), "run long, count long")
        found = stored(counts.select(slot.alias("slot"), "count"), "common", made)
        steps = sum(marked_slots(found.where(F.col("count") >= n), 1 << COMMON_SLOTS_LOG).astype(np.uint8) for n in COMMON)
        discard(spark, made)
        return steps

    low = counted(texts.mapInArrow(partial(_runs_to_count, size=size, percent=percent, common=None), "run long, n long"))
    known = spark.sparkContext.broadcast(low)
    high = counted(texts.mapInArrow(lambda b: _runs_to_count(b, size, percent, known.value), "run long, n long"))
    known.destroy()
    return np.maximum(low, high)


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own, digest_size=16).digest()


def _profiled(batches: Iterator[pa.RecordBatch], size: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        n, spare, digests, bitmaps, firsts = [], [], [], [], []
        for own in rolling.shingle_sets(*rolling.text_bytes(batch.column(1)), size):
            n.append(len(own))
            if not len(own):
                spare.append(0)
                digests.append(None)
                bitmaps.append(None)
                firsts.append(None)
                continue
            digests.append(_digest(own))
            bits = np.zeros(BITMAP_BITS, bool)
            bits[(own >> np.uint64(20)).astype(np.int64) % BITMAP_BITS] = True
            spare.append(len(own) - np.count_nonzero(bits))
            bitmaps.append(np.packbits(bits).view(np.int64))
            order = np.argsort(common[_slots(own)], kind="stable")  # hashes ascend already
            firsts.append(own[order[:_first(len(own), percent)]].view(np.int64))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(n, pa.int64()), pa.array(spare, pa.int64()), pa.array(digests, pa.binary()),
            pa.array(bitmaps, pa.list_(pa.int64())), pa.array(firsts, pa.list_(pa.int64()))],
            ["id", "n", "spare", "digest", "bitmap", "firsts"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of `key`, those whose key has another row."""
    held, shown = None, False  # the last row so far, and whether it was given out
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns])
        if held is not None:
            rows = np.concatenate([held, rows], axis=1)
        same = rows[0, 1:] == rows[0, :-1]
        keep = np.r_[False, same] | np.r_[same, False]
        last = bool(keep[-1])
        if shown:
            keep[0] = False
        held, shown = rows[:, -1:], last
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in rows], batch.schema.names)


def _may_match(n: np.ndarray, m: np.ndarray, overlap: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (n + m - overlap)


def _enough_left(n: Column, left: Column, m: Column, left_m: Column, percent: int) -> Column:
    """May two sets of n and m runs match if they share none before a run from which on `left` and `left_m` remain?

    As no more than the smaller set can be left, this also keeps apart sets whose sizes differ too much.
    """
    return F.least(left, left_m) * (100 + percent) >= (n + m) * percent


def _shared_bits() -> Column:
    """How many bits the bitmaps of a pair share. The sum is kept short, as Java leaves very long methods uncompiled."""
    return sum((F.bit_count(F.get("bitmap", F.lit(i)).bitwiseAND(F.get("bitmap_", F.lit(i)))) for i in range(BITMAP_BITS // 64)), F.lit(0))


def _room(percent: int) -> Column:
    """Do the bitmaps of a pair (columns n, spare, bitmap and n_, spare_, bitmap_) leave room for enough overlap?

    Two sets share at most one run for each bit that both have, and the runs that either set
    has beyond its number of bits (`spare`). The smaller of these bounds holds.
    """
    return (_shared_bits() + F.least("spare", "spare_")) * (100 + percent) >= (F.col("n") + F.col("n_")) * percent


def _whole_sets(batches: Iterator[pa.RecordBatch], size: int, suspects: Marks) -> Iterator[pa.RecordBatch]:
    """Sets of the texts that some pair needs, each once for each task."""
    seen: set[bytes] = set()
    for batch in small_batches(batches):
        rows = []
        for own in rolling.shingle_sets(*rolling.text_bytes(batch.column(0)), size):
            if len(own) and suspects[_slot(key := _digest(own))] and key not in seen:
                seen.add(key)
                rows.append((key, own.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], ["digest", "runs"])


def _slot(digest: bytes) -> int:
    return int.from_bytes(digest[:4], "big") >> (32 - SUSPECT_SLOTS_LOG)


def _intersected(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("runs_a"), batch.column("runs_b")):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.sort(np.concatenate([a, b]), kind="stable")
            keep.append(_may_match(len(a), len(b), np.count_nonzero(both[1:] == both[:-1]), percent))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def overlap_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose sets of `size`-word runs have a Jaccard similarity of at least `percent` / 100.

    Words are split at ASCII white space, A-Z lower-cased. Returns one row for each input row: the id
    column, n_shingles (size of the set) and component_id (the smallest id reachable over links, its
    own included). A text with fewer words has one run, all of it; a null text or one without words
    has none and is linked with nothing. Repeated rows are linked; null ids are never the smallest.
    """
    spark = with_package(docs.sparkSession)
    texts, made, sent = docs.select(F.col(id_col), F.col(text_col)), [], []
    shared = spark.sparkContext.broadcast(_commonness(texts.select(text_col), size, percent))  # of fixed size
    row = StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(
        "n long, spare long, digest binary, bitmap array<long>, firsts array<long>")])
    rows = stored(texts.mapInArrow(lambda b: _profiled(b, size, percent, shared.value), row), "profiles")
    shared.destroy()
    sets = stored(rows.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("least"), *(F.first(c).alias(c) for c in ("n", "spare", "bitmap", "firsts")))
        .withColumn("node", F.monotonically_increasing_id()), "sets", made)

    dealt = sets.select(F.posexplode("firsts").alias("place", "key"), "node", "n") \
        .select("key", "node", "n", (F.col("n") - F.col("place")).alias("left")) \
        .repartition(tasks(spark), "key").sortWithinPartitions("key")
    tiles = stored(dealt.mapInArrow(_shared, "key long, node long, n long, left long"), "tiles", made)

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        names = sets.select("node", "digest")
        for side in "ab":
            pairs = pairs.join(names.select(F.col("node").alias(side), F.col("digest").alias(f"digest_{side}")), side)
        left = stored(pairs, "pairs", made)
        needed = left.select(F.explode(F.array("digest_a", "digest_b")).alias("digest"))
        slot = F.shiftright(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), 32 - SUSPECT_SLOTS_LOG)
        suspects = spark.sparkContext.broadcast(Marks(marked_slots(needed.select(slot.alias("slot")), 1 << SUSPECT_SLOTS_LOG)))
        sent.append(suspects)
        whole = texts.select(text_col).mapInArrow(lambda b: _whole_sets(b, size, suspects.value), "digest binary, runs binary")
        # Not stored: both joins below read the same shuffled sets, which are the bulk of the data.
        whole = whole.join(needed.distinct(), "digest", "left_semi").groupBy("digest").agg(F.first("runs").alias("runs"))
        for side in "ab":
            left = left.join(whole.select(F.col("digest").alias(f"digest_{side}"), F.col("runs").alias(f"runs_{side}")), f"digest_{side}")
        return left.select("a", "b", "runs_a", "runs_b").mapInArrow(partial(_intersected, percent=percent), "a long, b long")

    band = F.floor(F.log("n") / max(1.000001 * math.log(100 / percent), 1e-3))
    bands = F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band")
    marks = sets.select("node", "n", "spare", "bitmap")

    blurred = F.log("n") + F.pmod(F.xxhash64(F.pmod("key", F.lit(ORDERS)), "node"), F.lit(1000)) * (math.log(100 / percent) / 2000)
    order = Window.partitionBy("key").orderBy(blurred, "node")
    near = tiles.withColumn("other", F.lead(F.struct("node", "n", "left")).over(order))
    banded = tiles.withColumn("band", band)
    plainest = banded.groupBy("key", "band").agg(F.max_by(F.struct("node", "n", "left"), F.struct(F.col("left") / F.col("n"), "node")).alias("other"))
    near = near.unionByName(banded.join(plainest, ["key", "band"]).select(near.columns))
    near = near.where((F.col("node") != F.col("other.node")) & _enough_left(*map(F.col, ("n", "left", "other.n", "other.left")), percent)) \
        .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()
    near = stored(near.join(marks.withColumnRenamed("node", "a"), "a").join(
        marks.select(F.col("node").alias("b"), *(F.col(c).alias(f"{c}_") for c in ("n", "spare", "bitmap"))), "b")
        .where(_room(percent)).select("a", "b"), "near", made)
    links = stored(linked(near), "links", made)
    groups = stored(components(links, made), "groups", made)

    # Texts outside their tile's largest group, each with all texts of other groups there that it may match.
    placed = tiles.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = placed.groupBy("key", "component").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("groups"), F.sum("size").alias("size")) \
        .where("groups > 1 and size > 2").select("key", "main")
    placed = stored(placed.join(main, "key").join(marks.drop("n"), "node").withColumn("band", band), "mixed", made)
    other = placed.select("key", "band", *(F.col(c).alias(f"{c}_") for c in ("node", "n", "left", "spare", "component", "bitmap")))
    apart = placed.where("component <> main").select(*(c for c in placed.columns if c != "band"), bands).join(other, ["key", "band"]).where(
        (F.col("component") != F.col("component_")) & ((F.col("component_") == F.col("main")) | (F.col("node") < F.col("node_")))
        & _enough_left(*map(F.col, ("n", "left", "n_", "left_")), percent) & _room(percent))
    apart = apart.select(F.least("node", "node_").alias("a"), F.greatest("node", "node_").alias("b")).distinct().join(near, ["a", "b"], "left_anti")
    groups = components(links.unionByName(linked(apart)), made)

    named = sets.select("digest", "node", "least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(named.join(smallest, "component").select("digest", "component_id"), "named")
    discard(spark, made)
    for marks_ in sent:
        marks_.destroy()
    found = rows.where("n > 0").join(named, "digest").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")
    return found.unionByName(rows.where("n = 0").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("id").alias("component_id")))
