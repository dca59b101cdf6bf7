"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

All vectors are projected on the same random directions. Along each direction the sorted
projections are searched with a window around every vector; a pair that falls into enough
windows is a candidate and its cosine is worked out in full. Window width and count follow
from the wanted cosine and recall. A first direction also cuts every label into cells, so
that only neighbouring cells meet, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from math import comb, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nosewise.llm.components import components
from nosewise.llm.tables import stored, with_package

DIRECTIONS = 16
RECALL = 0.9999
BLOCK_ROWS = 2048


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).normal(size=(size, DIRECTIONS + 1))


def least_count(hit: float = 0.9545) -> int:
    """The most collisions that a pair at the wanted cosine still reaches with probability RECALL."""
    tail = 0.0
    for k in range(DIRECTIONS + 1):
        tail += comb(DIRECTIONS, k) * hit ** k * (1 - hit) ** (DIRECTIONS - k)
        if tail > 1 - RECALL:
            return k
    return 0


def _prepared(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes, with a digest of the direction and the cell; nulls for those that can't be compared."""
    width = 4 * sqrt(2 - 2 * cosine)  # nearly all matching pairs lie closer than that
    for batch in batches:
        digests, cells, units = [], [], []
        for label, v in zip(batch.column(1), batch.column(2)):
            x = np.array(v.as_py() or [], float) if label.is_valid else np.zeros(0)
            norm = float(np.linalg.norm(x / (scale := np.abs(x).max()))) * scale if len(x) and np.isfinite(x).all() and x.any() else 0.0
            if not norm:
                digests.append(None)
                cells.append(None)
                units.append(None)
                continue
            unit = x / norm
            digests.append(hashlib.blake2b(x.tobytes(), digest_size=16).digest())
            cells.append(int(np.floor(unit @ directions(len(x))[:, -1] / width)))
            units.append(unit.tobytes())
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(cells, pa.int32()),
            pa.array(units, pa.binary())], ["id", "label", "digest", "cell", "unit"])


def _tile_links(rows: pa.Table, cosine: float) -> pa.Table:
    """Links between the two blocks of a tile: how many each vector has, and the smallest node it reaches here."""
    left = rows.column("left").to_numpy(zero_copy_only=False)
    right = rows.column("right").to_numpy(zero_copy_only=False)
    node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
    x = np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(len(node), -1)
    p = x @ directions(x.shape[1])[:, :-1]
    a, b = np.flatnonzero(left), np.flatnonzero(right)
    counts = np.zeros((len(a), len(b)), np.uint8)
    half = 2 * sqrt(2 - 2 * cosine)
    for j in range(DIRECTIONS):
        order = np.argsort(p[b, j])
        line = p[b, j][order]
        begin, end = np.searchsorted(line, p[a, j] - half), np.searchsorted(line, p[a, j] + half, "right")
        for i in range(len(a)):
            counts[i, order[begin[i]:end[i]]] += 1
    i, j = np.nonzero(counts >= least_count())
    i, j = a[i], b[j]
    once = (i != j) & ~(right[i] & left[j] & (i > j))  # a block that meets itself has each pair twice
    i, j = i[once], j[once]
    near = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", x[i[k:k + 65536]], x[j[k:k + 65536]]) >= cosine
                                                for k in range(0, len(i), 65536))])
    i, j = i[near], j[near]
    links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
    root, before = node.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
    held = links > 0
    return pa.table({"node": node[held], "links": links[held].astype(np.int64), "root": root[held]})


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least `cosine`, in double precision.

    Returns one row for each input row: the id column, n_links (other vectors linked directly),
    component_id (smallest id reachable, its own included) and kept. Vectors that are null, zero or
    hold null or non-finite numbers, and those without a label, have no links. Equal vectors are
    compared once and count as often as they occur.
    """
    with_package(vectors.sparkSession)
    row = StructType([StructField("id", vectors.schema[id_col].dataType), StructField("label", vectors.schema[label_col].dataType),
                      *StructType.fromDDL("digest binary, cell int, unit binary")])
    rows = stored(vectors.select(F.col(id_col), F.col(label_col), F.col(vector_col))
                  .mapInArrow(partial(_prepared, cosine=cosine), row), "vectors")
    nodes = stored(rows.where("digest is not null").groupBy("label", "digest").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.first("cell").alias("cell"), F.first("unit").alias("unit"))
        .withColumn("node", F.monotonically_increasing_id()).withColumn("size", F.length("unit")), "nodes")

    place = ["label", "size", "cell"]
    blocks = nodes.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    for name, step in (("next", -1), ("last", 1)):
        beside = nodes.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
        blocks = blocks.join(beside.withColumn("cell", F.col("cell") + step), place, "left")

    def tile(cell: str, i: str, other: str, j: str, left: str, right: str) -> str:
        return f"struct({cell} as c, {i} as i, {other} as d, {j} as j, {left} as left, {right} as right)"

    own = nodes.join(blocks, place).withColumn("block", F.expr("cast(pmod(xxhash64(digest), blocks) as int)"))
    met = own.withColumn("tile", F.explode(F.expr(f"""concat(
        transform(sequence(0, blocks - 1), x -> {tile("cell", "least(x, block)", "cell", "greatest(x, block)", "block <= x", "block >= x")}),
        if(next is null, array(), transform(sequence(0, next - 1), x -> {tile("cell", "block", "cell + 1", "x", "true", "false")})),
        if(last is null, array(), transform(sequence(0, last - 1), x -> {tile("cell - 1", "x", "cell", "block", "false", "true")})))""")))

    def compare(rows: pa.Table) -> pa.Table:
        return _tile_links(rows, cosine)

    found = met.select("label", "size", "tile.*", "node", "copies", "unit").groupBy("label", "size", "c", "i", "d", "j") \
        .applyInArrow(compare, "node long, links long, root long")
    found = stored(found, "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.select("label", "digest", "node", "least", "copies").join(links, "node", "left").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = rows.where("digest is not null").join(named, ["label", "digest"]).select("id", "n_links", "component_id")
    alone = rows.where("digest is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
