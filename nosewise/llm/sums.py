"""Sums over all rows of arrays that tasks make, brought to the driver at a fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def summed(df: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], depth: int = 3) -> np.ndarray:
    """Add up one array for each task's rows; tasks add in a tree, so the driver meets few of them."""
    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = part(batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(own.shape)], pa.list_(pa.int64())), pa.array([own.tobytes()]), pa.array([own.dtype.str])], ["shape", "sums", "kind"])

    sums = df.mapInArrow(one, "shape array<long>, sums binary, kind string").rdd
    if not sums.getNumPartitions():  # an empty table may have no tasks at all
        return part(iter(()))
    return sums.map(lambda r: np.frombuffer(r["sums"], r["kind"]).reshape(r["shape"])).treeReduce(np.add, depth=depth)
