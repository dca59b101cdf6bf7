"""Small helpers that the corpus operators share: stored intermediate tables and row numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.session import new_run_dir, ship_package

#: Tasks that handle whole texts take about so many bytes of rows at a time.
SMALL_BYTES = 1 << 20


def stored(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor instead of running
    the steps before them again. Text-heavy tables are written with zstd. The table's path
    is added to `made`, so that discard() can remove it once nothing reads it any more.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Remove tables that stored() made in this run."""
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    made.clear()


def free_name(docs: DataFrame, name: str) -> str:
    """The name, or a longer one if the table has such a column; letter case doesn't count."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The table with a column that tells its rows apart, whatever ids repeat or are null.

    A table read straight from Parquet files needs no copy: a row's file and its place there are fixed.
    Any other table is stored with numbers, since it could come out in another order when read again.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn(name, place)
    except AnalysisException:  # it isn't read straight from files
        return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")


def tasks(spark: SparkSession) -> int:
    """How many ways shuffled data is dealt; users raise the setting with their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_package(spark: SparkSession) -> SparkSession:
    """The session, after Python workers can import this package."""
    ship_package(spark)
    return spark


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SMALL_BYTES.

    Spark counts rows for a batch, not bytes, so 10,000 long texts may come at once. Work arrays and results
    of that size would stay with the Python worker, and with the executor that reads them, after the task.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * SMALL_BYTES // max(1, batch.nbytes))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def marked_slots(slots: DataFrame, n: int) -> np.ndarray:
    """One bit for each of n slots: does any row's column `slot` (0 to n - 1) name it?

    The table has a fixed size, so every task can have it however many rows there are.
    """
    value = F.col("slot") + 1  # Spark's bitmap buckets count values from 1
    maps = slots.groupBy(F.bitmap_bucket_number(value).alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits")).collect()
    marked = np.zeros(n, bool)
    for r in maps:
        begin = (r["map"] - 1) * 32768
        marked[begin:begin + 32768] = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")[:n - begin]
    return marked


class Marks:
    """Marked slots at a bit each, to be sent to all tasks; marks[slots] tells which of them are marked."""

    def __init__(self, marked: np.ndarray) -> None:
        self.bits = np.packbits(marked, bitorder="little")

    def __getitem__(self, slot: np.ndarray | int) -> np.ndarray:
        return (self.bits[slot >> 3] >> (slot & 7)).astype(np.uint8) & 1 == 1


def without(docs: DataFrame, dropped: DataFrame, key: str, slots: int = 1 << 23) -> DataFrame:
    """The rows whose key isn't in `dropped`; null keys stay.

    Most rows stay and need no shuffle: a table of fixed size tells which keys may be among
    the dropped ones, and only those rows are joined.
    """
    with_package(docs.sparkSession)
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    marked = docs.sparkSession.sparkContext.broadcast(Marks(marked_slots(dropped.select(slot.alias("slot")), slots)))
    names = docs.columns

    def picked(open_: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                keep = marked.value[batch.column(batch.num_columns - 1).to_numpy()] == open_
                yield pa.RecordBatch.from_arrays(batch.columns[:-1], names).filter(pa.array(keep))
        # Numbers for names, as names with dots can't be handed to mapInArrow.
        return docs.select("*", slot.alias("slot")).toDF(*map(str, range(len(names) + 1))).mapInArrow(pick, docs.schema)

    return picked(False).unionByName(picked(True).join(dropped.select(key).distinct(), key, "left_anti").select(*(F.col(f"`{c}`") for c in names)))
