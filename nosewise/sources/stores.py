"""Stored tables on plain Parquet: append, keyed upsert with partition rewrite, table writes.

An upsert reads only the partitions its batch touches (their values are a literal
filter on the partition columns), removes stored rows whose key is in the batch, adds every batch
row, cuts the lineage with a reliable checkpoint, and overwrites just those
partitions (dynamic partition overwrite). Rows of other partitions are never read
or rewritten. Safe for one writer per table at a time.

A table's schema is kept beside it (`<table>.schema`), since files of one table may
differ in their columns: files without a column read it as NULL.
"""

from __future__ import annotations

import json
import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nosewise.session import write_bytes

log = logging.getLogger(__name__)


def _local(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" not in path:
        return path
    return None


def table_exists(spark: SparkSession, path: str) -> bool:
    local = _local(path)
    if local is not None:
        return os.path.isfile(local) or os.path.isdir(local) and len(os.listdir(local)) > 0
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its known schema (partition values keep their declared types)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _rebalanced(df: DataFrame, partition_by: list | None) -> DataFrame:
    """Group rows by output partition before writing, so each partition gets few, full files.

    REBALANCE lets adaptive execution split a heavy partition value over several tasks
    and merge light ones, instead of one task per value.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")


def write_table(df: DataFrame, path: str, partition_by: list | None = None, mode: str = "overwrite",
                touched_only: bool = False) -> None:
    """Write rows and the table's schema; with `touched_only`, partitions without new rows stay as they are."""
    write_bytes(df.sparkSession, f"{path}.schema", df.schema.json().encode())
    w = _rebalanced(df, partition_by).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if touched_only:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def append_rows(spark: SparkSession, path: str, batch: DataFrame, partition_by: list) -> DataFrame:
    """Append a batch with no deduplication; returns the stored table."""
    schema = batch.schema
    if table_exists(spark, path):
        schema = _widen(read_schema(spark, path), schema)
        batch = _align(batch, schema)
    write_table(batch, path, partition_by, mode="append")
    return read_store(spark, path, schema)


def read_schema(spark: SparkSession, path: str) -> StructType:
    """The schema kept beside the table, else the columns of all its files."""
    if table_exists(spark, f"{path}.schema"):
        return StructType.fromJson(json.loads(spark.read.text(f"{path}.schema", wholetext=True).first()[0]))
    return spark.read.option("mergeSchema", True).parquet(path).schema


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with all its columns, also when it holds no rows yet."""
    return read_store(spark, path, read_schema(spark, path))


def _widen(stored: StructType, new: StructType) -> StructType:
    """The batch's columns with the batch's types, then columns only the table has.

    Partition values are read back with these declared types (partition discovery
    would otherwise guess, e.g. turn ISO date text into dates).
    """
    out = StructType(list(new.fields))
    names = set(new.fieldNames())
    for f in stored.fields:
        if f.name not in names:
            out = out.add(f)
    return out


def _align(df: DataFrame, schema: StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def touched_partitions(stored: DataFrame, batch: DataFrame, partition_by: list) -> DataFrame:
    """The stored rows of partitions that the batch has rows in.

    The batch's partition values come to the driver (a store has few partitions, such as days and markets), since only
    a filter by literals keeps the scan from listing and reading the others.
    """
    first, *rest = partition_by
    days: dict[tuple, list] = {}
    for r in batch.select(*partition_by).distinct().collect():
        days.setdefault(tuple(r)[1:], []).append(r[0])
    wanted = F.lit(False)
    for values, own in days.items():
        known = F.col(first).isin([v for v in own if v is not None])
        one = known | F.col(first).isNull() if None in own else known
        wanted = wanted | reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(rest, values)], one)
    return stored.where(wanted)


def upsert_rows(spark: SparkSession, path: str, batch: DataFrame, keys: list, partition_by: list | None = None,
                null_safe: bool = True) -> DataFrame:
    """Replace stored rows whose key is in the batch, keep the rest, add every batch row.

    Columns are unioned by name (an older-form batch leaves its missing columns NULL;
    new batch columns widen the table). Repeats inside the batch survive. Applying the
    same batch twice gives the same table. Returns the stored table.
    """
    if not table_exists(spark, path):
        write_table(batch, path, partition_by)
        return read_store(spark, path, batch.schema)
    schema = _widen(read_schema(spark, path), batch.schema)
    stored = read_store(spark, path, schema)
    batch = _align(batch, schema)
    if partition_by:
        stored = touched_partitions(stored, batch, partition_by)
    bkeys = batch.select(*keys).distinct()
    cond = [stored[c].eqNullSafe(bkeys[c]) for c in keys] if null_safe else [stored[c] == bkeys[c] for c in keys]
    merged = stored.join(bkeys, cond, "left_anti").unionByName(batch).checkpoint(eager=True)
    write_table(merged, path, partition_by, touched_only=bool(partition_by))
    return read_store(spark, path, schema)


def replace_table(spark: SparkSession, path: str, df: DataFrame, partition_by: list | None = None,
                  reads_itself: bool = False) -> DataFrame:
    """Write a whole table; when `df` reads from the same path, its lineage is cut first."""
    if reads_itself:
        df = df.checkpoint(eager=True)
    write_table(df, path, partition_by)
    return read_store(spark, path, df.schema)


def merge_by_key(spark: SparkSession, path: str, batch: DataFrame, keys: list, order: list,
                 partition_by: list | None = None, latest: bool = True) -> DataFrame:
    """Keep one row per key: the greatest (or least) `order` among stored and batch rows.

    The result depends only on the set of rows ever loaded, so loading twice or in
    any batch order gives the same table. Partitioned tables rewrite only the
    partitions the batch touches; unpartitioned ones (small dimensions) are replaced.
    """
    from nosewise.operators.analytics import pick_per_key

    if not table_exists(spark, path):
        first = pick_per_key(batch, keys, order, latest).checkpoint(eager=True)
        write_table(first, path, partition_by)
        return read_store(spark, path, first.schema)
    schema = _widen(read_schema(spark, path), batch.schema)
    stored = read_store(spark, path, schema)
    batch = _align(batch, schema)
    if partition_by:
        stored = touched_partitions(stored, batch, partition_by)
    merged = pick_per_key(stored.unionByName(batch), keys, order, latest).select(*schema.fieldNames()).checkpoint(eager=True)
    write_table(merged, path, partition_by, touched_only=bool(partition_by))
    return read_store(spark, path, schema)


def write_tables(spark: SparkSession, tables: dict, out_dir: str, fmt: str = "parquet", prefix: str = "") -> list:
    """Write each named table (a DataFrame or a function returning one) as `<prefix><name>`.

    An empty or failing table is skipped (nothing is written for it) and the others
    still go on. Each result is materialised once, so the emptiness check and the
    write do not compute it twice. Returns the (name, rows) of the tables written.
    """
    written = []
    for name, job in tables.items():
        try:
            df = (job() if callable(job) else job).checkpoint(eager=True)
            if df.isEmpty():
                continue
            path = f"{out_dir}/{prefix}{name}"
            w = _rebalanced(df, None).write.mode("overwrite")
            if fmt == "csv":
                w.option("header", True).csv(path)
                n = spark.read.option("header", True).csv(path).count()
            else:
                w.format(fmt).save(path)
                n = spark.read.format(fmt).load(path).count()
        except Exception:
            log.exception("table %s is skipped", name)
            continue
        if n > 0:
            written.append((name, n))
    return written
