"""Numbering all rows of a table in a stated order, without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nosewise.session import new_run_dir

#: monotonically_increasing_id() holds the partition above this many bits and the row's place in it below.
_PLACE_BITS = 33


def numbered_in_order(df: DataFrame, order: list[Column], name: str, first: int = 0) -> DataFrame:
    """The table with a column `name` that counts its rows from `first` in the given order.

    Rows are dealt to tasks by ranges of the order, sorted there and written once to the shared folder.
    Only the number of rows in each range comes to the driver, to tell where the range begins. Rows that the
    order doesn't tell apart are numbered in any order. An empty table stays empty.
    """
    spark = df.sparkSession
    place = next(c for c in (f"place{'_' * i}" for i in range(len(df.columns) + 1)) if c not in df.columns)
    path = new_run_dir(spark, "numbered")
    df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn(place, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.schema(StructType([*df.schema, StructField(place, LongType())])).parquet(path)
    part = F.shiftright(place, _PLACE_BITS)
    begins, before = [], first
    for r in sorted(rows.groupBy(part.alias("part")).count().collect()):
        begins.append((r["part"], before - (r["part"] << _PLACE_BITS)))
        before += r["count"]
    moves = spark.createDataFrame(begins, f"{place}_part long, {place}_move long")  # one row for each range
    return rows.join(F.broadcast(moves), part == F.col(f"{place}_part")) \
        .select(*(F.col(f"`{c}`") for c in df.columns), (F.col(place) + F.col(f"{place}_move")).alias(name))
