"""Keyed stores: upserts replace by key, touch only their partitions, and are idempotent."""

import datetime as dt
import uuid

from nosewise.sources import stores as S

SCHEMA = "scrape_date string, country string, name string, brand string, price_raw string, batch_id string"


def _path(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/store-{uuid.uuid4().hex}"


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_keys_and_keeps_other_partitions(spark):
    path = _path(spark)
    base = spark.createDataFrame([
        ("2026-04-01", "USA", "A", "B", "$1", None), ("2026-04-01", "UAE", "A", "B", "AED1", None),
        ("2026-04-01", "USA", "C", "B", "$2", None), ("2026-04-01", "USA", "C", "B", "$2", None),
    ], SCHEMA)
    S.write_table(base, path, ["scrape_date", "country"])
    batch = spark.createDataFrame([
        ("2026-04-01", "USA", "A", "B", "$9", "b1"), ("2026-04-01", "USA", "A", "B", "$9", "b1"),
        ("2026-04-01", "USA", "N", "B", "$5", "b1"),
    ], SCHEMA)
    keys, parts = ["scrape_date", "country", "name", "brand"], ["scrape_date", "country"]
    once = _sorted(S.upsert_rows(spark, path, batch, keys, parts))
    twice = _sorted(S.upsert_rows(spark, path, batch, keys, parts))
    assert once == twice
    assert ("2026-04-01", "UAE", "A", "B", "AED1", None) in once
    assert sum(1 for r in once if r[2] == "A" and r[1] == "USA") == 2
    assert sum(1 for r in once if r[2] == "C") == 2 and len(once) == 6


def test_merge_by_key_is_order_independent(spark):
    schema = "scrape_date date, name string, v long, fetched_at timestamp"
    a = spark.createDataFrame([(dt.date(2026, 1, 1), "x", 1, dt.datetime(2026, 1, 1, 8))], schema)
    b = spark.createDataFrame([(dt.date(2026, 1, 1), "x", 2, dt.datetime(2026, 1, 3, 8)),
                               (dt.date(2026, 1, 2), "y", 3, dt.datetime(2026, 1, 2, 8))], schema)
    p1, p2 = _path(spark), _path(spark)
    for first, second, p in ((a, b, p1), (b, a, p2)):
        S.merge_by_key(spark, p, first, ["scrape_date", "name"], ["fetched_at"], ["scrape_date"])
        S.merge_by_key(spark, p, second, ["scrape_date", "name"], ["fetched_at"], ["scrape_date"])
    r1 = _sorted(spark.read.parquet(p1).select("scrape_date", "name", "v"))
    r2 = _sorted(spark.read.parquet(p2).select("scrape_date", "name", "v"))
    assert r1 == r2 == [(dt.date(2026, 1, 1), "x", 2), (dt.date(2026, 1, 2), "y", 3)]


def test_merge_keeps_columns_that_a_batch_lacks(spark):
    path, key = _path(spark), ["scrape_date", "name"]
    day = dt.date(2026, 1, 1)
    S.merge_by_key(spark, path, spark.createDataFrame([(day, "x", 7, 1)], "scrape_date date, name string, extra int, v int"),
                   key, ["v"], ["scrape_date"])
    for name in ("y", "z"):
        batch = spark.createDataFrame([(day, name, 1)], "scrape_date date, name string, v int")
        S.merge_by_key(spark, path, batch, key, ["v"], ["scrape_date"])
    assert _sorted(S.read_stored(spark, path).where("extra is not null").select("name", "extra")) == [("x", 7)]
    assert S.read_stored(spark, path).count() == 3


def test_an_empty_first_batch_leaves_a_usable_table(spark):
    path = _path(spark)
    rows = spark.createDataFrame([(dt.date(2026, 1, 1), "x", 1)], "scrape_date date, name string, v int")
    for batch in (rows.limit(0), rows):
        out = S.merge_by_key(spark, path, batch, ["name"], ["v"], ["scrape_date"])
    assert _sorted(out) == [(dt.date(2026, 1, 1), "x", 1)]


def test_a_new_column_rewrites_only_touched_partitions(spark):
    path = _path(spark)
    S.write_table(spark.createDataFrame([("1", "a"), ("2", "b")], "part string, name string"), path, ["part"])
    before = spark.read.parquet(f"{path}/part=1").inputFiles()
    out = S.upsert_rows(spark, path, spark.createDataFrame([("2", "c", 5)], "part string, name string, extra int"), ["name"], ["part"])
    assert spark.read.parquet(f"{path}/part=1").inputFiles() == before
    assert set(map(tuple, out.select("part", "name", "extra").collect())) == {("1", "a", None), ("2", "b", None), ("2", "c", 5)}


def test_only_touched_partitions_are_read(spark):
    path, parts = _path(spark), ["day", "country"]
    rows = [(dt.date(2026, 1, d), c, f"{c}{d}") for d in (1, 2, 3) for c in ("USA", "UAE", None)] + [(None, "USA", "x")]
    stored = spark.createDataFrame(rows, "day date, country string, name string")
    S.write_table(stored, path, parts)
    batch = stored.where("name in ('USA2', 'x') or (country is null and day > '2026-01-02')")
    touched = S.touched_partitions(S.read_stored(spark, path), batch, parts)
    assert _sorted(touched.select("name")) == [("None3",), ("USA2",), ("x",)]
    scan = next(line for line in touched._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line)
    filters = scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "day" in filters and "USA" in filters
    S.upsert_rows(spark, path, batch, ["name"], parts)
    assert S.read_stored(spark, path).count() == len(rows)
