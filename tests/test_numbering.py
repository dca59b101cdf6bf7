import random

from pyspark.sql import functions as F

from nosewise.operators.numbering import numbered_in_order


def test_numbers_follow_the_order_over_all_tasks(spark):
    values = random.Random(3).sample(range(10_000), 3000)
    df = spark.createDataFrame([(v, str(v)) for v in values], "place long, `a b` string").repartition(7)
    rows = numbered_in_order(df, [F.desc("place")], "rank", first=1)
    assert rows.columns == ["place", "a b", "rank"]
    assert {r["place"]: r["rank"] for r in rows.collect()} == {v: i for i, v in enumerate(sorted(values, reverse=True), 1)}
    assert "Window" not in rows._jdf.queryExecution().toString()


def test_empty_table_stays_empty(spark):
    assert numbered_in_order(spark.createDataFrame([], "x long"), [F.col("x")], "n").collect() == []
