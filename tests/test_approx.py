"""Approximate statistics meet their stated guarantees against brute-force answers."""

import math
import random

from nosewise.operators import analytics as A
from nosewise.plans import history


def test_quantiles_within_rank_tolerance(spark):
    rng = random.Random(7)
    # One heavy group holding most rows, plus small groups, with many repeated values.
    rows = [("heavy", round(rng.lognormvariate(0, 1), 4)) for _ in range(20000)]
    rows += [("small", float(v)) for v in range(1, 8)] + [("one", 3.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}
    got = {r.g: r for r in A.approx_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("heavy", "small", "one"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        assert got[g].n == n
        assert math.isclose(got[g].mean, sum(values) / n, rel_tol=1e-9)
        for name, q in probs.items():
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == getattr(got[g], name)]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
        assert got[g].q1 <= got[g].median <= got[g].q3 <= got[g].p90


def test_distinct_counts_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    got = {str(r.scrape_date): r for r in history.approx_distinct_counts(spark, data).collect()}
    exact = {}
    for table, columns in (("raw_offers", ("name", "brand")), ("raw_offers", ("name", "brand", "country")), ("raw_profiles", ("name", "brand"))):
        for r in spark.read.parquet(f"{data}/{table}.parquet").select("scrape_date", *columns).collect():
            exact.setdefault(r.scrape_date, {}).setdefault((table, len(columns)), set()).add(tuple(r)[1:])
    assert got.keys() == exact.keys()
    for day, row in got.items():
        for found, key in zip(tuple(row)[1:], (("raw_offers", 2), ("raw_offers", 3), ("raw_profiles", 2))):
            n = len(exact[day].get(key, ()))
            assert abs(found - n) <= 0.05 * n
