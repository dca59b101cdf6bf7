"""Forecasts and fair unit prices against plain computations over the same rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from nosewise.operators import pricing as PR
from nosewise.plans import history


def test_forecasts_are_no_worse_than_the_last_price(spark, data_root):
    facts = history.price_facts(spark, f"{data_root}/sf0.01").checkpoint()
    rows = PR.forecast_prices(facts, "2026-04-19").checkpoint()
    known = facts.where("price > 0 and scrape_date < '2026-04-19'")
    assert rows.count() == 7 * known.select(*PR.LISTING).distinct().count()
    assert rows.where("forecast is null or forecast <= 0").isEmpty()
    came = rows.join(facts.select(*PR.LISTING, F.col("scrape_date").alias("forecast_date"), "price").where("price > 0"), [*PR.LISTING, "forecast_date"])
    errors = came.select(*(F.median(F.abs(F.col(c) - F.col("price")) / F.col("price")) for c in ("forecast", "last_price"))).first()
    assert errors[0] <= errors[1] + 0.01
    later = PR.forecast_prices(facts.withColumn("price", F.when(F.col("scrape_date") >= "2026-04-19", 9e9).otherwise(F.col("price"))), "2026-04-19")
    assert later.exceptAll(rows).isEmpty()


def test_fair_prices_solve_the_ridge_equations(spark):
    # Listings made up for the test, with a NULL, an empty text and a column of one value.
    rng = np.random.default_rng(3)
    families = ["woody", "floral", "", None]
    rows = [(f"p{i % 17}", "b", "USA", float(rng.uniform(0.1, 4)), float(rng.uniform(2, 5)), float(rng.choice([30, 50, 100])),
             ["arabic", "niche"][i % 2], ["male", "female", None][i % 3], families[i % 4]) for i in range(60)]
    columns = "name string, brand string, country string, price_per_ml double, rating double, bottle_size_ml double, " \
              "brand_origin string, gender string, fragrance_family string"
    prepared = PR.unit_price_rows(spark.createDataFrame(rows, columns))
    got = {r.name: r for r in PR.fair_unit_prices(prepared, PR.fit_unit_prices(prepared)).collect()}
    flags = [(c, v) for c in (2, 6, 7, 8) for v in sorted({r[c] for r in rows if r[c] is not None})]
    x = np.array([[1.0, r[4], math.log(r[5]), *(float(r[c] == v) for c, v in flags)] for r in rows])
    y = np.log([r[3] for r in rows])
    penalty = np.eye(x.shape[1])
    penalty[0, 0] = 0
    fair = np.exp(x @ np.linalg.solve(x.T @ x + penalty, x.T @ y))
    for name, row in got.items():
        own = [i for i, r in enumerate(rows) if r[0] == name]
        assert math.isclose(row.fair_price_per_ml, fair[own].mean(), rel_tol=1e-7)
    assert PR.fit_unit_prices(prepared.limit(0)) is None
