"""Prices over time and against what is usual: moves, forecasts, odd offers and fair unit prices."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nosewise.operators import analytics as A
from nosewise.operators.catalog_links import folded

LISTING = ["name", "brand", "country"]
#: How much of the way to each new price a listing's level moves; 1 takes the last price as it is.
SMOOTHING = [0.4, 0.6, 0.8, 1.0]
FORECAST_DAYS = 7
#: The texts that a usual unit price depends on.
USUAL_FOR = ["country", "brand_origin", "gender", "fragrance_family"]


def brand_price_moves(price_facts: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Per brand and market, how many listings became dearer or cheaper between their first and last price of the period."""
    end = F.lit(as_of).cast("date")
    rows = price_facts.where((F.col("price") > 0) & F.col("scrape_date").between(F.date_sub(end, days), end))
    listings = rows.groupBy(*LISTING).agg(
        F.min_by("price", "scrape_date").alias("first"), F.max_by("price", "scrape_date").alias("last"),
        F.min("scrape_date").alias("since"), F.max("scrape_date").alias("until")).where("since < until")
    moves = listings.withColumn("move", (F.col("last") - F.col("first")) / F.col("first") * 100)
    return moves.groupBy("brand", "country").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_if(F.col("move") > 0).alias("n_raised"),
        F.count_if(F.col("move") < 0).alias("n_lowered"), F.count_if(F.col("move") == 0).alias("n_held"),
        F.avg("move").alias("mean_move_pct"))


def arabic_brands_near_designer(rows: DataFrame) -> DataFrame:
    """Arabic brands of each fragrance family, those priced most like its designer brands first.

    `rows` are merged rows with brand_origin. They are summed up per name before any brand or family gathers.
    """
    rows = rows.where(F.col("price_per_ml").isNotNull() & (F.col("fragrance_family") != "") & F.col("brand_origin").isin("arabic", "designer"))
    names = rows.groupBy("fragrance_family", "brand_origin", "brand", "name").agg(
        F.sum(F.col("price_per_ml").cast(A.DEC)).alias("total"), F.count(F.lit(1)).alias("n"))
    mean = F.sum("total").cast("double") / F.sum("n")
    designer = names.where("brand_origin = 'designer'").groupBy("fragrance_family").agg(mean.alias("designer_price_per_ml"))
    arabic = names.where("brand_origin = 'arabic'").groupBy("fragrance_family", "brand").agg(
        F.count("name").alias("n_products"), mean.alias("mean_price_per_ml"))
    ratio = F.col("mean_price_per_ml") / F.col("designer_price_per_ml")
    nearest = Window.partitionBy("fragrance_family").orderBy(F.abs(F.col("price_ratio") - 1), "brand")
    return arabic.join(designer.where("designer_price_per_ml <> 0"), "fragrance_family").select(
        "fragrance_family", "brand", "n_products", "mean_price_per_ml", "designer_price_per_ml", ratio.alias("price_ratio"),
    ).withColumn("rank", F.row_number().over(nearest))


def with_median_price(offers: DataFrame) -> DataFrame:
    """Clean offers with the median unit price of their product over all markets and dates, NULL where it has none."""
    keyed = offers.withColumns({"_name": folded("name"), "_brand": folded("brand")})
    medians = A.exact_percentiles(keyed, ["_name", "_brand"], "price_per_ml", {"median_price_per_ml": 0.5})
    medians = medians.select(F.col("_name").alias("_n"), F.col("_brand").alias("_b"), "median_price_per_ml")
    same = F.col("_name").eqNullSafe(F.col("_n")) & F.col("_brand").eqNullSafe(F.col("_b"))
    return keyed.join(medians, same, "left").drop("_name", "_brand", "_n", "_b")


def is_odd_price(factor: float) -> Column:
    """Whether a unit price is more than `factor` times its product's median, or less than that part of it."""
    price, median = F.col("price_per_ml"), F.col("median_price_per_ml")
    return F.coalesce((price > median * float(factor)) | (price * float(factor) < median), F.lit(False))


def _level(prices: Column, weight: float) -> Column:
    """Exponentially smoothed price at the end of a listing's history."""
    return F.aggregate(F.slice(prices, 2, F.greatest(F.size(prices) - 1, F.lit(0))), F.get(prices, 0), lambda level, p: level + (p - level) * weight)


def _levels(facts: DataFrame, day: Column, weights: list) -> DataFrame:
    """Per listing, its last price before `day` and its level under each weight. A history holds one price a day."""
    days = F.array_sort(F.collect_list(F.struct("scrape_date", "price")))
    listings = facts.where(F.col("scrape_date") < day).groupBy(*LISTING).agg(F.transform(days, lambda d: d["price"]).alias("prices"))
    return listings.select(*LISTING, F.element_at("prices", -1).alias("last_price"),
                           F.array(*(_level(F.col("prices"), w) for w in weights)).alias("levels"))


def forecast_prices(price_facts: DataFrame, first_day: str) -> DataFrame:
    """Each listing's price for the week from `first_day`, from the prices before it.

    A listing's level follows its prices by exponential smoothing. The weight is the one that would have forecast
    the last known week best (least median error over all listings); taking the last price as it is competes as well.
    """
    day = F.lit(first_day).cast("date")
    known = price_facts.where((F.col("price") > 0) & (F.col("scrape_date") < day)).select(*LISTING, "scrape_date", "price")
    week_before = F.date_sub(day, FORECAST_DAYS)
    tried = known.where(F.col("scrape_date") >= week_before).join(_levels(known, week_before, SMOOTHING), LISTING)
    errors = tried.agg(*(F.percentile_approx(F.abs(F.get("levels", i) - F.col("price")) / F.col("price"), 0.5, 10000)
                         for i in range(len(SMOOTHING)))).first()
    best = min(range(len(SMOOTHING)), key=lambda i: (errors[i] is None, errors[i] or 0.0, -SMOOTHING[i]))
    week = F.explode(F.sequence(day, F.date_add(day, FORECAST_DAYS - 1)))
    return _levels(known, day, [SMOOTHING[best]]).select(*LISTING, week.alias("forecast_date"), "last_price", F.get("levels", 0).alias("forecast"))


def fit_unit_prices(rows: DataFrame) -> PipelineModel | None:
    """Ridge regression of the log unit price on rating, log size, market, origin, gender and family; None without rows.

    Minimises the squared errors plus the squared weights, the intercept left free. Every distinct text has a
    weight of its own; a NULL has none.
    """
    spread = rows.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(F.log("price_per_ml")).alias("sd")).first()
    if not spread["n"]:
        return None
    texts = [c for c in USUAL_FOR if not rows.where(F.col(f"{c}_is").isNotNull()).isEmpty()]
    codes, flags = [f"{c}_code" for c in texts], [f"{c}_flags" for c in texts]
    # "keep" gives NULL the last code, and the encoder leaves the last code without a flag.
    return Pipeline(stages=[
        StringIndexer(inputCols=[f"{c}_is" for c in texts], outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=codes, outputCols=flags),
        VectorAssembler(inputCols=["rating", "log_size", *flags], outputCol="features"),
        # The regression divides the penalty by the rows and by the labels' deviation; both are undone here.
        LinearRegression(labelCol="log_price", predictionCol="log_fair_price", standardization=False,
                         regParam=(spread["sd"] or 1.0) / spread["n"], solver="normal", tol=1e-12, maxIter=1000),
    ]).fit(rows)


def unit_price_rows(merged: DataFrame) -> DataFrame:
    """The rated and priced rows that unit prices are learnt from; `merged` has brand_origin."""
    rows = merged.where((F.col("price_per_ml") > 0) & F.col("rating").isNotNull())
    # A leading sign lets empty texts be values like others.
    return rows.select(*LISTING, "price_per_ml", "rating", *(F.concat(F.lit("="), c).alias(f"{c}_is") for c in USUAL_FOR),
                       F.log("bottle_size_ml").alias("log_size"), F.log("price_per_ml").alias("log_price"))


def fair_unit_prices(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Each listing's mean unit price beside what the model finds usual for such a perfume."""
    priced = model.transform(rows).groupBy(*LISTING).agg(
        F.avg("price_per_ml").alias("price_per_ml"), F.avg(F.exp("log_fair_price")).alias("fair_price_per_ml"))
    return priced.withColumn("premium_pct", (F.col("price_per_ml") - F.col("fair_price_per_ml")) / F.col("fair_price_per_ml") * 100)
