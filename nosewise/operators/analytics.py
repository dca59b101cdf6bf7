"""Market analyses and report datasets over merged rows and warehouse facts.

Aggregations run as grouped aggregates with partial (map-side) aggregation, so a
brand or origin holding a large share of rows costs one small state per task.
Exact medians and quartiles use a value histogram: rows are first counted per
(group, value) — which collapses repeats before the shuffle — and only the
distinct values of a group are ordered to locate the ranks. Top-k per group uses
a rank filter that Spark applies per partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nosewise.functions import text as T
from nosewise.operators import features as FE
from nosewise.operators import joins
from nosewise.operators.catalog_links import folded

ORIGINS = ["arabic", "designer", "niche"]
DEC = "decimal(30,10)"


def _mean_rounded(c: str, places: int) -> F.Column:
    """Mean from an exact decimal sum (independent of row order), rounded half-even."""
    mean = F.sum(F.col(c).cast(DEC)).cast("double") / F.count(c)
    return T.round_half_even(mean, places)


def _round_dec(c: F.Column, places: int) -> F.Column:
    return F.bround(c, places).cast("double")


def value_histogram(df: DataFrame, groups: list, value: str, as_decimal: bool = False) -> DataFrame:
    """Rows counted per (group, value): `_v`, `_c`. Repeats collapse before the shuffle."""
    v = F.col(value).cast(DEC) if as_decimal else F.col(value).cast("double")
    return df.where(F.col(value).isNotNull()).groupBy(*groups, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def percentiles_from_histogram(hist: DataFrame, groups: list, probs: dict, as_decimal: bool = False) -> DataFrame:
    """Percentiles with linear interpolation at position p × (n − 1) of the sorted values.

    Each distinct value carries the 0-based rank range it covers, found by a running
    sum over the group's distinct values (the window holds distinct values, not rows).
    Returns the groups, n and one column per name in `probs`.
    """
    w = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_end", F.sum("_c").over(w) - 1).withColumn("_start", F.col("_end") - F.col("_c") + 1)
    hist = hist.withColumn("_n", F.sum("_c").over(Window.partitionBy(*groups)))
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("_start") <= lo) & (lo <= F.col("_end")), F.col("_v"))).alias(f"{name}__lo"))
        aggs.append(F.max(F.when((F.col("_start") <= hi) & (hi <= F.col("_end")), F.col("_v"))).alias(f"{name}__hi"))
        aggs.append(F.first(pos - lo).alias(f"{name}__t"))
    g = hist.groupBy(*groups).agg(*aggs)
    cols = [*groups, "n"]
    for name in probs:
        lo, hi, t = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__t")
        if as_decimal:
            cols.append((lo + (hi - lo) * t.cast(DEC)).alias(name))
        else:
            cols.append((lo + (hi - lo) * t).alias(name))
    return g.select(*cols)


def exact_percentiles(df: DataFrame, groups: list, value: str, probs: dict, as_decimal: bool = False) -> DataFrame:
    """Exact interpolated percentiles of `value` per group (see percentiles_from_histogram)."""
    return percentiles_from_histogram(value_histogram(df, groups, value, as_decimal), groups, probs, as_decimal)


# ------------------------------------------------------------------ published analyses

def origin_comparison(rows: DataFrame) -> DataFrame:
    """Per brand origin: distinct names, mean and exact median of unit price and rating."""
    base = rows.where(F.col("price_per_ml").isNotNull() & F.col("rating").isNotNull())
    stats = base.groupBy("brand_origin").agg(
        F.count_distinct("name").alias("n_products"),
        _mean_rounded("price_per_ml", 3).alias("mean_price_per_ml"),
        _mean_rounded("rating", 3).alias("mean_rating"),
    )
    med_p = exact_percentiles(base, ["brand_origin"], "price_per_ml", {"m": 0.5}, as_decimal=True)
    med_r = exact_percentiles(base, ["brand_origin"], "rating", {"m": 0.5}, as_decimal=True)
    out = (
        stats.join(med_p.select("brand_origin", _round_dec(F.col("m"), 3).alias("median_price_per_ml")), "brand_origin")
        .join(med_r.select("brand_origin", _round_dec(F.col("m"), 3).alias("median_rating")), "brand_origin")
    )
    return out.select(
        "brand_origin", "n_products", "mean_price_per_ml", "median_price_per_ml", "mean_rating", "median_rating"
    ).orderBy(F.desc("mean_price_per_ml"), "brand_origin")


def _cheaper_in() -> F.Column:
    return F.when(F.col("price_eur_usa") < F.col("price_eur_uae"), "USA").otherwise("UAE")


def market_arbitrage(rows: DataFrame, threshold_pct: float = 25.0) -> DataFrame:
    """Products whose first USA and UAE EUR prices differ by at least `threshold_pct` percent."""
    pairs = joins.market_pairs(rows)
    gap = T.round_half_even(F.abs(F.col("price_eur_usa") - F.col("price_eur_uae")), 2)
    lower = F.least("price_eur_usa", "price_eur_uae")
    out = pairs.select(
        "name", "brand", "price_eur_usa", "price_eur_uae", gap.alias("abs_gap_eur"),
    ).withColumn(
        "abs_gap_pct", F.when(lower != 0, T.round_half_even(F.col("abs_gap_eur") / lower * 100, 1))
    ).withColumn("cheaper_in", _cheaper_in())
    return out.where(F.col("abs_gap_pct") >= threshold_pct).orderBy(F.desc("abs_gap_pct"), "name", "brand")


def value_leaderboard(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Top products by mean rating per EUR per ml within each brand origin."""
    base = rows.where(F.col("rating").isNotNull() & (F.col("price_per_ml") > 0))
    base = base.withColumn("_score", T.round_half_even(F.col("rating") / F.col("price_per_ml"), 3))
    per = base.groupBy("name", "brand", "brand_origin").agg(
        _mean_rounded("rating", 3).alias("rating"),
        _mean_rounded("price_per_ml", 3).alias("price_per_ml"),
        _mean_rounded("_score", 3).alias("value_score"),
    )
    w = Window.partitionBy("brand_origin").orderBy(F.desc("value_score"), "name", "brand")
    ranked = per.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= top_n)
    return ranked.orderBy("brand_origin", "_rk").drop("_rk")


def _bucket_by_polarisation(c: F.Column) -> F.Column:
    return F.when(c >= 0.5, "crowd_pleaser").when(c >= 0.2, "neutral").otherwise("polarising")


BUCKET_ORDER = ["crowd_pleaser", "neutral", "polarising"]


def _bucket_rank(c: F.Column) -> F.Column:
    return F.array_position(F.array(*[F.lit(b) for b in BUCKET_ORDER]), c)


def sentiment_buckets(rows: DataFrame, examples: int = 5) -> DataFrame:
    """Rows bucketed by polarisation: distinct names, mean and the first example names."""
    base = rows.where(F.col("sentiment_polarisation").isNotNull()).withColumn(
        "bucket", _bucket_by_polarisation(F.col("sentiment_polarisation"))
    )
    stats = base.groupBy("bucket").agg(
        F.count_distinct("name").alias("n_products"),
        T.round_half_even(F.avg("sentiment_polarisation"), 3).alias("mean_polarisation"),
    )
    names = base.select("bucket", "name").where(F.col("name").isNotNull()).distinct()
    w = Window.partitionBy("bucket").orderBy("name")
    first = names.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= examples)
    ex = first.groupBy("bucket").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rk", "name"))), lambda s: s["name"]), ", ").alias("examples")
    )
    out = stats.join(ex, "bucket", "left").select(
        "bucket", "n_products", "mean_polarisation", F.coalesce("examples", F.lit("")).alias("examples")
    )
    return out.orderBy(_bucket_rank(F.col("bucket")))


# ------------------------------------------------------------------ report datasets

def price_history(price_facts: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Daily mean unit price and row count per market from `as_of` − days onward."""
    start = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    base = price_facts.where(F.col("price_per_ml").isNotNull() & (F.col("scrape_date") >= F.lit(start)))
    return base.groupBy("scrape_date", "country").agg(
        F.avg("price_per_ml").alias("mean_ppm"), F.count(F.lit(1)).alias("n")
    ).orderBy("scrape_date", "country")


def market_gaps(rows: DataFrame) -> DataFrame:
    """Every product's first USA/UAE EUR price pair with its gap and cheaper market."""
    pairs = joins.market_pairs(rows, extra=["brand_origin"])
    lower = F.least("price_eur_usa", "price_eur_uae")
    gap = F.when(lower != 0, T.round_half_even(F.abs(F.col("price_eur_usa") - F.col("price_eur_uae")) / lower * 100, 1))
    return pairs.select(
        "name", "brand", "brand_origin", "price_eur_usa", "price_eur_uae", gap.alias("gap_pct"), _cheaper_in().alias("cheaper_in")
    )


def rating_vs_value(rows: DataFrame) -> DataFrame:
    """Per product: mean rating, mean unrounded rating per unit price, mean unit price."""
    base = rows.where(F.col("rating").isNotNull() & (F.col("price_per_ml") > 0))
    return base.groupBy("name", "brand").agg(
        F.min("brand_origin").alias("brand_origin"),
        F.avg("rating").alias("rating"),
        F.avg(F.col("rating") / F.col("price_per_ml")).alias("value_score"),
        F.avg("price_per_ml").alias("price_per_ml"),
    ).select("name", "brand", "brand_origin", "rating", "value_score", "price_per_ml")


def top_value_products(rows: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest mean value score (a global top-k, no full sort)."""
    rv = rating_vs_value(rows)
    top = rv.orderBy(F.desc("value_score"), "name", "brand").limit(k)
    w = Window.orderBy(F.desc("value_score"), "name", "brand")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *rv.columns)


def price_distribution(rows: DataFrame, origins=ORIGINS) -> DataFrame:
    """Box-plot statistics of unit price per brand origin.

    Everything comes from one histogram of (origin, unit price) counts, so the rows
    are read once; quartiles, whiskers, outliers and the mean are computed on
    distinct values with their counts.
    """
    base = rows.where(F.col("price_per_ml").isNotNull() & F.col("brand_origin").isin(*origins))
    hist = value_histogram(base, ["brand_origin"], "price_per_ml")
    q = percentiles_from_histogram(hist, ["brand_origin"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    q = q.select("*", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    j = hist.join(q, "brand_origin")
    box = j.groupBy("brand_origin").agg(
        (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
    )
    out = q.join(box, "brand_origin")
    outliers = hist.join(box, "brand_origin").groupBy("brand_origin").agg(
        F.sum(F.when((F.col("_v") < F.col("whisker_low")) | (F.col("_v") > F.col("whisker_high")), F.col("_c"))
              .otherwise(0)).alias("n_outliers")
    )
    order = F.array_position(F.array(*[F.lit(o) for o in origins]), F.col("brand_origin"))
    return out.join(outliers, "brand_origin").select(
        "brand_origin", "n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    ).orderBy(order)


def _first_row_order(tiebreak: F.Column) -> F.Column:
    return F.struct(F.col("scrape_date"), (F.col("country") != "USA").cast("int"), tiebreak)


def sentiment_mix(rows: DataFrame) -> DataFrame:
    """Share of products per sentiment bucket, judged on each product's first scored row."""
    scored = rows.where(F.col("sentiment_polarisation").isNotNull())
    has_crowd = "crowd_pleaser_index" in rows.columns
    if has_crowd:
        has_crowd = not scored.where(F.col("crowd_pleaser_index").isNotNull()).isEmpty()
    if has_crowd:
        per = scored.groupBy("name", "brand").agg(
            F.min_by(F.struct("crowd_pleaser_index", "sentiment_polarisation"),
                     _first_row_order(F.col("crowd_pleaser_index"))).alias("r"),
        )
        ci = F.col("r.crowd_pleaser_index")
        crowd_bucket = F.when(ci >= 0.70, "crowd_pleaser").when(ci <= 0.40, "polarising").otherwise("neutral")
        per = per.withColumn("bucket", crowd_bucket)
    else:
        per = scored.groupBy("name", "brand").agg(
            F.min_by(F.col("sentiment_polarisation"), _first_row_order(F.col("sentiment_polarisation"))).alias("p")
        ).withColumn("bucket", _bucket_by_polarisation(F.col("p")))
    counts = per.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_products"))
    total = F.sum("n_products").over(Window.partitionBy())
    return counts.select("bucket", "n_products", (F.col("n_products") / total).alias("share")).orderBy(
        _bucket_rank(F.col("bucket"))
    )


def family_mix(rows: DataFrame, top: int = 8) -> DataFrame:
    """Product count and share per family; families past the top `top` are summed as Other."""
    base = rows.where(F.col("fragrance_family").isNotNull() & (F.col("fragrance_family") != ""))
    per = base.groupBy("name", "brand").agg(
        F.min_by(F.col("fragrance_family"), _first_row_order(F.col("fragrance_family"))).alias("family")
    )
    counts = per.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    # One row per family: ranking them is a small window.
    w = Window.orderBy(F.desc("n"), "family")
    ranked = counts.withColumn("_rk", F.row_number().over(w)).withColumn("_nf", F.count(F.lit(1)).over(Window.partitionBy()))
    label = F.when((F.col("_nf") > top) & (F.col("_rk") > top), F.lit("Other")).otherwise(F.col("family"))
    rank = F.when((F.col("_nf") > top) & (F.col("_rk") > top), F.lit(top + 1)).otherwise(F.col("_rk"))
    grouped = ranked.groupBy(label.alias("family"), rank.alias("rank")).agg(F.sum("n").alias("n_products"))
    total = F.sum("n_products").over(Window.partitionBy())
    return grouped.select(
        F.col("rank").cast("int").alias("rank"), "family", F.col("n_products").cast("bigint").alias("n_products"),
        (F.col("n_products") / total).alias("share"),
    ).orderBy("rank")


def headline_counts(rows: DataFrame) -> DataFrame:
    """Distinct products, rows with a EUR price and rows with a rating."""
    return rows.agg(
        F.count_distinct(F.struct("name", "brand")).alias("n_products"),
        F.count("price_eur").alias("n_priced"),
        F.count("rating").alias("n_rated"),
    )


def price_trend_by_product(price_facts: DataFrame) -> DataFrame:
    """Per product and market: each day's price, change from the previous day and 7-day mean.

    The window partitions by (product, market), so a partition holds at most one
    row per scrape day, whatever the brand's share of all rows.
    """
    base = price_facts.where(F.col("price_eur").isNotNull()).select("name", "brand", "country", "scrape_date", "price_eur")
    part = Window.partitionBy("name", "brand", "country")
    w = part.orderBy("scrape_date")
    days = F.datediff(F.col("scrape_date"), F.lit(dt.date(1970, 1, 1)))
    ma = part.orderBy(days).rangeBetween(-6, 0)
    prev = F.lag("price_eur").over(w)
    out = base.select(
        "name", "brand", "country", "scrape_date", "price_eur", prev.alias("prev_price_eur"),
        F.avg("price_eur").over(ma).alias("ma7_price_eur"),
    )
    change = F.when(F.col("prev_price_eur").isNotNull() & (F.col("prev_price_eur") != 0),
                    T.round_half_even((F.col("price_eur") - F.col("prev_price_eur")) / F.col("prev_price_eur") * 100, 2))
    return out.select("name", "brand", "country", "scrape_date", "price_eur", "prev_price_eur",
                      change.alias("change_pct"), "ma7_price_eur")


def gap_trend_by_day(price_facts: DataFrame) -> DataFrame:
    """Per product and day with both markets priced: the USA versus UAE gap that day."""
    base = price_facts.where(F.col("price_eur").isNotNull())
    g = base.groupBy("name", "brand", "scrape_date").agg(
        F.max(F.when(F.col("country") == "USA", F.col("price_eur"))).alias("price_eur_usa"),
        F.max(F.when(F.col("country") == "UAE", F.col("price_eur"))).alias("price_eur_uae"),
    ).where(F.col("price_eur_usa").isNotNull() & F.col("price_eur_uae").isNotNull())
    gap = F.when(F.col("price_eur_uae") != 0, T.round_half_even(
        (F.col("price_eur_usa") - F.col("price_eur_uae")) / F.col("price_eur_uae") * 100, 1))
    return g.select("name", "brand", "scrape_date", "price_eur_usa", "price_eur_uae", gap.alias("gap_pct"),
                    _cheaper_in().alias("cheaper_in"))


def brand_positioning(price_facts: DataFrame, profile_facts: DataFrame, origin_lists: DataFrame) -> DataFrame:
    """Per brand origin and price band: rows, products, mean unit price and mean rating."""
    ratings = profile_facts.select(F.col("name").alias("_n"), F.col("brand").alias("_b"),
                                   F.col("scrape_date").alias("_d"), F.col("rating").alias("_rating"))
    cond = (F.col("name") == F.col("_n")) & (F.col("brand") == F.col("_b")) & (F.col("scrape_date") == F.col("_d"))
    base = price_facts.join(ratings, cond, "left")
    base = FE.brand_origins(base, origin_lists).withColumn("price_band", T.price_band("price_per_ml"))
    return base.groupBy("brand_origin", "price_band").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("name", "brand")).alias("n_products"),
        F.avg("price_per_ml").alias("mean_price_per_ml"),
        F.avg("_rating").alias("mean_rating"),
    )


def latest_per_key(df: DataFrame, keys: list, ts: str = "fetched_at") -> DataFrame:
    """One row per key: the row with the latest `ts` (rows sharing key and ts are repeats).

    A grouped max_by over a struct of the row: partial aggregation keeps one
    candidate per key and task, so a heavy key never gathers in one place.
    """
    others = [c for c in df.columns if c not in keys]
    tie = F.struct(F.col(ts), *[F.col(c) for c in others if c != ts])
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), tie).alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def pick_per_key(df: DataFrame, keys: list, order: list, latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (latest=True) or least `order` struct.

    All other columns break remaining ties, so the pick is deterministic. Partial
    aggregation keeps one candidate per key and task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    tie = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others if c not in order])
    row = F.struct(*[F.col(c) for c in others])
    agg = F.max_by(row, tie) if latest else F.min_by(row, tie)
    g = df.groupBy(*keys).agg(agg.alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def availability_rates(raw_offers: DataFrame) -> DataFrame:
    """Per day and market: distinct listings (latest fetch per key) and the in-stock share."""
    keys = ["scrape_date", "country", "name", "brand"]
    latest = latest_per_key(raw_offers.select(*keys, "availability", "fetched_at"), keys)
    g = latest.groupBy(F.col("scrape_date").try_cast("date").alias("scrape_date"), "country").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count(F.when(F.col("availability") == "in_stock", 1)).alias("n_in_stock"),
    )
    return g.withColumn("in_stock_share", T.round_half_even(F.col("n_in_stock") / F.col("n_listings"), 4))


def rating_drift(profile_facts: DataFrame) -> DataFrame:
    """Per product: rating and votes on its first and last rated day, and their change."""
    base = profile_facts.where(F.col("rating").isNotNull())
    g = base.groupBy("name", "brand").agg(
        F.min("scrape_date").alias("first_date"), F.max("scrape_date").alias("last_date"),
        F.min_by(F.struct("rating", "votes"), "scrape_date").alias("f"),
        F.max_by(F.struct("rating", "votes"), "scrape_date").alias("l"),
        F.count_distinct("scrape_date").alias("_days"),
    ).where(F.col("_days") >= 2)
    return g.select(
        "name", "brand", "first_date", "last_date",
        F.col("f.rating").alias("first_rating"), F.col("l.rating").alias("last_rating"),
        T.round_half_even(F.col("l.rating") - F.col("f.rating"), 2).alias("rating_change"),
        (F.col("l.votes") - F.col("f.votes")).alias("votes_gained"),
    )


def brand_scorecard(products: DataFrame, profile_facts: DataFrame, price_facts: DataFrame,
                    origin_lists: DataFrame) -> DataFrame:
    """One line per brand: origin, products, rating, polarisation and unit prices per market."""
    brands = products.groupBy("brand").agg(F.count(F.lit(1)).alias("n_products"))
    brands = FE.brand_origins(brands, origin_lists)
    love, like, ok, dislike, hate = (F.col(f"votes_{v}") for v in ["love", "like", "ok", "dislike", "hate"])
    total = love + like + ok + dislike + hate
    prof = profile_facts.groupBy("brand").agg(
        F.avg("rating").alias("mean_rating"),
        F.avg(F.when(total > 0, (love - hate) / total)).alias("mean_polarisation"),
    )
    prices = price_facts.where(F.col("price_per_ml").isNotNull()).groupBy("brand").agg(
        F.avg(F.when(F.col("country") == "USA", F.col("price_per_ml"))).alias("mean_ppm_usa"),
        F.avg(F.when(F.col("country") == "UAE", F.col("price_per_ml"))).alias("mean_ppm_uae"),
    )
    out = brands.join(prof, "brand", "left").join(prices, "brand", "left")
    return out.select("brand", "brand_origin", "n_products", "mean_rating", "mean_polarisation",
                      "mean_ppm_usa", "mean_ppm_uae")


def approx_quantiles(df: DataFrame, groups: list, value: str, probs: dict, accuracy: int = 10000) -> DataFrame:
    """Exact counts and means with approximate quantiles (mergeable sketches, no sort)."""
    names = list(probs)
    q = F.percentile_approx(F.col(value), [float(probs[n]) for n in names], accuracy)
    g = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), q.alias("_q")
    )
    return g.select(*groups, "n", "mean", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# ------------------------------------------------------------------ listings and prices by day

def stockout_spells(raw_offers: DataFrame) -> DataFrame:
    """Each listing's runs of successive days out of stock, and the day stock came back.

    A day's state is that of its latest fetch; if such rows disagree, the listing is in stock. Windows hold one row
    for each listing and day, bounded by the calendar.
    """
    days = raw_offers.select("country", folded("name").alias("name"), folded("brand").alias("brand"),
                             F.col("scrape_date").try_cast("date").alias("day"), "fetched_at", (F.col("availability") == "in_stock").alias("there"))
    days = days.where(F.col("day").isNotNull()).groupBy("country", "name", "brand", "day").agg(F.max(F.struct("fetched_at", "there"))["there"].alias("there"))
    listing = ["country", "name", "brand"]
    order = Window.partitionBy(*listing).orderBy("day")
    begins = ~F.col("there") & F.coalesce(F.lag("there").over(order), F.lit(True))
    back = F.when(F.lead("there").over(order), F.lead("day").over(order))
    days = days.select("*", F.sum(begins.cast("int")).over(order).alias("spell"), back.alias("back"))
    return days.where(~F.col("there")).groupBy(*listing, "spell").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count(F.lit(1)).alias("n_days"), F.max("back").alias("back_date")).drop("spell")


def current_market_gaps(merged: DataFrame) -> DataFrame:
    """Each product's gap between its latest EUR price in the USA and in the UAE, with both dates."""
    order = F.struct(F.col("scrape_date").isNull(), -F.unix_date("scrape_date"), F.col("price_eur"))
    row = F.struct("price_eur", "scrape_date")
    latest = merged.where(F.col("price_eur").isNotNull()).groupBy("name", "brand").agg(
        *(F.min_by(F.when(F.col("country") == c, row), F.when(F.col("country") == c, order)).alias(c) for c in ("USA", "UAE")))
    usa, uae = F.col("USA.price_eur"), F.col("UAE.price_eur")
    low = F.least(usa, uae)
    gap = F.when(low != 0, T.round_half_even(F.abs(usa - uae) / low * 100, 1))
    return latest.where("USA is not null and UAE is not null").select(
        "name", "brand", usa.alias("price_eur_usa"), F.col("USA.scrape_date").alias("date_usa"), uae.alias("price_eur_uae"),
        F.col("UAE.scrape_date").alias("date_uae"), gap.alias("gap_pct"), F.when(usa < uae, "USA").otherwise("UAE").alias("cheaper_in"))


def price_spread_by_brand(facts: DataFrame) -> DataFrame:
    """Per brand and day, the cheapest and dearest unit price over all products and markets."""
    price = F.col("price_per_ml")
    return facts.where(price.isNotNull()).groupBy("brand", "scrape_date").agg(
        F.count(price).alias("n_prices"), F.min(price).alias("min_price_per_ml"), F.max(price).alias("max_price_per_ml"),
        T.round_half_even(F.max(price) - F.min(price), 4).alias("spread"))
