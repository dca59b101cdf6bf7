"""Jobs over the stored snapshot history of a data folder.

Each function takes (spark, data_dir) plus optional parameters and returns a lazy
DataFrame: cleaning, merging, per-row features, encoders, warehouse tables and the
published analyses and report datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.functions import text as T
from nosewise.operators import analytics as A
from nosewise.operators import catalog_links as L
from nosewise.operators import clean as C
from nosewise.operators import features as FE
from nosewise.operators import joins as J
from nosewise.operators import lookalikes as K
from nosewise.operators import note_pairs as N
from nosewise.operators import pricing as PR
from nosewise.operators import warehouse as W
from nosewise.session import new_run_dir
from nosewise.sources.stores import table_exists
from nosewise.sources.tables import read_table, table_path

# The last day of the scrape span; the default reporting date.
DEFAULT_AS_OF = "2026-04-26"


# ------------------------------------------------------------------ cleaning and merging

def clean_profile_snapshots(spark: SparkSession, data_dir: str, keep_fetched_at: bool = False) -> DataFrame:
    """Typed profile rows; rows with neither rating nor votes are dropped."""
    return C.clean_profiles(read_table(spark, data_dir, "raw_profiles"), keep_fetched_at)


def clean_offer_snapshots(spark: SparkSession, data_dir: str, keep_fetched_at: bool = False) -> DataFrame:
    """Typed offer rows in EUR at the as-of rate; rows with neither price nor stars are dropped."""
    return C.clean_offers(read_table(spark, data_dir, "raw_offers"), read_table(spark, data_dir, "fx_rates"), keep_fetched_at)


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean offers left-joined with clean profiles on exact name, brand and date; without an offer table, the profiles."""
    if not table_exists(spark, table_path(data_dir, "raw_offers")):
        return J.merge_offers_profiles(None, clean_profile_snapshots(spark, data_dir))
    return J.merge_offers_profiles(clean_offer_snapshots(spark, data_dir), clean_profile_snapshots(spark, data_dir))


def fx_as_of_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape date of the offers, the rates that apply and where they come from."""
    dates = read_table(spark, data_dir, "raw_offers").select(F.col("scrape_date").try_cast("date").alias("scrape_date"))
    r = J.as_of_rates(dates, read_table(spark, data_dir, "fx_rates"))
    return r.select("scrape_date", F.explode("rates").alias("currency", "rate_to_eur"), "rate_source", "rate_date")


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean offer row with its EUR unit price band."""
    o = clean_offer_snapshots(spark, data_dir)
    return o.select("scrape_date", "country", "name", "brand", "price_per_ml", T.price_band("price_per_ml").alias("price_band"))


def brand_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand text seen in the snapshots with its origin."""
    brands = (
        read_table(spark, data_dir, "raw_offers").select("brand")
        .union(read_table(spark, data_dir, "raw_profiles").select("brand")).distinct()
    )
    return FE.brand_origins(brands, read_table(spark, data_dir, "origin_lists")).select("brand", "brand_origin")


def missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products with no profile, or no offer in a market, per scrape date."""
    return J.missing_products(
        read_table(spark, data_dir, "perfume_catalog"),
        read_table(spark, data_dir, "raw_profiles"),
        read_table(spark, data_dir, "raw_offers"),
    )


# ------------------------------------------------------------------ features

def featured_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Merged rows with origin, sentiment, season, note count and years on market."""
    return FE.add_row_features(merge_snapshots(spark, data_dir), read_table(spark, data_dir, "origin_lists"), as_of)


KEY_COLUMNS = ["scrape_date", "country", "name", "brand"]


def profile_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merged row: polarisation, crowd-pleaser index, dominant season and note count."""
    m = merge_snapshots(spark, data_dir)
    return m.select(*KEY_COLUMNS, *FE.sentiment_columns(), FE.season_dominant(), FE.note_count())


def years_and_market_gap(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per merged row: years since launch and the product's signed USA-over-UAE price gap."""
    m = merge_snapshots(spark, data_dir)
    rows = FE.add_market_gap(m.select(*KEY_COLUMNS, "year", "price_eur"))
    return rows.select(*KEY_COLUMNS, FE.years_on_market(as_of), "usa_uae_gap_pct")


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label codes of gender and brand origin over the whole merged history."""
    return FE.label_counts(featured_rows(spark, data_dir))


def family_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot family columns over the merged history and how many rows each marks."""
    return FE.family_columns(merge_snapshots(spark, data_dir))


def low_variance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which family columns survive the population-variance threshold."""
    return FE.low_variance(FE.family_columns(merge_snapshots(spark, data_dir)))


def _scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    m = merge_snapshots(spark, data_dir).select(*KEY_COLUMNS, *FE.SCALED).checkpoint(eager=True)
    stats = FE.scale_stats(m).first().asDict()
    model = {c: {"min": stats[f"{c}__min"], "max": stats[f"{c}__max"], "mean": stats[f"{c}__mean"]}
             for c in FE.SCALED if stats[f"{c}__min"] is not None}
    return m.select("*", *FE.scaled_columns(m, model))


def minmax_scaled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating, unit price and votes of every merged row min-max scaled over the history."""
    return _scaled_rows(spark, data_dir).select(*KEY_COLUMNS, "rating_scaled", "price_per_ml_scaled", "votes_scaled")


def scaled_value_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merged row: scaled rating over scaled unit price."""
    s = _scaled_rows(spark, data_dir)
    return s.select(*KEY_COLUMNS, FE.value_score().alias("value_score"))


def _fitted_columns(rows: DataFrame) -> DataFrame:
    """Only what the feature model is fitted on, so that no texts are stored with it."""
    wanted = ["scrape_date", "gender", "brand_origin", "fragrance_family", *FE.SCALED, *FE.PRUNE_CANDIDATES]
    return rows.select(*(c for c in wanted if c in rows.columns)).checkpoint(eager=True)


def correlated_columns(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Which numeric feature columns are dropped for near-duplicate information."""
    rows = _fitted_columns(featured_rows(spark, data_dir, as_of))
    stats = FE.scale_stats(rows).first().asDict()
    model = {c: {"min": stats[f"{c}__min"], "max": stats[f"{c}__max"], "mean": stats[f"{c}__mean"]}
             for c in FE.SCALED if stats[f"{c}__min"] is not None}
    scaled = rows.select("*", *FE.scaled_columns(rows, model))
    table = FE.correlation_table(scaled, FE.PRUNE_CANDIDATES)
    return spark.createDataFrame(table, "column string, position int, max_abs_r double, dropped boolean")


def fit_feature_model(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                      before: str | None = None, save_to: str | None = None) -> DataFrame:
    """The fitted encoder state as (kind, column, item, value) rows, saved for later days.

    The state is written to `save_to`, by default a fresh folder under the shared folder.
    """
    rows = _fitted_columns(featured_rows(spark, data_dir, as_of))
    if before is not None:
        rows = rows.where(F.col("scrape_date") < F.lit(before).cast("date"))
    model = FE.fit(rows)
    if model is None:
        return spark.createDataFrame([], "kind string, column string, item string, value double")
    path = save_to or f"{new_run_dir(spark, 'feature-model')}/model"
    model.save(spark, path)
    return spark.read.parquet(path)


def engineer_feature_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           extended: bool = False) -> DataFrame:
    """The model-ready feature table (pruned) fitted on the whole merged history."""
    out, _ = FE.engineer(merge_snapshots(spark, data_dir), read_table(spark, data_dir, "origin_lists"), as_of, extended)
    return out


# ------------------------------------------------------------------ warehouse frames

def brand_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand table: one row per brand with its first known category."""
    return W.brand_dimension(clean_profile_snapshots(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table: one row per profiled product of a known brand."""
    p = clean_profile_snapshots(spark, data_dir)
    return W.product_dimension(p, W.brand_dimension(p))


def profile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile facts: one row per resolved product and date, latest fetch winning."""
    p = clean_profile_snapshots(spark, data_dir, keep_fetched_at=True)
    products = W.product_dimension(p, W.brand_dimension(p))
    return W.profile_facts(p, products)


def price_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price facts: one row per resolved product, date and market, latest fetch winning."""
    p = clean_profile_snapshots(spark, data_dir)
    products = W.product_dimension(p, W.brand_dimension(p))
    return W.price_facts(clean_offer_snapshots(spark, data_dir, keep_fetched_at=True), products)


# ------------------------------------------------------------------ analyses

def origin_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price and rating compared across brand origins."""
    return A.origin_comparison(featured_rows(spark, data_dir))


def market_arbitrage(spark: SparkSession, data_dir: str, threshold_pct: float = 25.0) -> DataFrame:
    """Products priced at least `threshold_pct` percent apart between the two markets."""
    return A.market_arbitrage(merge_snapshots(spark, data_dir), threshold_pct)


def value_leaderboard(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The best rating per EUR per ml products within each brand origin."""
    return A.value_leaderboard(featured_rows(spark, data_dir), top_n)


def sentiment_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows bucketed by sentiment polarisation."""
    return A.sentiment_buckets(featured_rows(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Daily mean unit price per market over the last `days` days."""
    return A.price_history(price_facts(spark, data_dir), as_of, days)


def market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's USA/UAE price pair with its gap."""
    return A.market_gaps(featured_rows(spark, data_dir))


def rating_vs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: mean rating, value score and unit price."""
    return A.rating_vs_value(featured_rows(spark, data_dir))


def top_value_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k products with the highest mean value score."""
    return A.top_value_products(featured_rows(spark, data_dir), k)


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of unit price per brand origin."""
    return A.price_distribution(featured_rows(spark, data_dir))


def sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of products per sentiment bucket on each product's first scored row."""
    return A.sentiment_mix(featured_rows(spark, data_dir))


def family_mix(spark: SparkSession, data_dir: str, top: int = 8) -> DataFrame:
    """Product count and share per fragrance family."""
    return A.family_mix(merge_snapshots(spark, data_dir), top)


def headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products tracked, rows with a price and rows with a rating."""
    return A.headline_counts(merge_snapshots(spark, data_dir))


def price_trend_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price per product and market with change and 7-day moving mean."""
    return A.price_trend_by_product(price_facts(spark, data_dir))


def gap_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day USA versus UAE gap per product."""
    return A.gap_trend_by_day(price_facts(spark, data_dir))


def brand_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand origins across price bands."""
    return A.brand_positioning(price_facts(spark, data_dir), profile_facts(spark, data_dir),
                               read_table(spark, data_dir, "origin_lists"))


def availability_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and market: listings offered and the in-stock share."""
    return A.availability_rates(read_table(spark, data_dir, "raw_offers"))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: rating and votes movement between first and last rated day."""
    return A.rating_drift(profile_facts(spark, data_dir))


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per brand: reach, rating, sentiment and unit prices in both markets."""
    return A.brand_scorecard(product_dimension(spark, data_dir), profile_facts(spark, data_dir),
                             price_facts(spark, data_dir), read_table(spark, data_dir, "origin_lists"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of unit price per brand origin."""
    rows = featured_rows(spark, data_dir)
    return A.approx_quantiles(rows, ["brand_origin"], "price_per_ml", {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9})


def approx_brand_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of unit price per brand and market."""
    q = A.approx_quantiles(price_facts(spark, data_dir), ["brand", "country"], "price_per_ml", {"median": 0.5, "p90": 0.9})
    return q.select("brand", "country", "n", "median", "p90")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products per day in offers and profiles (HyperLogLog++ sketches)."""
    rsd = 0.01
    offers = read_table(spark, data_dir, "raw_offers").groupBy(F.col("scrape_date").try_cast("date").alias("scrape_date")).agg(
        F.approx_count_distinct(F.struct("name", "brand"), rsd).alias("offer_products"),
        F.approx_count_distinct(F.struct("name", "brand", "country"), rsd).alias("offer_listings"),
    )
    profiles = read_table(spark, data_dir, "raw_profiles").groupBy(F.col("scrape_date").try_cast("date").alias("scrape_date")).agg(
        F.approx_count_distinct(F.struct("name", "brand"), rsd).alias("profile_products")
    )
    j = offers.join(profiles, "scrape_date", "full")
    return j.select("scrape_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ["offer_products", "offer_listings", "profile_products"]])


# ------------------------------------------------------------------ links, accounts, stock and alternatives

def resolve_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product spelling in the snapshots with the catalog entry it means."""
    spellings = [read_table(spark, data_dir, table).groupBy(F.lit(source).alias("source"), "name", "brand").agg(F.count(F.lit(1)).alias("n_rows"))
                 for source, table in (("profiles", "raw_profiles"), ("offers", "raw_offers"))]
    return L.linked_spellings(spellings[0].unionByName(spellings[1]), read_table(spark, data_dir, "perfume_catalog"))


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of every snapshot row: dropped as empty, unresolved, superseded or kept, by stage."""
    profiles = C.typed_profiles(read_table(spark, data_dir, "raw_profiles"))
    offers = C.typed_offers(read_table(spark, data_dir, "raw_offers"), read_table(spark, data_dir, "fx_rates"))
    rated = F.col("rating").isNotNull() | F.col("votes").isNotNull()
    priced = F.col("price").isNotNull() | F.col("stars").isNotNull()
    products = product_dimension(spark, data_dir)
    return L.cleaning_account("clean_profiles", profiles, rated) \
        .unionByName(L.cleaning_account("clean_offers", offers, priced)) \
        .unionByName(L.fact_account("profile_facts", profiles.where(rated), products, ["name", "brand", "scrape_date"])) \
        .unionByName(L.fact_account("price_facts", offers.where(priced), products, ["name", "brand", "scrape_date", "country"]))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's out-of-stock spells per market."""
    return A.stockout_spells(read_table(spark, data_dir, "raw_offers"))


def current_market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's gap between its latest prices in both markets."""
    return A.current_market_gaps(merge_snapshots(spark, data_dir))


def price_spread_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and day, the spread of EUR unit prices."""
    return A.price_spread_by_brand(price_facts(spark, data_dir))


def cheaper_lookalikes(spark: SparkSession, data_dir: str, min_similarity: float = 0.3) -> DataFrame:
    """For each perfume the ones with similar notes that cost less per ml."""
    tiers = ["top_notes", "middle_notes", "base_notes"]
    latest = profile_facts(spark, data_dir).groupBy("name", "brand").agg(F.max_by(F.struct(*tiers), F.col("scrape_date")).alias("own"))
    prices = price_facts(spark, data_dir).where("price_per_ml is not null").groupBy("name", "brand").agg(
        (F.sum(F.col("price_per_ml").cast(A.DEC)).cast("double") / F.count("price_per_ml")).alias("price_per_ml"))
    products = latest.select("name", "brand", K.notes([f"own.{t}" for t in tiers]).alias("notes")).join(prices, ["name", "brand"])
    return K.cheaper_lookalikes(products.checkpoint(eager=True), min_similarity)


# ------------------------------------------------------------------ price moves, forecasts and fair prices

def brand_price_moves(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Which brands raise, lower or hold their prices in each market."""
    return PR.brand_price_moves(price_facts(spark, data_dir), as_of, days)


def arabic_brands_near_designer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arabic brands ranked by how near they price to designer brands, within each family."""
    rows = FE.brand_origins(merge_snapshots(spark, data_dir), read_table(spark, data_dir, "origin_lists"))
    return PR.arabic_brands_near_designer(rows)


def forecast_prices(spark: SparkSession, data_dir: str, first_day: str = "2026-04-19") -> DataFrame:
    """Each listing's expected price on the seven days from `first_day`."""
    return PR.forecast_prices(price_facts(spark, data_dir).checkpoint(eager=True), first_day)


def fair_unit_prices(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Which listings cost more or less per ml than such perfumes usually do; the fitted weights are saved."""
    merged = FE.brand_origins(merge_snapshots(spark, data_dir), read_table(spark, data_dir, "origin_lists"))
    rows = PR.unit_price_rows(merged).checkpoint(eager=True)
    model = PR.fit_unit_prices(rows)
    if model is None:
        return rows.select(*PR.LISTING, "price_per_ml", F.lit(0.0).alias("fair_price_per_ml"), F.lit(0.0).alias("premium_pct"))
    model.write().overwrite().save(f"{model_dir or new_run_dir(spark, 'unit-prices')}/unit_price_model")
    return PR.fair_unit_prices(rows, model)


def loved_note_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which two notes go together, and how perfumes with both are rated and loved."""
    return N.loved_note_pairs(N.latest_profiles(profile_facts(spark, data_dir)).checkpoint(eager=True))
