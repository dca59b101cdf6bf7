"""The daily job and its parts that write: warehouse loads, feature store, analyses, report data.

Every write is keyed (upsert, keyed merge) or a whole replacement of a
derived table, so a rerun — after a failure at any step — converges to the same
stores as one uninterrupted run. Stores live in one folder (`store_dir`), by default
a fresh folder under the session's shared folder (spark.checkpoint.dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.operators import analytics as A
from nosewise.operators import clean as C
from nosewise.operators import extract as X
from nosewise.operators import features as FE
from nosewise.operators import joins as J
from nosewise.operators import warehouse as W
from nosewise.plans import history as H
from nosewise.plans import pages as P
from nosewise.plans import stores as ST
from nosewise.session import new_run_dir
from nosewise.sources import fx as FX
from nosewise.sources import stores as S
from nosewise.sources.tables import read_table, table_path

DEFAULT_AS_OF = H.DEFAULT_AS_OF


def _dir(spark: SparkSession, store_dir: str | None) -> str:
    return store_dir or new_run_dir(spark, "daily")


def _rows(spark: SparkSession, pairs: list, label: str) -> DataFrame:
    return spark.createDataFrame(pairs, f"{label} string, rows bigint")


# ------------------------------------------------------------------ warehouse

def _load_facts(spark: SparkSession, wh_dir: str, name: str, rows: DataFrame, products: DataFrame, keys: list) -> DataFrame:
    """Merge fact rows of known products; the others wait in a table of their own for a later load."""
    waiting = f"{wh_dir}/{name}_waiting"
    if S.table_exists(spark, waiting):
        rows = rows.unionByName(S.read_stored(spark, waiting))
    rows = A.pick_per_key(rows, keys, ["fetched_at"]).select(*rows.columns).checkpoint(eager=True)
    known = products.select("name", "brand", "fragrance_id")
    facts = S.merge_by_key(spark, f"{wh_dir}/{name}", W._resolve(rows, known), keys, ["fetched_at"], ["scrape_date"])
    S.replace_table(spark, waiting, rows.join(known, ["name", "brand"], "left_anti").select(*rows.columns))
    return facts


def load_warehouse_tables(spark: SparkSession, wh_dir: str, profiles: DataFrame, offers: DataFrame) -> dict:
    """Load clean profiles (with fetched_at) and clean offers (with fetched_at) into the warehouse.

    Brands and products merge by their first snapshot, facts by natural key with the latest
    fetch winning. Rows that can't be placed yet are kept and tried again at each load, so
    batches in any order give the same tables. Returns the four tables as stored.
    """
    brands = S.merge_by_key(spark, f"{wh_dir}/brands", W.brand_candidates(profiles), ["brand_name"], ["first_key"], latest=False)
    seen = S.merge_by_key(spark, f"{wh_dir}/products_seen", W.product_candidates(profiles), ["name", "brand"], ["first_key"],
                          latest=False)
    products = S.replace_table(spark, f"{wh_dir}/products", W.of_known_brands(seen, brands))
    pf = _load_facts(spark, wh_dir, "profile_facts", profiles.select(*W.PROFILE_FACT_SOURCE), products,
                     ["name", "brand", "scrape_date"])
    of = _load_facts(spark, wh_dir, "price_facts", offers.select(*W.PRICE_FACT_SOURCE), products,
                     ["name", "brand", "scrape_date", "country"])
    return {
        "brands": brands.select(*W.BRAND_COLUMNS),
        "products": products,
        "profile_facts": W.finish_profile_facts(pf),
        "price_facts": W.finish_price_facts(of),
    }


def load_warehouse(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load clean profiles and offers into the four warehouse tables; row count per table."""
    wh = f"{_dir(spark, store_dir)}/warehouse"
    # Each is read by several loads: materialise once, so later jobs scan instead of re-cleaning.
    profiles = H.clean_profile_snapshots(spark, data_dir, keep_fetched_at=True).checkpoint(eager=True)
    offers = H.clean_offer_snapshots(spark, data_dir, keep_fetched_at=True).checkpoint(eager=True)
    tables = load_warehouse_tables(spark, wh, profiles, offers)
    return W.table_counts(tables)


# ------------------------------------------------------------------ feature model and store

def apply_feature_model(spark: SparkSession, data_dir: str, day: str = "2026-04-25", as_of: str = DEFAULT_AS_OF,
                        model_dir: str | None = None) -> DataFrame:
    """Transform the merged rows of `day` with encoders fitted on earlier days and saved.

    The state is fitted once on rows dated before `day`, written to `model_dir`, read
    back, and applied; the new day is never used for fitting.
    """
    path = f"{model_dir or new_run_dir(spark, 'feature-model')}/model"
    rows = H.featured_rows(spark, data_dir, as_of).checkpoint(eager=True)
    d = F.lit(day).cast("date")
    model = FE.fit(rows.where(F.col("scrape_date") < d))
    if model is None:
        model = FE.FeatureModel()
    model.save(spark, path)
    loaded = FE.FeatureModel.load(spark, path)
    out = loaded.transform(rows.where(F.col("scrape_date") == d))
    return out.select("scrape_date", "country", "name", "brand", "gender_id", "brand_origin_id", "family_column",
                      "rating_scaled", "price_per_ml_scaled", "votes_scaled")


STORE_KEY = ["name_key", "brand_key", "scrape_date"]


def feature_store_rows(features: DataFrame, products: DataFrame, run_date: str) -> DataFrame:
    """The day's feature rows keyed by folded names, resolved to product ids where possible."""
    fold = lambda c: F.lower(F.trim(F.col(c)))
    day = features.where(F.col("scrape_date") == F.lit(run_date).cast("date"))
    p = products.select(fold("name").alias("_nk"), fold("brand").alias("_bk"), "fragrance_id")
    p = p.groupBy("_nk", "_bk").agg(F.min("fragrance_id").alias("fragrance_id"))
    keyed = day.select("*", fold("name").alias("name_key"), fold("brand").alias("brand_key"))
    j = keyed.join(p, (F.col("name_key") == F.col("_nk")) & (F.col("brand_key") == F.col("_bk")), "left")
    keep = [c for c in features.columns if c in (
        "brand", "name", "gender_id", "brand_origin_id", "sentiment_polarisation", "crowd_pleaser_index",
        "note_count", "years_on_market", "usa_uae_gap_pct", "rating_scaled", "price_per_ml_scaled", "votes_scaled",
        "value_score") or c.startswith("fam_") or c.startswith("band_")]
    return j.select(
        "fragrance_id", "name_key", "brand_key", F.lit(run_date).cast("date").alias("scrape_date"),
        (F.col("country") == "UAE").cast("int").alias("_market_order"), *keep,
    )


def load_feature_store(spark: SparkSession, data_dir: str, run_date: str | None = None,
                       store_dir: str | None = None) -> DataFrame:
    """Upsert the run date's feature rows into the feature store, widening it for new columns.

    One row per folded (name, brand) and date: the UAE row wins over the USA row.
    Without a run date, the latest merged date is loaded.
    """
    base = _dir(spark, store_dir)
    merged = H.merge_snapshots(spark, data_dir).checkpoint(eager=True)
    if run_date is None:
        run_date = merged.agg(F.max("scrape_date")).first()[0].isoformat()
    features, _ = FE.engineer(merged, read_table(spark, data_dir, "origin_lists"), run_date, prune=False)
    products = H.product_dimension(spark, data_dir)
    rows = feature_store_rows(features, products, run_date)
    stored = S.merge_by_key(spark, f"{base}/feature_store", rows, STORE_KEY, ["_market_order"], ["scrape_date"])
    return stored.drop("_market_order")


# ------------------------------------------------------------------ analyses and report datasets

def _write_named(spark: SparkSession, out_dir: str, jobs: dict, label: str) -> DataFrame:
    """Run each named job; write each non-empty result as a table; skip empty or failing ones."""
    return _rows(spark, S.write_tables(spark, jobs, out_dir), label)


def analyses_from(rows: DataFrame, threshold_pct: float = 25.0, top_n: int = 10) -> dict:
    return {
        "origin_comparison": lambda: A.origin_comparison(rows),
        "market_arbitrage": lambda: A.market_arbitrage(rows, threshold_pct),
        "value_leaderboard": lambda: A.value_leaderboard(rows, top_n),
        "sentiment_buckets": lambda: A.sentiment_buckets(rows),
    }


def run_analyses(spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The four published analyses over the whole merged history, each written as analysis_<name>."""
    base = _dir(spark, store_dir)
    rows = H.featured_rows(spark, data_dir, as_of).checkpoint(eager=True)
    jobs = {f"analysis_{k}": v for k, v in analyses_from(rows).items()}
    out = _write_named(spark, base, jobs, "analysis")
    return out.select(F.regexp_replace("analysis", "^analysis_", "").alias("analysis"), "rows")


#: What report datasets read but the feature store doesn't keep. Datasets that rest on these come out empty.
NOT_IN_STORE = {"country": "string", "price_eur": "double", "price_per_ml": "double", "rating": "double", "votes": "bigint",
                "fragrance_family": "string"}


def report_features(spark: SparkSession, data_dir: str, as_of: str, store_dir: str | None) -> DataFrame:
    """Features for the report: the stored feature table, else the feature store rows of the
    date joined to products and brands, else recomputed from the merged rows."""
    if store_dir:
        path = f"{store_dir}/features"
        if S.table_exists(spark, path):
            f = S.read_stored(spark, path)
            if not f.isEmpty():
                return f
        path = f"{store_dir}/feature_store"
        if S.table_exists(spark, path) and S.table_exists(spark, f"{store_dir}/warehouse/products"):
            fs = S.read_stored(spark, path).where(F.col("scrape_date") == F.lit(as_of).cast("date"))
            prods = spark.read.parquet(f"{store_dir}/warehouse/products").select("fragrance_id", "brand_id")
            brands = spark.read.parquet(f"{store_dir}/warehouse/brands").select("brand_id", "category")
            joined = fs.join(prods, "fragrance_id").join(brands, "brand_id")
            joined = joined.select("*", *(F.lit(None).cast(t).alias(c) for c, t in NOT_IN_STORE.items() if c not in joined.columns))
            if not joined.isEmpty():
                return joined
    return H.featured_rows(spark, data_dir, as_of)


def build_report_data(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                      store_dir: str | None = None) -> DataFrame:
    """The datasets behind the daily report, each written as a table; row count per dataset."""
    base = _dir(spark, store_dir)
    rows = report_features(spark, data_dir, as_of, store_dir)
    if "brand_origin" not in rows.columns:
        rows = FE.brand_origins(rows, read_table(spark, data_dir, "origin_lists"))
    rows = rows.checkpoint(eager=True)
    facts_path = f"{base}/warehouse/price_facts"
    price_facts = S.read_stored(spark, facts_path) if S.table_exists(spark, facts_path) else H.price_facts(spark, data_dir)
    jobs = {
        "price_history": lambda: A.price_history(price_facts, as_of, 30),
        "market_gaps": lambda: A.market_gaps(rows),
        "rating_vs_value": lambda: A.rating_vs_value(rows),
        "top_value_products": lambda: A.top_value_products(rows, 3),
        "price_distribution": lambda: A.price_distribution(rows),
        "sentiment_mix": lambda: A.sentiment_mix(rows),
        "family_mix": lambda: A.family_mix(rows, 8),
        "headline_counts": lambda: A.headline_counts(rows),
    }
    return _write_named(spark, f"{base}/report", jobs, "dataset")


# ------------------------------------------------------------------ the daily job

def _prepare_stores(spark: SparkSession, data_dir: str, base: str) -> None:
    """Raw stores and reference tables the day reads, created from the data folder when absent."""
    ST.ensure_store(spark, data_dir, table_path(base, "raw_profiles"), "raw_profiles", ST.PROFILE_PARTITIONS)
    ST.ensure_store(spark, data_dir, table_path(base, "raw_offers"), "raw_offers", ST.OFFER_PARTITIONS)
    ST.ensure_store(spark, data_dir, table_path(base, "fx_rates"), "fx_rates", [])
    for t in ("perfume_catalog", "origin_lists"):
        ST.ensure_store(spark, data_dir, table_path(base, t), t, [])


def _extract_pages(spark: SparkSession, data_dir: str, base: str, as_of: str) -> tuple[list, bool]:
    """Extract the day's stored pages into the raw stores; also tells whether any profile was found."""
    prof_rows = P.profile_snapshot_rows(spark, data_dir, as_of).checkpoint(eager=True)
    S.upsert_rows(spark, table_path(base, "raw_profiles"),
                  prof_rows.drop("page_id").withColumn("fetched_at", X.extraction_time()), ST.PROFILE_KEY,
                  ST.PROFILE_PARTITIONS)
    offer_rows = P.offer_snapshot_rows(spark, data_dir, as_of).checkpoint(eager=True)
    if not offer_rows.isEmpty():
        S.upsert_rows(spark, table_path(base, "raw_offers"),
                      offer_rows.drop("page_id").withColumn("fetched_at", X.extraction_time()), ST.OFFER_KEY,
                      ST.OFFER_PARTITIONS)
    return [(t, read_table(spark, base, t).count()) for t in ("raw_profiles", "raw_offers")], not prof_rows.isEmpty()


def _refresh_rates(spark: SparkSession, data_dir: str, base: str, as_of: str) -> list:
    path = table_path(base, "fx_rates")
    derived = FX.derive_rates(read_table(spark, data_dir, "fx_feeds"))
    cache = S.replace_table(spark, path, FX.upsert_rate_days(spark.read.parquet(path), derived), reads_itself=True)
    return [("fx_cache", FX.history_rows(cache).count())]


def _clean_snapshots(spark: SparkSession, data_dir: str, base: str, as_of: str) -> list:
    rates = spark.read.parquet(table_path(base, "fx_rates"))
    cleaned = {"profiles": C.clean_profiles(read_table(spark, base, "raw_profiles"), keep_fetched_at=True),
               "offers": C.clean_offers(read_table(spark, base, "raw_offers"), rates, keep_fetched_at=True)}
    return [(name, S.replace_table(spark, f"{base}/{name}", rows, ["scrape_date"]).count()) for name, rows in cleaned.items()]


def _merge_snapshots(spark: SparkSession, data_dir: str, base: str, as_of: str) -> list:
    offers, profiles = (S.read_stored(spark, f"{base}/{name}").drop("fetched_at") for name in ("offers", "profiles"))
    merged = S.replace_table(spark, f"{base}/merged", J.merge_offers_profiles(offers, profiles), ["scrape_date"])
    return [("merged", merged.count())]


def _engineer_features(spark: SparkSession, data_dir: str, base: str, as_of: str) -> list:
    # The model records which columns to prune; the stored table keeps them for the report.
    features, model = FE.engineer(S.read_stored(spark, f"{base}/merged"), read_table(spark, base, "origin_lists"), as_of, prune=False)
    features = S.replace_table(spark, f"{base}/features", features, ["scrape_date"])
    if model is not None:
        model.save(spark, f"{base}/feature_model")
    return [("features", features.count())]


def _load_stores(spark: SparkSession, data_dir: str, base: str, as_of: str) -> list:
    profiles, offers, features = (S.read_stored(spark, f"{base}/{name}") for name in ("profiles", "offers", "features"))
    tables = load_warehouse_tables(spark, f"{base}/warehouse", profiles, offers)
    S.merge_by_key(spark, f"{base}/feature_store", feature_store_rows(features, tables["products"], as_of), STORE_KEY,
                   ["_market_order"], ["scrape_date"])
    return [(name, df.count()) for name, df in tables.items()]


def _analyse(spark: SparkSession, data_dir: str, base: str, as_of: str) -> list:
    merged = S.read_stored(spark, f"{base}/merged")
    rows = FE.add_row_features(merged, read_table(spark, base, "origin_lists"), as_of).checkpoint(eager=True)
    return S.write_tables(spark, {f"analysis_{name}": job for name, job in analyses_from(rows).items()}, base)


def _report(spark: SparkSession, data_dir: str, base: str, as_of: str) -> list:
    return [tuple(r) for r in build_report_data(spark, base, as_of, base).collect()]


#: The steps after the pages are extracted; each reads what the ones before it stored.
STEPS = {"fx_cache": _refresh_rates, "clean": _clean_snapshots, "merged": _merge_snapshots, "features": _engineer_features,
         "warehouse": _load_stores, "analyses": _analyse, "report": _report}
FINISHED_SCHEMA = "run_date string, step string, outputs array<struct<output: string, rows: bigint>>"


def finished_steps(spark: SparkSession, store_dir: str, as_of: str) -> dict:
    """The steps that the date's last run completed, each with the outputs it wrote and their row counts."""
    path = f"{store_dir}/finished_steps"
    if not S.table_exists(spark, path):
        return {}
    rows = S.read_stored(spark, path).where((F.col("run_date") == as_of) & F.col("step").isNotNull()).collect()
    return {r["step"]: [tuple(o) for o in r["outputs"]] for r in rows}


def _record(spark: SparkSession, base: str, as_of: str, finished: dict) -> None:
    """Replace what is recorded of the date; other dates' records stay. A run that has just begun has one row without a step."""
    rows = [(as_of, step, outputs) for step, outputs in finished.items()] or [(as_of, None, None)]
    S.write_table(spark.createDataFrame(rows, FINISHED_SCHEMA), f"{base}/finished_steps", ["run_date"], touched_only=True)


def _complete_day(spark: SparkSession, data_dir: str, as_of: str, base: str, finished: dict, stop_after: str | None) -> DataFrame:
    """Do the steps that aren't finished, in order, recording each; one row per output of the day."""
    if not finished:
        _prepare_stores(spark, data_dir, base)
        _record(spark, base, as_of, finished)
        outputs, found = _extract_pages(spark, data_dir, base, as_of)
        finished = {"raw_stores": outputs} | ({} if found else {step: [] for step in STEPS})
        _record(spark, base, as_of, finished)
    for step, job in STEPS.items():
        if stop_after in finished:
            break
        if step not in finished:
            finished[step] = job(spark, data_dir, base, as_of)
            _record(spark, base, as_of, finished)
    order = ["raw_stores", *STEPS]
    return _rows(spark, [o for step in order for o in finished.get(step, [])], "output")


def daily_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, store_dir: str | None = None,
              stop_after: str | None = None) -> DataFrame:
    """The whole day: extract stored pages into the raw stores, refresh rates, clean, merge,
    engineer features, load the warehouse and feature store, write analyses and report data.

    Returns one row per output written with its row count. A day without profile pages ends after the
    raw stores. Reruns (also after a stop at any step, see `stop_after`) give the same stores and rows.
    """
    return _complete_day(spark, data_dir, as_of, _dir(spark, store_dir), {}, stop_after)


def resume_daily_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     store_dir: str | None = None) -> DataFrame:
    """Complete a daily run that stopped partway: finished steps are skipped, the interrupted one is done anew.

    Every step is keyed or a whole replacement, so a step that was cut off halfway leaves nothing
    behind that its repetition doesn't put right. Returns the same rows as one uninterrupted run.
    """
    base = _dir(spark, store_dir)
    return _complete_day(spark, data_dir, as_of, base, finished_steps(spark, base, as_of), None)
