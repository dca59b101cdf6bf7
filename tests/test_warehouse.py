"""Warehouse loads give the same tables whatever the order of their batches."""

import uuid

from nosewise.operators import features as FE
from nosewise.plans import daily, history, stores
from nosewise.sources.tables import read_table


def test_offers_before_profiles_give_the_same_tables(spark, data_root):
    data = f"{data_root}/sf0.001"
    profiles = history.clean_profile_snapshots(spark, data, keep_fetched_at=True).checkpoint()
    offers = history.clean_offer_snapshots(spark, data, keep_fetched_at=True).checkpoint()
    base = f"{spark.sparkContext.getCheckpointDir()}/warehouse-{uuid.uuid4().hex}"
    at_once = daily.load_warehouse_tables(spark, f"{base}/a", profiles, offers)
    daily.load_warehouse_tables(spark, f"{base}/b", profiles.limit(0), offers)
    in_parts = daily.load_warehouse_tables(spark, f"{base}/b", profiles, offers.limit(0))
    for name, table in at_once.items():
        assert table.count() > 0
        assert table.exceptAll(in_parts[name]).count() == in_parts[name].exceptAll(table).count() == 0, name


def test_extended_features_have_value_scores(spark, data_root):
    data = f"{data_root}/sf0.001"
    out, _ = FE.engineer(history.merge_snapshots(spark, data), read_table(spark, data, "origin_lists"), "2026-04-26",
                         extended=True, prune=False)
    assert out.where("value_score is not null").count() > 0


def test_stored_tables_hold_the_rows_of_their_jobs(spark, data_root):
    data = f"{data_root}/sf0.001"
    base = f"{spark.sparkContext.getCheckpointDir()}/tables-{uuid.uuid4().hex}"
    for store, job in ((stores.store_clean_offers, history.clean_offer_snapshots), (stores.store_brands, history.brand_dimension),
                       (stores.store_price_facts, history.price_facts)):
        stored, rows = store(spark, data, base), job(spark, data)
        assert stored.columns == rows.columns
        assert stored.exceptAll(rows).count() == rows.exceptAll(stored).count() == 0
    dropped = spark.read.parquet(f"{base}/offers_dropped").first().dropped_rows
    assert dropped == read_table(spark, data, "raw_offers").count() - history.clean_offer_snapshots(spark, data).count()


def test_a_resumed_day_skips_finished_steps(spark, data_root, monkeypatch):
    data = f"{data_root}/sf0.001"
    base = f"{spark.sparkContext.getCheckpointDir()}/day-{uuid.uuid4().hex}"
    before = {r.output: r.rows for r in daily.daily_run(spark, data, store_dir=base, stop_after="merged").collect()}
    assert list(before) == ["raw_profiles", "raw_offers", "fx_cache", "profiles", "offers", "merged"]

    def again(*args):
        raise AssertionError("a finished step was repeated")

    monkeypatch.setattr(daily, "_extract_pages", again)
    for step in ("fx_cache", "clean", "merged"):
        monkeypatch.setitem(daily.STEPS, step, again)
    after = {r.output: r.rows for r in daily.resume_daily_run(spark, data, store_dir=base).collect()}
    assert before.items() < after.items() and after["features"] == after["merged"]
    for step in ("features", "warehouse", "analyses", "report"):
        monkeypatch.setitem(daily.STEPS, step, again)
    assert {r.output: r.rows for r in daily.resume_daily_run(spark, data, store_dir=base).collect()} == after


def test_report_from_the_feature_store(spark, data_root):
    data = f"{data_root}/sf0.001"
    base = f"{spark.sparkContext.getCheckpointDir()}/report-{uuid.uuid4().hex}"
    daily.load_warehouse(spark, data, base)
    daily.load_feature_store(spark, data, "2026-04-25", base)
    made = {r.dataset for r in daily.build_report_data(spark, data, "2026-04-25", base).collect()}
    assert made == {"price_history", "sentiment_mix", "headline_counts"}
