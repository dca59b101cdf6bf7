"""Plan shape: native expressions only outside the page parsers, no cartesian products,
filters and column pruning reaching the Parquet scans."""

import os

import pytest

from nosewise.plans import history, pages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    history.clean_offer_snapshots, history.merge_snapshots, history.market_arbitrage, history.origin_comparison,
    history.value_leaderboard, history.price_facts, history.price_trend_by_product, history.brand_scorecard,
    history.missing_products, history.fx_as_of_rates,
])
def test_native_and_no_cross_join(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES)
    assert not any(n in plan for n in CROSS_NODES)


def test_python_only_in_page_parsing(spark, data_root):
    plan = _plan(pages.candidate_scores(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInPandas" in plan
    assert not any(n in plan for n in CROSS_NODES)


def test_scan_reads_only_needed_columns(spark, data_root):
    df = history.availability_rates(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "price_raw" not in scan and "title_raw" not in scan and "availability" in scan


def test_date_filter_pushed_to_scan(spark, data_root):
    df = pages.profile_snapshot_rows(spark, os.path.join(data_root, "sf0.001"), "2026-04-25")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "product_pages" in line]
    assert len(scans) == 1
    assert "EqualTo(scrape_date" in scans[0].split("PushedFilters:")[1]


def test_rate_lookup_is_a_broadcast_equi_join(spark, data_root):
    plan = _plan(history.clean_offer_snapshots(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan
