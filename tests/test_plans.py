"""Physical plans: pruning, pushdown, top-k limits, broadcasts, no Python in the hot path."""

from __future__ import annotations

import inspect

import pytest

from baristat.plans import jobs, outputs
from baristat.sources.tables import read_transactions
from baristat.plans import report

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
WRITERS = {
    "calculated_columns",
    "overview_page",
    "store_product_page",
    "trends_demand_page",
    "eda_analysis_run",
    "ingest_pos_export",
}
PANDAS_JOBS = {"daily_records_forecast"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def job_names():
    return [
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__ and n not in WRITERS
    ]


@pytest.mark.parametrize("name", job_names())
def test_no_python_rows(spark, sample_dir, name):
    text = plan_text(getattr(jobs, name)(spark, sample_dir))
    if name in PANDAS_JOBS:
        assert "FlatMapGroupsInPandas" in text
    else:
        assert not any(node in text for node in PYTHON_NODES)


def test_top_k_is_a_window_group_limit(spark, sample_dir):
    assert "WindowGroupLimit" in plan_text(jobs.top_products_per_store(spark, sample_dir))
    assert "WindowGroupLimit" in plan_text(jobs.top_products_by_revenue(spark, sample_dir))


def test_calendar_is_broadcast(spark, sample_dir):
    text = plan_text(jobs.holiday_vs_weekday_baseline(spark, sample_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scan_reads_only_needed_columns(spark, sample_dir):
    df = jobs.overall_kpis(spark, sample_dir)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line or "Scan parquet" in line]
    text = "\n".join(scan)
    assert "product_detail" not in text and "store_location" not in text


def test_date_selection_is_pushed_to_the_scan(spark, sample_dir):
    sliced = report.slice_sales(read_transactions(spark, sample_dir), None, "2023-04-01", "2023-09-30")
    text = plan_text(sliced)
    assert "PushedFilters" in text and "transaction_date" in text.split("PushedFilters")[1]


def test_partitioned_write_is_rebalanced_on_its_partition_column(spark, sample_dir):
    model = report.calculated_columns(read_transactions(spark, sample_dir))
    text = plan_text(outputs.rebalanced(model, ["month_start"]))
    assert "REBALANCE_PARTITIONS_BY_COL" in text and "month_start" in text.split("REBALANCE")[0]
