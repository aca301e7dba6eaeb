"""Approximate analyses stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from baristat.plans import approx, jobs
from baristat.sources.tables import read_transactions


def test_distinct_records_within_five_percent(spark, sample_dir):
    approx = {
        (r.store_location, r.month_start): r.approx_records
        for r in jobs.approx_records_by_store_month(spark, sample_dir).collect()
    }
    exact = {
        (r.store_location, r.month_start): r.records
        for r in jobs.monthly_transaction_trend(spark, sample_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_range(values, v):
    first = values.index(v) + 1
    last = len(values) - values[::-1].index(v)
    return first, last


def test_line_value_quantiles_within_rank_error(spark, sample_dir):
    sales = read_transactions(spark, sample_dir)
    line = F.col("unit_price") * F.col("transaction_qty")
    per_store = {
        r[0]: sorted(r[1])
        for r in sales.where(line.isNotNull())
        .groupBy("store_location")
        .agg(F.collect_list(line))
        .collect()
    }
    for r in jobs.approx_record_value_quantiles_by_store(spark, sample_dir).collect():
        values = per_store[r.store_location]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            first, last = _rank_range(values, v)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_daily_quantiles_within_rank_error(spark, sample_dir):
    daily = jobs.daily_totals(spark, sample_dir)
    per_store = {
        r[0]: sorted(r[1])
        for r in daily.groupBy("store_location")
        .agg(F.collect_list("total_transactions_per_day"))
        .collect()
    }
    for r in jobs.approx_daily_records_median(spark, sample_dir).collect():
        values = per_store[r.store_location]
        n = len(values)
        assert r.trading_days == n
        for q, v in ((0.5, r.median_day), (0.1, r.p10_day), (0.9, r.p90_day)):
            first, last = _rank_range(values, v)
            slack = max(1, 0.01 * n)
            assert first - slack <= math.ceil(q * n) <= last + slack


def test_heavy_products_found_with_small_count_error(spark, sample_dir):
    sales = read_transactions(spark, sample_dir).where(F.col("transaction_id").isNotNull())
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("product_detail").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_products_by_frequency(spark, sample_dir).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert not {p for p, c in exact.items() if c < 0.005 * n} & got.keys()
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_all_products_above_a_small_share_are_found(spark):
    rows = spark.range(50_000).selectExpr("id as transaction_id", "concat('product ', id % 500) as product_detail")
    assert approx.approx_top_products_by_frequency(rows, min_share=0.001).count() == 500
    with pytest.raises(ValueError):
        approx.approx_top_products_by_frequency(rows, min_share=0.0001)
