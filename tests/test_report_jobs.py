"""Jobs that write report tables: refreshes, and pages against their single analyses."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from baristat.plans import demand, jobs, outputs, products, report
from tests.fixtures import golden_sales
from tests.helpers import assert_same_rows


def test_a_refresh_takes_the_place_of_the_previous_one(spark):
    path, sales = tempfile.mkdtemp(prefix="run-", dir="/tmp"), golden_sales(spark)
    assert outputs.refresh_report_model(spark, sales, path).count() == 10
    fewer = sales.where(F.col("transaction_date") >= "2023-03-01")
    outputs.refresh_report_model(spark, fewer, path)
    model = outputs.read_report_model(spark, path)
    assert_same_rows(model.collect(), report.calculated_columns(fewer).collect())


@pytest.mark.parametrize("job", ["overview_page", "store_product_page", "trends_demand_page", "eda_analysis_run"])
def test_every_written_table_has_the_rows_listed(spark, sample_dir, job):
    listing = getattr(jobs, job)(spark, sample_dir).collect()
    assert len({r["table"] for r in listing}) == len(listing) > 0
    for r in listing:
        table = spark.read.parquet(r["path"])
        assert table.count() == r["rows"]
        if hasattr(jobs, r["table"]) and job == "eda_analysis_run":
            assert_same_rows(table.collect(), getattr(jobs, r["table"])(spark, sample_dir).collect())


def test_weekday_hours_count_all_trading_days(spark):
    """North opened on three Mondays of the fixture, and on one of them sold at seven."""
    rows = {(r.store_location, r.weekday_number, r.hour): r for r in demand.store_weekday_hour_activity(golden_sales(spark)).collect()}
    [monday] = [r for (store, _, hour), r in rows.items() if (store, hour) == ("North", 7)]
    assert (monday.records, monday.trading_days) == (1, 3)


def test_totals_are_summed_from_groups(spark):
    """Only one aggregate reads the rows; the subtotals come from its result."""
    for frame in (products.store_month_category_cube(golden_sales(spark)), report.product_ranks_with_total(golden_sales(spark))):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.index("Expand") < plan.rindex("HashAggregate")
