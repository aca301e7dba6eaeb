"""Hand-worked answers for growth, preparation, clean names, the backtest and the page checks.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from baristat.plans import availability, backtest, clean_model, demand, growth, preparation, products, publishing, report
from baristat.schema import CALENDAR, TRANSACTIONS
from tests.fixtures import golden_calendar, golden_sales


def sales(spark, rows):
    """Rows given as (date, store, product, quantity, price) and optionally time and names."""
    full = []
    for i, (date, store, product, quantity, price, *more) in enumerate(rows):
        time, store_name, kind, name = [*more, *["8:30:00", f"S{store}", "Type", f"P{product}"][len(more) :]]
        price = None if price is None else Decimal(price)
        full.append((i, dt.date.fromisoformat(date) if date else None, time, quantity, store, store_name, product, price, "Coffee", kind, name))
    return spark.createDataFrame(full, TRANSACTIONS)


def test_price_volume_and_mix_add_up(spark):
    """January 10 units for 30.00; March 12 units: product 1 is dearer, 2 is gone and 3 is new."""
    rows = [("2023-01-02", 1, 1, 6, "2.00"), ("2023-01-03", 1, 2, 4, "4.50"), ("2023-03-01", 1, 1, 8, "2.50"), ("2023-03-02", 1, 3, 4, "5.00"), ("2023-03-02", 1, 3, None, "5.00")]
    first, march = sorted(growth.monthly_price_volume_mix(sales(spark, rows)).collect(), key=lambda r: r.month_start)
    assert tuple(first)[2:] == (Decimal("30.00"), None, None, None, None)
    assert march.revenue_change == 10
    # Two more units at 3.00 each; 8 units of product 1 cost 0.50 more; the rest is mix.
    assert (march.volume_effect, march.price_effect, march.mix_effect) == pytest.approx((6.0, 4.0, 0.0))


def test_new_and_closed_stores_are_not_comparable(spark):
    """Store 1 trades throughout, 2 opens in March 2023 and 3 closes after it."""
    rows = [("2023-01-02", 1, 1, 1, "10.00"), ("2023-03-02", 1, 1, 1, "10.00"), ("2024-03-02", 1, 1, 1, "12.00"), ("2024-04-02", 1, 1, 1, "9.00")]
    rows += [("2023-03-20", 2, 1, 1, "5.00"), ("2024-03-20", 2, 1, 1, "20.00"), ("2023-01-20", 3, 1, 1, "7.00"), ("2023-03-20", 3, 1, 1, "7.00")]
    [march] = growth.comparable_store_growth(sales(spark, rows)).collect()
    assert [str(v) for v in march] == ["2024-03-01", "32.00", "22.00", "45.45", "1", "12.00", "10.00", "20.0"]


def test_preparation_covers_nine_of_ten_days(spark):
    """Ten Mondays: sold on three of them in the peak, so the ninth amount is the second largest."""
    mondays = [str(dt.date(2023, 1, 2) + dt.timedelta(weeks=i)) for i in range(10)]
    rows = [(day, 1, 9, 1, "1.00", "12:00:00") for day in mondays]
    rows += [(mondays[0], 1, 1, 3, "1.00", "08:00:00"), (mondays[0], 1, 1, 2, "1.00", "9:59:59"), (mondays[1], 1, 1, 8, "1.00"), (mondays[2], 1, 1, 2, "1.00")]
    rows += [(mondays[3], 1, 1, 50, "1.00", "10:00:00"), (mondays[4], 1, 1, 50, "1.00", "8:00"), (None, 1, 1, 50, "1.00")]
    [plan] = preparation.morning_preparation_plan(sales(spark, rows)).collect()
    assert tuple(plan) == (1, 1, 1, 10, 1.5, 5)


def test_most_frequent_names_win(spark):
    names = [("North", "Drip", "Plain"), ("North", None, "Plain"), ("NORTH", None, "Zest"), ("NORTH", "Brew", "Zest")]
    rows = sales(spark, [("2023-01-02", 1, 1, 1, "1.00", "8:00:00", *name) for name in names])
    model = clean_model.write_clean_model(spark, rows, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model")
    assert {(r.store_location, r.product_type, r.product_detail) for r in model.collect()} == {("NORTH", "Brew", "Plain")}
    assert model.count() == 4


def test_the_forecast_does_not_see_the_test_period(spark):
    start = dt.date(2023, 1, 2)
    rows = [(str(start + dt.timedelta(days=i)), 1, 1, 1, "1.00") for i in range(90) for _ in range(3 + i % 7)]
    calendar = spark.createDataFrame([(start + dt.timedelta(days=70), "Made-up Day")], CALENDAR)
    quiet = backtest.demand_forecast_backtest(sales(spark, rows), calendar)
    busy = backtest.demand_forecast_backtest(sales(spark, rows + [rows[-1]] * 50 + [(rows[-30][0], 1, 1, 1, "1.00")] * 9), calendar)
    forecasts = [{r.transaction_date: (r.naive_records, r.forecast_records) for r in found.collect()} for found in (quiet, busy)]
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 28
    for date, (naive, forecast) in forecasts[0].items():
        assert naive == forecast == 3 + (date - start).days % 7


def test_holidays_scale_the_forecast(spark):
    """The store sells half as much on its holidays; a weekday it never opened on has no forecast."""
    days = lambda numbers, records=None: [(1, dt.date(2023, 1, 2) + dt.timedelta(days=i), *([records] if records else [])) for i in numbers]
    history = spark.createDataFrame(days(range(0, 70, 7), 10) + days([70], 5), "store_id int, transaction_date date, records bigint")
    ahead = spark.createDataFrame(days([77, 84, 85]), "store_id int, transaction_date date")
    calendar = spark.createDataFrame([(d, "Made-up Day") for _, d in days([70, 77])], CALENDAR)
    found = backtest.forecast_from_weekdays(history, ahead, calendar).orderBy("transaction_date").collect()
    assert [(r.naive_records, r.forecast_records) for r in found] == [(5, 5.0), (5, 10.0), (None, None)]


def test_a_changed_figure_on_a_page_shows(spark):
    rows = golden_sales(spark)
    headline, scorecard = report.overview_kpis(rows), report.store_scorecard(rows)
    right = publishing.compare_headlines(rows, headline, scorecard).collect()
    assert len(right) == 3 + 5 * 2 and all(r.matches for r in right)
    units = F.when(F.col("store_location") == "North", 0).otherwise(F.col("units_sold"))
    wrong = publishing.compare_headlines(rows, headline, scorecard.withColumn("units_sold", units)).where("not matches").collect()
    assert [(r.scope, r.store_location, r.measure) for r in wrong] == [("store", "North", "units_sold")]


def test_breakdown_by_store_and_category_has_one_total(spark):
    found = [tuple(map(str, r)) for r in report.revenue_breakdown(golden_sales(spark)).collect()]
    assert found[-2:] == [("store", "North", "42.50"), ("store", "South", "9.00")]
    totals = {d: sum(Decimal(value) for dimension, _, value in found if dimension == d) for d in ("store", "category")}
    assert totals["store"] == totals["category"]


def test_gaps_count_trading_days_only(spark):
    """Product 1 sells on the 1st, 2nd and 8th; the store trades on the 4th and 5th too and is closed on other days."""
    rows = [("2023-01-01", 1, 1, 3, "1.00"), ("2023-01-02", 1, 1, 1, "1.00"), ("2023-01-08", 1, 1, 1, "1.00"), (None, 1, 1, 9, "1.00")]
    rows += [(f"2023-01-0{day}", 1, 2, 1, "1.00") for day in (1, 4, 5, 8)] + [("2023-01-03", 2, 1, 1, "1.00")]
    found = {(r.store_id, r.product_id): r for r in availability.product_availability_gaps(sales(spark, rows)).collect()}
    assert set(found) == {(1, 1), (1, 2)}
    gap = found[1, 1]
    # Five units on five trading days, two of them in the gap.
    assert (gap.gap_start.day, gap.gap_end.day, gap.trading_days, gap.expected_units) == (4, 5, 2, 2.0)
    assert (found[1, 2].gap_start.day, found[1, 2].gap_end.day) == (2, 2)


def test_a_dates_level_leaves_out_holidays_and_far_weeks(spark):
    """Mondays with 2, 6, 4 and (five weeks after the first) 9 rows; the second is a holiday."""
    rows = [(date, 1, 1, 1, "1.00") for date, n in (("2023-01-02", 2), ("2023-01-09", 6), ("2023-01-16", 4), ("2023-02-06", 9)) for _ in range(n)]
    holiday = spark.createDataFrame([(dt.date(2023, 1, 9), "Made-up Day")], CALENDAR)
    found = {str(r.transaction_date)[5:]: r for r in demand.notable_dates(sales(spark, rows), holiday).collect()}
    assert {date: r.normal_records for date, r in found.items()} == {"01-02": 4.0, "01-09": 5.0, "01-16": 5.5, "02-06": 4.0}
    assert (found["01-09"].bank_holiday, found["01-09"].busier_stores, found["01-09"].pct_difference) == ("Made-up Day", 1, 20.0)
    assert (found["01-02"].quieter_stores, found["01-02"].pct_difference) == (1, -50.0)


def test_value_drivers_add_up(spark):
    """Store 1 sells the dear product, store 2 the cheap one at a higher price and in pairs."""
    rows = [("2023-01-02", 1, 1, 1, "6.00"), ("2023-01-02", 1, 2, 1, "1.00"), ("2023-01-02", 2, 2, 2, "2.50"), ("2023-01-02", 2, 2, None, "2.50")]
    one, two = products.store_value_drivers(sales(spark, rows)).orderBy("store_id").collect()
    # The chain's mean row is worth 4.00; product 2's is worth 3.00 at 2.00 a unit.
    assert (one.records, one.avg_record_value, one.chain_avg_record_value) == (2, 3.5, 4.0)
    assert (one.mix_effect, one.price_effect, one.quantity_effect) == pytest.approx((0.5, -0.5, -0.5))
    assert (two.difference, two.mix_effect, two.price_effect, two.quantity_effect) == pytest.approx((1.0, -1.0, 1.0, 1.0))
