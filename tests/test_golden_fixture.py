"""The analyses on ten hand-built rows whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from baristat.plans import analyses, report
from tests.fixtures import golden_calendar, golden_sales

D = dt.date


def values(df):
    return [tuple(r) for r in df.collect()]


def test_overall_kpis(spark):
    assert values(analyses.overall_kpis(golden_sales(spark))) == [(Decimal("51.50"), 14, 9)]


def test_store_kpis_sorted_by_revenue(spark):
    assert values(analyses.store_kpis(golden_sales(spark))) == [
        ("North", Decimal("42.50"), 9, 6),
        ("South", Decimal("9.00"), 5, 3),
    ]


def test_top_two_per_store_keeps_ties_and_rounds_half_away(spark):
    got = values(analyses.top_products_per_store(golden_sales(spark), n=2))
    assert got == [
        ("North", "Beans", "House Bag", Decimal("18"), 1),
        ("North", "Bakery", "Plain", Decimal("8"), 2),
        ("North", "Coffee", "Drip Sm", Decimal("8"), 2),
        ("South", "Tea", "Plain", Decimal("9"), 1),
        ("South", "Coffee", "Drip Sm", Decimal("0"), 2),
    ]


def test_monthly_change_by_month_number(spark):
    got = sorted(values(analyses.monthly_revenue_change(golden_sales(spark))))
    assert got == [
        ("North", 1, Decimal("24.50"), None, None, None),
        ("North", 3, Decimal("18.00"), Decimal("24.50"), Decimal("-6.50"), -26.53),
        ("South", 1, Decimal("0.00"), None, None, None),
        ("South", 2, Decimal("9.00"), Decimal("0.00"), Decimal("9.00"), None),
    ]


def test_monthly_change_by_calendar_month(spark):
    df = analyses.monthly_revenue_change_calendar(golden_sales(spark))
    got = sorted(values(df.where(F.col("store_location") == "North")))
    assert got == [
        ("North", D(2023, 1, 1), Decimal("21.50"), None, None, None),
        ("North", D(2023, 3, 1), Decimal("18.00"), Decimal("21.50"), Decimal("-3.50"), -16.28),
        ("North", D(2024, 1, 1), Decimal("3.00"), Decimal("18.00"), Decimal("-15.00"), -83.33),
    ]


def test_average_record_value_is_mean_of_row_products(spark):
    got = sorted(values(analyses.avg_record_value_by_store(golden_sales(spark))))
    assert got == [("North", 1.29, 6.07), ("South", 1.67, 4.5)]


def test_price_point_frequency_keeps_the_count_times_price_figure(spark):
    got = values(analyses.price_point_frequency(golden_sales(spark)))
    assert sorted(got, key=str) == sorted(
        [
            ("Chai", 3, Decimal("9.00")),
            ("Drip", 2, Decimal("5.00")),
            ("Bag", 1, Decimal("18.00")),
            ("Drip", 1, Decimal("0.00")),
            ("Drip", 1, Decimal("3.50")),
            ("Scone", 1, Decimal("3.75")),
            (None, 0, None),
        ],
        key=str,
    )
    assert got[0] == ("Chai", 3, Decimal("9.00"))


def test_revenue_vs_frequency_rank(spark):
    got = values(analyses.revenue_vs_frequency_rank(golden_sales(spark)))
    assert sorted(got, key=str) == sorted(
        [
            (1, 3, "North", "Beans", "Bag", 1, Decimal("18.00")),
            (1, 1, "South", "Tea", "Chai", 1, Decimal("9.00")),
            (2, 1, "North", "Coffee", "Drip", 3, Decimal("11.00")),
            (2, 1, "South", "Coffee", "Drip", 1, Decimal("0.00")),
            (3, 3, "North", "Bakery", "Scone", 1, Decimal("7.50")),
            (3, 3, "South", "Tea", None, 0, None),
            (4, 2, "North", "Tea", "Chai", 2, Decimal("6.00")),
        ],
        key=str,
    )
    assert [r[0] for r in got] == sorted(r[0] for r in got)


def test_weekday_activity(spark):
    got = values(analyses.weekday_activity(golden_sales(spark)))
    assert got == [
        ("North", "Monday", 1, 1.67, 1.4, 0.27, 19.05, 1, 3),
        ("North", "Tuesday", 2, 1.0, 1.4, -0.4, -28.57, 1, 1),
        ("South", "Tuesday", 1, 2.0, 1.5, 0.5, 33.33, 2, 2),
        ("South", "Monday", 2, 1.0, 1.5, -0.5, -33.33, 1, 1),
    ]


def test_holiday_against_same_weekday_baseline(spark):
    got = values(
        analyses.holiday_vs_weekday_baseline(golden_sales(spark), golden_calendar(spark))
    )
    assert got == [
        ("North", D(2023, 1, 2), "Monday", "New Years Day", 1, 2.0, -1.0, -50.0),
        ("South", D(2023, 1, 16), "Monday", "MLK Jr. Day", 1, None, None, None),
    ]


def test_overall_means(spark):
    [row] = values(report.overview_kpis(golden_sales(spark)))
    assert row[3] == 5.72
    [card] = values(
        golden_sales(spark).agg(
            report.mean_line_value().alias("v"), report.mean_quantity().alias("q")
        )
    )
    assert card == (5.72, 1.4)


def test_hourly_activity(spark):
    df = report.hourly_activity(golden_sales(spark))
    got = sorted(values(df.groupBy("hour").agg(F.sum("records"))))
    assert got == [(7, 2), (8, 3), (9, 2), (10, 1), (14, 2)]


def test_empty_input(spark):
    empty = golden_sales(spark).where(F.lit(False))
    assert values(analyses.overall_kpis(empty)) == [(None, None, 0)]
    assert values(report.product_ranks_with_total(empty)) == []
