"""Answers worked out by hand from the ten made-up rows of ``tests.fixtures``."""

from __future__ import annotations

from baristat.plans import analyses, products, quality, report, trends
from tests.fixtures import GOLDEN_ROWS, golden_sales


def rows_of(df, *columns):
    """Rows with money as floats and dates as text."""
    plain = lambda v: v if v is None or isinstance(v, (int, float, str)) else str(v) if hasattr(v, "year") else float(v)
    return [tuple(map(plain, row)) for row in (df.select(*columns) if columns else df).collect()]


def test_sales_records_are_the_rows_as_they_are(spark):
    found = analyses.sales_records(golden_sales(spark)).collect()
    assert sorted(map(str, found)) == sorted(map(str, golden_sales(spark).collect())) and len(found) == len(GOLDEN_ROWS)


def test_equal_names_in_two_categories_stay_apart(spark):
    assert rows_of(analyses.product_category_revenue(golden_sales(spark))) == [
        ("House Bag", "Beans", 18.0, 1, 1),
        ("Plain", "Tea", 15.0, 6, 4),
        ("Drip Sm", "Coffee", 7.5, 4, 3),
        ("Plain", "Bakery", 7.5, 2, 1),
        ("Drip Lg", "Coffee", 3.5, 1, 1),
    ]


def test_means_by_month_number_join_years(spark):
    # North's January has five rows of 2023 and one of 2024: 8 units and 24.50.
    means = [("North", 1, 1.33, 4.08), ("North", 3, 1.0, 18.0), ("South", 1, 1.0, 0.0), ("South", 2, 2.0, 9.0)]
    assert sorted(rows_of(analyses.avg_record_value_by_store_month(golden_sales(spark)))) == means
    assert sorted(rows_of(analyses.avg_quantity_by_store_month(golden_sales(spark)))) == [m[:3] for m in means]


def test_scorecard(spark):
    assert sorted(rows_of(report.store_scorecard(golden_sales(spark)))) == [("North", 42.5, 9, 6, 6.07, 1.29), ("South", 9.0, 5, 3, 4.5, 1.67)]


def test_top_products_keep_ties(spark):
    by_revenue = report.top_products_by_revenue(golden_sales(spark), n=2)
    assert sorted(rows_of(by_revenue, "rank_position", "product_detail", "revenue")) == [(1, "Plain", 22.5), (2, "House Bag", 18.0)]
    by_frequency = report.top_products_by_frequency(golden_sales(spark), n=3)
    assert sorted(rows_of(by_frequency, "rank_position", "product_detail", "records")) == [
        (1, "Plain", 5), (2, "Drip Sm", 3), (3, "Drip Lg", 1), (3, "House Bag", 1),
    ]


def test_weekday_means_count_each_date_once(spark):
    found = rows_of(report.avg_daily_records_by_weekday(golden_sales(spark)))
    # Six rows on four Mondays and four on three Tuesdays.
    assert found == [(1, "Monday", 1.5), (2, "Tuesday", 4 / 3)]


def test_year_to_date_starts_again_each_year(spark):
    found = trends.cumulative_revenue_by_store(golden_sales(spark)).orderBy("store_location", "transaction_date")
    assert rows_of(found, "transaction_date", "year_to_date_revenue") == [
        ("2023-01-02", 5.0), ("2023-01-09", 18.5), ("2023-01-10", 21.5), ("2023-03-06", 39.5), ("2024-01-09", 3.0),
        ("2023-01-16", 0.0), ("2023-02-07", 9.0),
    ]


def test_stores_are_ranked_among_those_that_traded_in_the_month(spark):
    found = rows_of(trends.store_revenue_rank_by_month(golden_sales(spark)), "month_start", "store_location", "rank_in_month", "stores_in_month")
    assert sorted(found) == [
        ("2023-01-01", "North", 1, 2), ("2023-01-01", "South", 2, 2), ("2023-02-01", "South", 1, 1), ("2023-03-01", "North", 1, 1), ("2024-01-01", "North", 1, 1),
    ]


def test_category_shares(spark):
    found = rows_of(products.store_product_mix(golden_sales(spark)), "store_location", "product_category", "revenue_share_pct")
    assert sorted(found) == [
        ("North", "Bakery", 17.65), ("North", "Beans", 42.35), ("North", "Coffee", 25.88), ("North", "Tea", 14.12), ("South", "Coffee", 0.0), ("South", "Tea", 100.0),
    ]


def test_column_profile(spark):
    found = {name: counts for name, *counts in rows_of(quality.column_null_profile(golden_sales(spark)))}
    assert list(found) == golden_sales(spark).columns
    assert found["transaction_id"] == [0, 9, None, None]
    assert found["unit_price"] == [1, 6, None, None]
    assert found["product_type"] == [1, 4, 0, 0]
    nothing = rows_of(quality.column_null_profile(golden_sales(spark).limit(0)))
    assert nothing[-1] == ("product_detail", 0, 0, 0, 0) and len(nothing) == 11
