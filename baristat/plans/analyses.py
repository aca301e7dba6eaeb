"""The exploratory analyses of the transaction table.

Ten questions about how the chain performs, what drives revenue and when it is
busiest, answered with sixteen queries over the transaction table plus a raw
inspection. Each function takes the transaction ``DataFrame`` (and the holiday
calendar where needed) and returns a lazy ``DataFrame`` with the analysis's
columns in order. Store, product and category names are compared as exact bytes,
so a name typed in other case or with a trailing space is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baristat.functions.measures import MONEY, RECORDS, line_value, revenue, units
from baristat.functions.numeric import round_ratio, scaled_integer
from baristat.operators import baseline
from baristat.operators.change import period_change
from baristat.operators.ranking import rank_within
from baristat.operators.summarize import dated, summarize
from baristat.schema import TRANSACTION_COLUMNS

STORE = "store_location"


def sales_records(sales: DataFrame) -> DataFrame:
    """All rows and columns as stored, for inspecting the grain (no filter, order or limit)."""
    return sales.select(*TRANSACTION_COLUMNS)


def overall_kpis(sales: DataFrame) -> DataFrame:
    """One row: total revenue, units sold and distinct transaction records."""
    return summarize(
        sales,
        [],
        {
            "total_revenue": revenue(),
            "total_units_sold": units(),
            "transactions_records": RECORDS,
        },
    )


def store_kpis(sales: DataFrame) -> DataFrame:
    """Revenue, units and distinct records per store, highest revenue first."""
    return summarize(
        sales, [STORE], {"revenue": revenue(), "units_sold": units(), "transactions": RECORDS}
    ).orderBy(F.desc("revenue"), STORE)


def store_comparison(sales: DataFrame) -> DataFrame:
    """The store KPIs side by side as records, units and revenue."""
    return store_kpis(sales).select(
        STORE,
        F.col("transactions").alias("transactions_records"),
        F.col("units_sold").alias("total_units"),
        F.col("revenue").alias("total_revenue"),
    ).orderBy(F.desc("total_revenue"), STORE)


def product_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and records per product name; equal names in other categories merge."""
    return summarize(
        sales,
        ["product_detail"],
        {
            "total_revenue_product": revenue(),
            "units_sold": units(),
            "total_transactions": RECORDS,
        },
    ).orderBy(F.desc("total_revenue_product"), "product_detail")


def category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and records per product category, highest revenue first."""
    return summarize(
        sales,
        ["product_category"],
        {
            "category_revenue": revenue(),
            "units_sold": units(),
            "total_transactions": RECORDS,
        },
    ).orderBy(F.desc("category_revenue"), "product_category")


def product_category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and records per product name within its category."""
    return summarize(
        sales,
        ["product_detail", "product_category"],
        {
            "total_revenue_product": revenue(),
            "units_sold": units(),
            "total_transactions": RECORDS,
        },
    ).orderBy(F.desc("total_revenue_product"), "product_detail", "product_category")


def top_products_per_store(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue products of each store, ties kept.

    Products are (category, name) pairs. Ranking uses the unrounded revenue;
    the revenue is shown rounded half away from zero to a whole number. Every
    store appears, and ties can give more than ``n`` rows.
    """
    per_product = summarize(
        sales, [STORE, "product_category", "product_detail"], {"revenue": revenue()}
    )
    top = rank_within(per_product, [STORE], [F.desc("revenue")], "rank_position", top=n)
    return top.select(
        STORE,
        "product_category",
        "product_detail",
        F.round("revenue", 0).cast("decimal(38,0)").alias("product_revenue"),
        "rank_position",
    ).orderBy(STORE, "rank_position", "product_category", "product_detail")


def _monthly_revenue_change(sales: DataFrame, period, period_name: str) -> DataFrame:
    monthly = summarize(
        dated(sales), [STORE, period.alias(period_name)], {"month_revenue": revenue()}
    )
    return period_change(
        monthly,
        [STORE],
        period_name,
        "month_revenue",
        "prev_month_revenue",
        "total_diff",
        "pct_diff",
        scale=2,
    ).select(
        STORE,
        period_name,
        F.col("month_revenue").cast(MONEY),
        F.col("prev_month_revenue").cast(MONEY),
        F.col("total_diff").cast(MONEY),
        "pct_diff",
    )


def monthly_revenue_change(sales: DataFrame) -> DataFrame:
    """Revenue per store and month number (years merge) against the previous observed month."""
    return _monthly_revenue_change(sales, F.month("transaction_date"), "months")


def monthly_revenue_change_calendar(sales: DataFrame) -> DataFrame:
    """Revenue per store and calendar month against the previous observed calendar month."""
    return _monthly_revenue_change(sales, F.trunc("transaction_date", "month"), "month_start")


def _mean_quantity():
    return round_ratio(F.sum("transaction_qty"), F.count("transaction_qty"))


def _mean_line_value():
    cents = scaled_integer(line_value(), 2)
    return round_ratio(F.sum(cents), F.count(cents) * F.lit(100))


def avg_record_value_by_store(sales: DataFrame) -> DataFrame:
    """Mean quantity and mean line value per record for each store (mean of row products)."""
    return summarize(
        sales,
        [STORE],
        {"avg_item_qty": _mean_quantity(), "avg_transaction_value": _mean_line_value()},
    )


def avg_record_value_by_store_month(sales: DataFrame) -> DataFrame:
    """Mean quantity and mean line value per record for each store and month number."""
    return summarize(
        dated(sales),
        [STORE, F.month("transaction_date").alias("month")],
        {"avg_item_qty": _mean_quantity(), "avg_transaction_value": _mean_line_value()},
    )


def avg_quantity_by_store(sales: DataFrame) -> DataFrame:
    """Mean units per record for each store."""
    return summarize(sales, [STORE], {"avg_item_qty": _mean_quantity()})


def avg_quantity_by_store_month(sales: DataFrame) -> DataFrame:
    """Mean units per record for each store and month number."""
    return summarize(
        dated(sales),
        [STORE, F.month("transaction_date").alias("month")],
        {"avg_item_qty": _mean_quantity()},
    )


def price_point_frequency(sales: DataFrame) -> DataFrame:
    """How often each product type sells at each price, with count x price.

    ``total_item_revenue`` multiplies the row count by the price and ignores the
    quantity. It is reproduced as the analysis keeps it, a known-wrong revenue
    figure, and is never used as a measure.
    """
    counted = sales.groupBy("product_type", "unit_price").agg(
        F.count("product_type").alias("sales_count")
    )
    return counted.select(
        "product_type",
        "sales_count",
        F.round(F.col("sales_count") * F.col("unit_price"), 2)
        .cast(MONEY)
        .alias("total_item_revenue"),
        "unit_price",
    ).orderBy(F.desc("sales_count"), "product_type", "unit_price").drop("unit_price")


def revenue_vs_frequency_rank(sales: DataFrame) -> DataFrame:
    """Per store, each product type's revenue rank beside its frequency rank."""
    per_type = summarize(
        sales,
        [STORE, "product_category", "product_type"],
        {"sales_count": F.count("product_type"), "revenue": revenue()},
    )
    ranked = rank_within(per_type, [STORE], [F.desc("revenue")], "rank_sales_revenue")
    ranked = rank_within(ranked, [STORE], [F.desc("sales_count")], "rank_sales_count")
    return ranked.select(
        "rank_sales_revenue",
        "rank_sales_count",
        STORE,
        "product_category",
        "product_type",
        "sales_count",
        F.col("revenue").alias("total_revenue"),
    ).orderBy("rank_sales_revenue", STORE, "product_category", "product_type")


def daily_totals(sales: DataFrame) -> DataFrame:
    """Rows with an id per store and trading day, with the weekday name."""
    return baseline.daily_totals(sales)


def store_daily_baseline(sales: DataFrame) -> DataFrame:
    """Each store-day beside the store's mean day over all its trading days."""
    return baseline.store_daily_baseline(baseline.daily_totals(sales))


def weekday_activity(sales: DataFrame) -> DataFrame:
    """Mean daily activity per store and weekday against the store's normal day."""
    return baseline.weekday_activity(sales)


def holiday_calendar_dedup(calendar: DataFrame) -> DataFrame:
    """The holiday calendar with one row per date."""
    return baseline.dedup_calendar(calendar)


def tag_holidays(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each store-day flagged as holiday or not, with the holiday's name."""
    return baseline.tag_holidays(baseline.daily_totals(sales), calendar)


def weekday_baseline(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each tagged store-day beside the mean of its store's ordinary same-weekday days."""
    return baseline.weekday_baseline(tag_holidays(sales, calendar))


def holiday_vs_weekday_baseline(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each holiday's activity per store against the normal same-weekday day."""
    return baseline.holiday_vs_weekday_baseline(sales, calendar)


# The sixteen analyses of the exploratory script, in the script's order, as
# (output name, function, needs the calendar).
EDA_ANALYSES = [
    ("overall_kpis", overall_kpis, False),
    ("store_kpis", store_kpis, False),
    ("product_revenue", product_revenue, False),
    ("category_revenue", category_revenue, False),
    ("product_category_revenue", product_category_revenue, False),
    ("top_products_per_store", top_products_per_store, False),
    ("store_comparison", store_comparison, False),
    ("monthly_revenue_change", monthly_revenue_change, False),
    ("avg_record_value_by_store", avg_record_value_by_store, False),
    ("avg_record_value_by_store_month", avg_record_value_by_store_month, False),
    ("avg_quantity_by_store", avg_quantity_by_store, False),
    ("avg_quantity_by_store_month", avg_quantity_by_store_month, False),
    ("price_point_frequency", price_point_frequency, False),
    ("revenue_vs_frequency_rank", revenue_vs_frequency_rank, False),
    ("weekday_activity", weekday_activity, False),
    ("holiday_vs_weekday_baseline", holiday_vs_weekday_baseline, True),
]
