"""Time trends: daily facts, rolling and year-to-date revenue, monthly change.

All windows run on the store-day or store-month summaries, whose size is
bounded by stores x calendar, never on raw transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baristat.functions.calendar import month_start
from baristat.functions.measures import MONEY, RECORDS, records, revenue, rows, units
from baristat.functions.numeric import round_ratio, scaled_integer
from baristat.operators.change import period_change
from baristat.operators.summarize import dated, summarize

STORE = "store_location"


def daily_revenue_by_store(sales: DataFrame) -> DataFrame:
    """Revenue, units, rows and distinct records per store and trading day."""
    return summarize(
        dated(sales),
        [STORE, "transaction_date"],
        {"revenue": revenue(), "units": units(), "lines": rows(), "records": RECORDS},
    )


def rolling_7_day_revenue(sales: DataFrame) -> DataFrame:
    """Each store's revenue over the seven calendar days ending on each trading day.

    The frame is a range of calendar days (d-6 .. d) on the day number, so days
    without sales add nothing and are not counted.
    """
    daily = summarize(dated(sales), [STORE, "transaction_date"], {"revenue": revenue()})
    week = (
        Window.partitionBy(STORE)
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        STORE,
        "transaction_date",
        "revenue",
        F.sum("revenue").over(week).cast(MONEY).alias("revenue_7d"),
        F.count(F.lit(1)).over(week).cast("int").alias("days_with_sales"),
    )


def cumulative_revenue_by_store(sales: DataFrame) -> DataFrame:
    """Each store's running revenue within each calendar year, day by day."""
    daily = summarize(dated(sales), [STORE, "transaction_date"], {"revenue": revenue()})
    year_to_date = (
        Window.partitionBy(STORE, F.year("transaction_date"))
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        STORE,
        "transaction_date",
        "revenue",
        F.sum("revenue").over(year_to_date).cast(MONEY).alias("year_to_date_revenue"),
    )


def store_revenue_rank_by_month(sales: DataFrame) -> DataFrame:
    """Stores ranked against each other by revenue in every calendar month."""
    monthly = summarize(
        dated(sales),
        [month_start(F.col("transaction_date")).alias("month_start"), STORE],
        {"revenue": revenue()},
    )
    month = Window.partitionBy("month_start")
    return monthly.select(
        "month_start",
        STORE,
        "revenue",
        F.rank().over(month.orderBy(F.desc("revenue"))).alias("rank_in_month"),
        F.count(F.lit(1)).over(month).alias("stores_in_month"),
    )


def monthly_record_count_change(sales: DataFrame) -> DataFrame:
    """Month-over-month change in each store's distinct transaction records."""
    monthly = summarize(
        dated(sales),
        [STORE, month_start(F.col("transaction_date")).alias("month_start")],
        {"records": records()},
    )
    return period_change(
        monthly, [STORE], "month_start", "records", "prev_records", "records_diff", "pct_diff"
    )


def monthly_growth_decomposition(sales: DataFrame) -> DataFrame:
    """Split each store's monthly revenue change into count, basket-size and price factors.

    revenue = line_count * units_per_line * revenue_per_unit, so the three growth
    factors multiply to the revenue factor. Changes are ``100 * (cur / prev - 1)``
    against the store's previous observed month, unrounded.
    """
    usable = sales.where(
        F.col("transaction_date").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("transaction_qty").isNotNull()
    )
    monthly = summarize(
        usable,
        [STORE, month_start(F.col("transaction_date")).alias("month_start")],
        {"revenue": revenue(), "line_count": rows(), "units": units()},
    ).select(
        STORE,
        "month_start",
        "revenue",
        "line_count",
        (F.col("units").cast("double") / F.col("line_count").cast("double")).alias(
            "units_per_line"
        ),
        F.try_divide(F.col("revenue").cast("double"), F.col("units").cast("double")).alias(
            "revenue_per_unit"
        ),
    )
    window = Window.partitionBy(STORE).orderBy("month_start")

    def change(name: str):
        cur = F.col(name).cast("double")
        prev = F.lag(name).over(window).cast("double")
        return F.when(prev != 0, F.lit(100.0) * (cur / prev - F.lit(1.0)))

    return monthly.select(
        STORE,
        "month_start",
        "revenue",
        "line_count",
        "units_per_line",
        "revenue_per_unit",
        change("revenue").alias("revenue_change_pct"),
        change("line_count").alias("line_count_change_pct"),
        change("units_per_line").alias("units_per_line_change_pct"),
        change("revenue_per_unit").alias("revenue_per_unit_change_pct"),
    )


def category_share_by_month(sales: DataFrame) -> DataFrame:
    """Each category's share of the chain's revenue per calendar month."""
    monthly = summarize(
        dated(sales),
        [month_start(F.col("transaction_date")).alias("month_start"), "product_category"],
        {"revenue": revenue()},
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    return monthly.select(
        "month_start",
        "product_category",
        "revenue",
        round_ratio(
            scaled_integer(F.col("revenue"), 4), scaled_integer(month_total, 2)
        ).alias("share_pct"),
    )
