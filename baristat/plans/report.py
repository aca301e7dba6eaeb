"""Tables behind the three report pages and their measures.

The report's measures are re-evaluated under the current selection (store
slicer and date range) and grouping. Here a selection is ``slice_sales``, applied
to the transaction rows before any measure, and a visual's grouping is the
``by`` argument. Every function returns a lazy ``DataFrame``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baristat.functions.calendar import hour_of_time, month_start, weekday_name, weekday_number
from baristat.functions.measures import MONEY, RECORDS, line_value, lines, records, revenue, units
from baristat.functions.numeric import round_ratio, scaled_integer
from baristat.operators.baseline import holiday_vs_weekday_baseline
from baristat.operators.ranking import rank_within
from baristat.operators.summarize import dated, summarize
from baristat.schema import TRANSACTION_COLUMNS

STORE = "store_location"


def slice_sales(
    sales: DataFrame,
    stores: Sequence[str] | None = None,
    start=None,
    end=None,
    **selected: str | Sequence[str],
) -> DataFrame:
    """Apply the store slicer, an inclusive date range and other visuals' selections.

    ``stores`` are matched as exact bytes; ``None`` keeps every store. Rows with
    no date never pass a date range. ``selected`` adds selections made by
    clicking another visual, as column = value or column in values (for example
    ``product_category="Tea"``). The predicates reach the Parquet scan, so a
    narrow selection skips row groups.
    """
    sliced = sales
    for column, value in selected.items():
        choices = [value] if isinstance(value, str) else list(value)
        sliced = sliced.where(F.col(column).isin(choices))
    if stores is not None:
        sliced = sliced.where(F.col(STORE).isin(list(stores)))
    if start is not None:
        sliced = sliced.where(F.col("transaction_date") >= F.lit(start).cast("date"))
    if end is not None:
        sliced = sliced.where(F.col("transaction_date") <= F.lit(end).cast("date"))
    return sliced.select(*TRANSACTION_COLUMNS)


def mean_line_value() -> Column:
    """Average record value: mean line value, exact, rounded to cents."""
    cents = scaled_integer(line_value(), 2)
    return round_ratio(F.sum(cents), F.count(cents) * F.lit(100))


def mean_quantity() -> Column:
    """Average units per record, exact, rounded to 2 places."""
    return round_ratio(F.sum("transaction_qty"), F.count("transaction_qty"))


def total_revenue(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total Revenue measure under the grouping ``by`` (empty for one total)."""
    return summarize(sales, list(by), {"total_revenue": revenue()})


def total_units_sold(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total Units Sold measure under the grouping ``by``."""
    return summarize(sales, list(by), {"total_units_sold": units()})


def transaction_records(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Transaction Records measure (distinct non-NULL ids) under the grouping ``by``."""
    return summarize(sales, list(by), {"transaction_records": records()})


def avg_record_value(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average Record Value measure: mean line value, not an order value."""
    return summarize(sales, list(by), {"avg_record_value": mean_line_value()})


def avg_record_quantity(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average Record Quantity measure: mean units per record."""
    return summarize(sales, list(by), {"avg_record_quantity": mean_quantity()})


def calculated_columns(sales: DataFrame) -> DataFrame:
    """Every transaction row with the report's derived columns.

    ``line_value`` (exact), ``month_start``, ``month_number``, ``week_day``,
    ``weekday_number`` (1 Monday - 7 Sunday) and ``hour`` of the register time.
    """
    d = F.col("transaction_date")
    return sales.select(
        *TRANSACTION_COLUMNS,
        line_value().alias("line_value"),
        month_start(d).alias("month_start"),
        F.month(d).alias("month_number"),
        weekday_name(d).alias("week_day"),
        weekday_number(d).alias("weekday_number"),
        hour_of_time(F.col("transaction_time")).alias("hour"),
    )


def overview_kpis(sales: DataFrame) -> DataFrame:
    """The overview headline: revenue, units, distinct records, average record value."""
    return summarize(
        sales,
        [],
        {
            "total_revenue": revenue(),
            "total_units_sold": units(),
            "transaction_records": RECORDS,
            "avg_record_value": mean_line_value(),
        },
    )


def revenue_breakdown(sales: DataFrame) -> DataFrame:
    """Revenue of each store and of each product category, the highest first.

    ``sales`` may be a selection, or a summary of one that has ``revenue`` beside
    both names. Stores and categories both add up to its total revenue.
    """
    both = [STORE, "product_category"]
    if "revenue" not in sales.columns:
        sales = summarize(sales, both, {"revenue": revenue()})
    members = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(column).alias("member")) for name, column in zip(("store", "category"), both)))
    return (
        summarize(sales.select("revenue", F.inline(members)), ["dimension", "member"], {"revenue": F.sum("revenue").cast(MONEY)})
        .orderBy("dimension", F.desc("revenue"), "member")
    )


def monthly_revenue_trend(sales: DataFrame, by: Sequence[str] = (STORE,)) -> DataFrame:
    """Revenue per calendar month under the grouping ``by`` (per store by default)."""
    return summarize(
        dated(sales),
        [*by, month_start(F.col("transaction_date")).alias("month_start")],
        {"revenue": revenue()},
    )


def monthly_transaction_trend(sales: DataFrame, by: Sequence[str] = (STORE,)) -> DataFrame:
    """Distinct transaction records per calendar month under the grouping ``by``."""
    return summarize(
        dated(sales),
        [*by, month_start(F.col("transaction_date")).alias("month_start")],
        {"records": records()},
    )


def store_scorecard(sales: DataFrame) -> DataFrame:
    """Revenue, units, records, average record value and quantity per store."""
    return summarize(
        sales,
        [STORE],
        {
            "revenue": revenue(),
            "units_sold": units(),
            "records": RECORDS,
            "avg_record_value": mean_line_value(),
            "avg_record_quantity": mean_quantity(),
        },
    )


def top_products_by_revenue(
    sales: DataFrame, n: int = 5, product: str = "product_detail"
) -> DataFrame:
    """The ``n`` highest-revenue products of the whole selection, ties kept.

    ``product`` is the product level (name by default; type or category also
    work). The rank is global, not per store; Spark keeps only each
    partition's leading rows before bringing the per-product totals together.
    """
    per_product = summarize(sales, [product], {"revenue": revenue()})
    return rank_within(per_product, [], [F.desc("revenue")], "rank_position", top=n)


def top_products_by_frequency(
    sales: DataFrame, n: int = 5, product: str = "product_detail"
) -> DataFrame:
    """The ``n`` products with the most rows with an id, ties kept."""
    per_product = summarize(sales, [product], {"records": lines()})
    return rank_within(per_product, [], [F.desc("records")], "rank_position", top=n)


def selection_product_ranks(sales: DataFrame, product: str = "product_detail") -> DataFrame:
    """Each product's revenue rank beside its frequency rank within the selection.

    Pass a frame already cut by ``slice_sales``; the ranks compare each product
    with all other selected products (one row per product, a bounded input).
    """
    per_product = summarize(sales, [product], {"revenue": revenue(), "records": lines()})
    everyone = Window.orderBy(F.desc("revenue"))
    by_count = Window.orderBy(F.desc("records"))
    return per_product.select(
        product,
        "revenue",
        "records",
        F.rank().over(everyone).alias("revenue_rank"),
        F.rank().over(by_count).alias("frequency_rank"),
    )


def product_ranks_with_total(sales: DataFrame) -> DataFrame:
    """The product rank table with a total row whose ranks are blank.

    ``rollup`` adds the total to the product rows; ``grouping`` tells it from a
    product, so it never takes part in the ranking. An empty selection gives no
    rows.
    """
    per_product = summarize(sales, ["product_detail"], {"revenue": revenue(), "records": lines()})
    rolled = (
        per_product.rollup("product_detail")
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("records").alias("records"),
            F.grouping("product_detail").alias("_total"),
        )
        .withColumn("is_total", F.col("_total") == 1)
    )
    level = Window.partitionBy("is_total")
    ranked_rev = F.rank().over(level.orderBy(F.desc("revenue")))
    ranked_cnt = F.rank().over(level.orderBy(F.desc("records")))
    return rolled.select(
        "is_total",
        F.when(~F.col("is_total"), F.col("product_detail")).alias("product_detail"),
        "revenue",
        "records",
        F.when(~F.col("is_total"), ranked_rev).alias("revenue_rank"),
        F.when(~F.col("is_total"), ranked_cnt).alias("frequency_rank"),
    )


def avg_daily_records(sales: DataFrame, by: Sequence[str] = (STORE,)) -> DataFrame:
    """Rows with an id per trading day under the grouping ``by`` (per store by default).

    A day's count is the combined count of all rows of the group that day; days
    without rows are not counted.
    """
    keys = list(by)
    daily = summarize(dated(sales), [*keys, "transaction_date"], {"n": lines()})
    return summarize(
        daily,
        keys,
        {"avg_daily_records": F.sum("n").cast("double") / F.count(F.lit(1)).cast("double")},
    )


def avg_daily_records_by_weekday(sales: DataFrame) -> DataFrame:
    """The whole chain's rows with an id per trading day, per weekday, Monday first.

    A date's count is the combined count of all stores that day, not the mean
    store-day.
    """
    per_date = summarize(dated(sales), ["transaction_date"], {"n": lines()})
    d = F.col("transaction_date")
    return (
        summarize(
            per_date,
            [weekday_number(d).alias("weekday_number"), weekday_name(d).alias("week_day")],
            {"avg_daily_records": F.sum("n").cast("double") / F.count(F.lit(1)).cast("double")},
        )
        .orderBy("weekday_number")
    )


def hourly_activity(sales: DataFrame, by: Sequence[str] = (STORE,)) -> DataFrame:
    """Rows with an id per hour of day under the grouping ``by`` (valid register times only)."""
    hour = hour_of_time(F.col("transaction_time"))
    return summarize(
        sales.where(hour.isNotNull()), [*by, hour.alias("hour")], {"records": lines()}
    )


def selection_holiday_comparison(
    sales: DataFrame,
    calendar: DataFrame,
    stores: Sequence[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Holiday activity against the same-weekday baseline for holidays in a date range.

    The store selection applies first; the baselines keep every ordinary day of
    the selected stores, and the date range only picks which holidays appear.
    """
    selected = slice_sales(sales, stores) if stores is not None else sales
    lo = start if start is not None else "0001-01-01"
    hi = end if end is not None else "9999-12-31"
    holiday_range = None if start is None and end is None else (lo, hi)
    return holiday_vs_weekday_baseline(selected, calendar, holiday_range)
