"""Daily activity against baselines: the weekday and holiday analyses.

All of them start from one aggregate over the transactions, the store-day series
(``daily_totals``), and do their windows on it. A store-day series is bounded by
stores x trading days, so every window below partitions a small input.

The holiday calendar is reduced to one row per date before it is joined. It is
a small table that does not grow with the sales data; the join is left to
Spark's size-based planning, which broadcasts it when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` (and, with adaptive execution,
when its measured size is) and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baristat.functions.calendar import weekday_name
from baristat.functions.numeric import round_ratio

_INT = "decimal(38,0)"
STORE = "store_location"
DAY_COUNT = "total_transactions_per_day"


def daily_totals(sales: DataFrame) -> DataFrame:
    """One row per store and trading day with its count of rows with an id.

    Rows without a date are left out; days without rows are absent (never zero
    filled). The count is not distinct: repeated rows and lines sharing an id
    each count.
    """
    return (
        sales.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date", STORE)
        .agg(F.count("transaction_id").alias(DAY_COUNT))
        .select(
            "transaction_date",
            weekday_name(F.col("transaction_date")).alias("week_day"),
            STORE,
            DAY_COUNT,
        )
    )


def store_daily_baseline(daily: DataFrame) -> DataFrame:
    """Add ``store_daily_average``: the store's mean day over all its trading days."""
    store = Window.partitionBy(STORE)
    return daily.withColumn("store_daily_average", F.avg(DAY_COUNT).over(store))


def dedup_calendar(calendar: DataFrame) -> DataFrame:
    """One row per holiday date; a date listed twice keeps its (smallest) name."""
    return calendar.groupBy("holiday_date").agg(F.min("bank_holiday").alias("bank_holiday"))


def tag_holidays(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_bank_holiday`` ('YES'/'NO') and the holiday's name (NULL otherwise)."""
    holidays = dedup_calendar(calendar)
    joined = daily.join(
        holidays, daily["transaction_date"] == holidays["holiday_date"], "left"
    )
    return joined.select(
        *[daily[c] for c in daily.columns],
        F.when(F.col("holiday_date").isNotNull(), F.lit("YES"))
        .otherwise(F.lit("NO"))
        .alias("is_bank_holiday"),
        F.col("bank_holiday"),
    )


def _ordinary_day_totals(tagged: DataFrame) -> tuple:
    """Sum and count of the same store's non-holiday days on the same weekday."""
    window = Window.partitionBy(STORE, "week_day")
    ordinary = F.col("is_bank_holiday") == "NO"
    total = F.sum(F.when(ordinary, F.col(DAY_COUNT))).over(window)
    days = F.count(F.when(ordinary, F.col(DAY_COUNT))).over(window)
    return total, days


def weekday_baseline(tagged: DataFrame) -> DataFrame:
    """Add ``normal_weekday_average``: mean of the store's non-holiday days of that weekday.

    Every holiday is left out of every baseline, yet holiday rows still receive
    their weekday's baseline; NULL when there is no ordinary day to compare with.
    """
    total, days = _ordinary_day_totals(tagged)
    return tagged.withColumn(
        "normal_weekday_average", F.try_divide(total.cast("double"), days.cast("double"))
    )


def holiday_comparison_exact(tagged: DataFrame) -> DataFrame:
    """Holiday store-days with the exact parts of their weekday baseline.

    Keeps the holiday rows of a tagged daily series and attaches ``ordinary_total``
    and ``ordinary_days`` (sum and number of the store's non-holiday days on that
    weekday). The holiday filter is applied after the window, so the baseline is
    built from all ordinary days.
    """
    total, days = _ordinary_day_totals(tagged)
    return (
        tagged.withColumn("ordinary_total", total)
        .withColumn("ordinary_days", days)
        .where(F.col("is_bank_holiday") == "YES")
    )


def holiday_vs_weekday_baseline(
    sales: DataFrame,
    calendar: DataFrame,
    holiday_range: Sequence | None = None,
) -> DataFrame:
    """Each holiday's activity per store against the store's normal same-weekday day.

    ``normal_weekday_average``, the difference and the percentage are exact
    ratios rounded half away from zero to 2 places; all three are NULL when the
    store has no ordinary day on that weekday, the percentage also when the
    average is 0. ``holiday_range`` (start, end), inclusive, picks which holidays
    are reported after the baselines are built from all dates.
    """
    tagged = tag_holidays(daily_totals(sales), calendar)
    rows = holiday_comparison_exact(tagged)
    if holiday_range is not None:
        start, end = holiday_range
        rows = rows.where(
            F.col("transaction_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        )
    count = F.col(DAY_COUNT).cast(_INT)
    total = F.col("ordinary_total").cast(_INT)
    days = F.col("ordinary_days").cast(_INT)
    excess = count * days - total
    return rows.select(
        STORE,
        "transaction_date",
        "week_day",
        "bank_holiday",
        DAY_COUNT,
        round_ratio(total, days).alias("normal_weekday_average"),
        round_ratio(excess, days).alias("difference_from_normal_weekday"),
        F.when(days > 0, round_ratio(excess * F.lit(100).cast(_INT), total)).alias(
            "pct_difference_from_normal_weekday"
        ),
    ).orderBy(STORE, "transaction_date")


def weekday_activity(sales: DataFrame) -> DataFrame:
    """Each weekday's mean daily activity per store against the store's mean day.

    Means, difference and percentage come from unrounded values and are rounded
    once, exactly; ``ranking`` ranks the unrounded weekday means within the store.
    """
    per_weekday = (
        daily_totals(sales)
        .groupBy(STORE, "week_day")
        .agg(
            F.sum(DAY_COUNT).alias("weekday_total"),
            F.count(DAY_COUNT).alias("weekday_days"),
            F.min(DAY_COUNT).alias("min_transactions_per_day"),
            F.max(DAY_COUNT).alias("max_transactions_per_day"),
        )
    )
    store = Window.partitionBy(STORE)
    store_total = F.sum("weekday_total").over(store).cast(_INT)
    store_days = F.sum("weekday_days").over(store).cast(_INT)
    wk_total = F.col("weekday_total").cast(_INT)
    wk_days = F.col("weekday_days").cast(_INT)
    weekday_mean = F.col("weekday_total") / F.col("weekday_days")
    ranked = per_weekday.withColumn(
        "ranking", F.rank().over(store.orderBy(F.desc(weekday_mean)))
    )
    excess = wk_total * store_days - store_total * wk_days
    return ranked.select(
        STORE,
        "week_day",
        "ranking",
        round_ratio(wk_total, wk_days).alias("avg_transactions_per_day"),
        round_ratio(store_total, store_days).alias("store_daily_average"),
        round_ratio(excess, wk_days * store_days).alias("difference_from_normal"),
        round_ratio(excess * F.lit(100).cast(_INT), wk_days * store_total).alias(
            "pct_difference_from_normal"
        ),
        "min_transactions_per_day",
        "max_transactions_per_day",
    ).orderBy(STORE, "ranking", "week_day")
