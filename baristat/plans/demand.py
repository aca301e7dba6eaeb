"""When the chain is busy: hours, weekdays, extreme days and holidays across years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baristat.functions.calendar import hour_of_time, weekday_number
from baristat.functions.measures import MONEY, lines, revenue, rows, units
from baristat.functions.numeric import round_ratio, scaled_integer
from baristat.operators import baseline
from baristat.operators.summarize import dated, summarize
from baristat.plans.report import hourly_activity

STORE = "store_location"
_INT = "decimal(38,0)"


def peak_hours_per_store(sales: DataFrame, k: int = 3) -> DataFrame:
    """Each store's ``k`` busiest hours by rows with an id, ties kept, with their share."""
    hourly = hourly_activity(sales)
    store = Window.partitionBy(STORE)
    ranked = hourly.select(
        STORE,
        "hour",
        "records",
        F.rank().over(store.orderBy(F.desc("records"))).alias("rank_position"),
        round_ratio(F.col("records") * F.lit(100), F.sum("records").over(store)).alias(
            "share_pct"
        ),
    )
    return ranked.where(F.col("rank_position") <= k)


def _weekday_hours(sales: DataFrame) -> DataFrame:
    """Revenue, units and lines per store, weekday and hour, with the weekday's trading days.

    One pass over the rows: they are summed per store, date and hour, and each
    date counts in the first of its hours. All dated rows make a trading day,
    also those without a readable time.
    """
    d = F.col("transaction_date")
    by_date = summarize(
        sales.where(d.isNotNull() & F.col(STORE).isNotNull()),
        [STORE, d, hour_of_time(F.col("transaction_time")).alias("hour")],
        {"revenue": revenue(), "units": units(), "lines": lines()},
    )
    first = F.row_number().over(Window.partitionBy(STORE, "transaction_date").orderBy("hour")) == 1
    cells = summarize(
        by_date.withColumn("first", first.cast("int")),
        [STORE, weekday_number(d).alias("weekday_number"), "hour"],
        {
            "revenue": F.sum("revenue").cast(MONEY),
            "units": F.sum("units"),
            "lines": F.sum("lines"),
            "dates": F.sum("first"),
        },
    )
    trading_days = F.sum("dates").over(Window.partitionBy(STORE, "weekday_number"))
    return cells.withColumn("trading_days", trading_days).where(F.col("hour").isNotNull())


def store_weekday_hour_activity(sales: DataFrame) -> DataFrame:
    """Average rows with an id per store, weekday and hour: the staffing heat map.

    The divisor counts the store's trading days of that weekday, taken from all
    its dated rows, so an hour without sales on a trading day lowers the mean.
    """
    mean = F.col("lines").cast("double") / F.col("trading_days").cast("double")
    return _weekday_hours(sales).select(
        STORE,
        "weekday_number",
        "hour",
        F.col("lines").alias("records"),
        "trading_days",
        mean.alias("avg_records_per_day"),
    )


def weekday_hour_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per store, weekday and hour, for staffing by value rather than count.

    Same cells and divisor as ``store_weekday_hour_activity``.
    ``avg_revenue_per_day`` is the exact revenue divided by those days, rounded
    once to cents; NULL when no row of the cell has a price and quantity.
    """
    return _weekday_hours(sales).select(
        STORE,
        "weekday_number",
        "hour",
        "revenue",
        "units",
        "lines",
        "trading_days",
        round_ratio(
            scaled_integer(F.col("revenue"), 2), F.col("trading_days") * F.lit(100)
        ).alias("avg_revenue_per_day"),
    )


def extreme_days_per_store(sales: DataFrame, calendar: DataFrame, k: int = 3) -> DataFrame:
    """Each store's ``k`` busiest and ``k`` quietest trading days, with any holiday name.

    Both ranks come from one window pass; each day is emitted once per list it
    makes, so a day can appear as both busiest and quietest.
    """
    daily = baseline.daily_totals(sales)
    store = Window.partitionBy(STORE)
    ranked = daily.select(
        "*",
        F.rank().over(store.orderBy(F.desc(baseline.DAY_COUNT))).alias("_busy"),
        F.rank().over(store.orderBy(F.asc(baseline.DAY_COUNT))).alias("_quiet"),
    )
    lists = F.array(
        F.struct(F.lit("busiest").alias("extreme"), F.col("_busy").alias("rank_position")),
        F.struct(F.lit("quietest").alias("extreme"), F.col("_quiet").alias("rank_position")),
    )
    exploded = (
        ranked.where((F.col("_busy") <= k) | (F.col("_quiet") <= k))
        .select("*", F.explode(lists).alias("_pick"))
        .where(F.col("_pick.rank_position") <= k)
    )
    holidays = baseline.dedup_calendar(calendar)
    named = exploded.join(
        holidays, exploded["transaction_date"] == holidays["holiday_date"], "left"
    )
    return named.select(
        STORE,
        F.col("_pick.extreme").alias("extreme"),
        "transaction_date",
        "week_day",
        baseline.DAY_COUNT,
        F.col("_pick.rank_position").alias("rank_position"),
        "bank_holiday",
    )


def holiday_history(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each holiday's behaviour per store across the years.

    Occurrences, first and last date, the mean holiday count, and the mean of
    the unrounded percentage differences from the same-weekday baseline over
    occurrences that have a baseline.
    """
    tagged = baseline.tag_holidays(baseline.daily_totals(sales), calendar)
    rows = baseline.holiday_comparison_exact(tagged)
    count = F.col(baseline.DAY_COUNT)
    total = F.col("ordinary_total").cast("double")
    days = F.col("ordinary_days").cast("double")
    pct = F.when(
        (F.col("ordinary_days") > 0) & (F.col("ordinary_total") != 0),
        F.lit(100.0) * (count.cast("double") * days - total) / total,
    )
    history = summarize(
        rows.withColumn("_pct", pct),
        [STORE, "bank_holiday"],
        {
            "occurrences": F.count(F.lit(1)),
            "first_date": F.min("transaction_date"),
            "last_date": F.max("transaction_date"),
            "_total": F.sum(count),
            "_pct_mean": F.avg("_pct"),
        },
    )
    return history.select(
        STORE,
        "bank_holiday",
        "occurrences",
        "first_date",
        "last_date",
        round_ratio(F.col("_total"), F.col("occurrences")).alias("avg_transactions"),
        F.round(F.col("_pct_mean"), 2).alias("avg_pct_difference"),
    )


def notable_dates(sales: DataFrame, calendar: DataFrame, weeks: int = 4) -> DataFrame:
    """Dates on which the stores together were busier or quieter than usual, holiday or not.

    A store-day's normal level is the store's mean count of rows with an id on the
    same weekday up to ``weeks`` weeks before and after. The day itself and
    holidays are no part of it, so a holiday changes no other date. Store-days
    with nothing to compare with are left out.
    """
    count = F.col("records")
    daily = dated(sales).groupBy("store_id", "transaction_date").agg(lines().alias("records"))
    around = (
        Window.partitionBy("store_id", F.weekday("transaction_date"))
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-7 * weeks, 7 * weeks)
    )
    ordinary = F.col("is_bank_holiday") == "NO"
    compared = (
        baseline.tag_holidays(daily, calendar)
        .withColumn("days", F.count_if(ordinary).over(around) - F.when(ordinary, 1).otherwise(0))
        .withColumn("total", F.coalesce(F.sum(F.when(ordinary, count)).over(around), F.lit(0)) - F.when(ordinary, count).otherwise(0))
        .where("days > 0")
    )
    dates = compared.groupBy("transaction_date").agg(
        F.min("bank_holiday").alias("bank_holiday"),
        rows().alias("stores"),
        F.count_if(count * F.col("days") > F.col("total")).alias("busier_stores"),
        F.count_if(count * F.col("days") < F.col("total")).alias("quieter_stores"),
        F.sum("records").alias("records"),
        F.sum(F.col("total") / F.col("days")).alias("normal_records"),
    )
    excess = F.try_divide(100 * (count - F.col("normal_records")), F.col("normal_records"))
    return dates.withColumn("pct_difference", excess).orderBy(F.desc_nulls_last(F.abs("pct_difference")), "transaction_date")
