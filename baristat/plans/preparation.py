"""How much of each product a store should have ready for its morning peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from baristat.functions.calendar import hour_of_time, weekday_number
from baristat.operators.summarize import dated

#: The hours of the peak: from 8:00:00 to 9:59:59.
PEAK_HOURS = (8, 9)


def morning_preparation_plan(sales: DataFrame, hours: tuple[int, ...] = PEAK_HOURS, enough_percent: int = 90) -> DataFrame:
    """Units of each product per store and weekday that suffice on ``enough_percent`` of trading days.

    A day on which the store traded but sold none of the product in these hours
    counts as 0 units. The amount is the least that covers so many days: one of
    the daily figures, not a value between two of them. ``avg_units`` is the mean
    over the same days.

    Only sums per day are sorted, so a group never has more entries than the
    calendar has such weekdays.
    """
    keys = ["store_id", "weekday_number"]
    days = dated(sales).withColumn("weekday_number", weekday_number(F.col("transaction_date")))
    opened = days.select(*keys, "transaction_date").distinct().groupBy(*keys).agg(F.count("*").alias("trading_days"))
    daily = (
        days.where(hour_of_time(F.col("transaction_time")).isin(*hours))
        .groupBy(*keys, "product_id", "transaction_date")
        .agg(F.coalesce(F.sum("transaction_qty"), F.lit(0)).alias("units"))
    )
    sold = daily.groupBy(*keys, "product_id").agg(F.collect_list("units").alias("units")).join(opened, keys)
    without = F.array_repeat(F.lit(0).cast("bigint"), (F.col("trading_days") - F.size("units")).cast("int"))
    place = F.ceil(F.col("trading_days") * enough_percent / 100).cast("int")
    total = F.aggregate("units", F.lit(0).cast("bigint"), lambda so_far, units: so_far + units)
    return sold.select(
        *keys,
        "product_id",
        "trading_days",
        (total / F.col("trading_days")).alias("avg_units"),
        F.element_at(F.sort_array(F.concat("units", without)), place).alias("units_to_prepare"),
    )
