"""A test of the daily demand forecast on days that it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from baristat.functions.calendar import weekday_number
from baristat.functions.measures import lines
from baristat.operators.summarize import dated

#: Same weekdays that a forecast averages, the latest first.
WEEKS_USED = 8


def forecast_from_weekdays(history: DataFrame, days: DataFrame, calendar: DataFrame, weeks_used: int = WEEKS_USED) -> DataFrame:
    """``days`` with ``naive_records`` and ``forecast_records``, from ``history`` and the calendar alone.

    The naive figure repeats the store's last known same weekday. The forecast is
    the mean of its last ``weeks_used`` ordinary same weekdays; on a holiday it is
    scaled by how busy the store's holidays were against its ordinary days of the
    same weekday. Without an ordinary day it is the naive figure, and NULL where
    the store never traded on that weekday.

    ``history`` has ``store_id``, ``transaction_date`` and ``records``.
    """
    holidays = calendar.select(F.col("holiday_date").alias("transaction_date"), F.lit(True).alias("holiday")).distinct()
    tag = lambda table: table.join(holidays, "transaction_date", "left").withColumns(
        {"holiday": F.coalesce("holiday", F.lit(False)), "weekday": weekday_number(F.col("transaction_date"))}
    )
    weekday = ["store_id", "weekday"]
    newest = Window.partitionBy(*weekday, "holiday").orderBy(F.desc("transaction_date"))
    recent = tag(history).withColumn("age", F.row_number().over(newest))
    levels = recent.groupBy(*weekday).agg(
        F.max_by("records", "transaction_date").alias("naive_records"),
        F.avg(F.when(~F.col("holiday") & (F.col("age") <= weeks_used), F.col("records"))).alias("level"),
        F.avg(F.when(~F.col("holiday"), F.col("records"))).alias("ordinary"),
        F.count_if("holiday").alias("holidays"),
        F.sum(F.when(F.col("holiday"), F.col("records"))).alias("on_holidays"),
    )
    # Holidays against as many ordinary days of the same weekdays.
    compared = F.col("ordinary") > 0
    effect = levels.groupBy("store_id").agg(
        (F.sum(F.when(compared, F.col("on_holidays"))) / F.sum(F.when(compared, F.col("ordinary") * F.col("holidays")))).alias("effect")
    )
    ahead = tag(days).join(levels, weekday, "left").join(effect, "store_id", "left")
    scaled = F.when(F.col("holiday"), F.col("level") * F.coalesce("effect", F.lit(1.0))).otherwise(F.col("level"))
    return ahead.select(*days.columns, "naive_records", F.coalesce(scaled, F.col("naive_records").cast("double")).alias("forecast_records"))


def demand_forecast_backtest(sales: DataFrame, calendar: DataFrame, test_days: int = 28) -> DataFrame:
    """Actual, naive and forecast records of each store day in the last ``test_days`` days.

    Records are rows with an id. Earlier days are the history; nothing of the
    test period enters a forecast.
    """
    daily = dated(sales).groupBy("store_id", "transaction_date").agg(lines().alias("records"))
    # One row per store day is left to scan for the latest date.
    first_test_day = F.date_sub(F.max("transaction_date").over(Window.partitionBy()), test_days - 1)
    split = daily.withColumn("tested", F.col("transaction_date") >= first_test_day)
    tested = split.where("tested").select("store_id", "transaction_date", F.col("records").alias("actual_records"))
    history = split.where("not tested").select("store_id", "transaction_date", "records")
    return forecast_from_weekdays(history, tested, calendar)
