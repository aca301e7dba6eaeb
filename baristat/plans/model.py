"""Models of daily activity: weekday levels, the holiday effect and a forecast.

``weekday_holiday_demand_model`` fits, per store, the least-squares model

    y = a[weekday] + b * holiday

on the tagged daily series (seven weekday indicators, no intercept, one holiday
indicator). The model has a closed form in per-(store, weekday) sufficient
statistics, so it is two small aggregates on the daily series and no iterative
solver:

    b = sum_w (n0 * S1 - n1 * S0) / N  /  sum_w n0 * n1 / N
    a[w] = (S - n1 * b) / N

where, per weekday ``w``, ``n0``/``n1`` count ordinary/holiday days, ``S0``/``S1``
sum their counts and ``N = n0 + n1``. ``b`` is identifiable only when some
weekday has both kinds of day; without it, a weekday seen only on holidays has
no level.

``daily_records_forecast`` adds a linear trend and forecasts the coming weeks.
The fit needs a small linear solve per store; it runs in ``applyInPandas`` over
each store's daily series (one row per trading day, bounded by the calendar,
not by the number of transactions).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baristat.functions.calendar import weekday_name, weekday_number
from baristat.operators import baseline

STORE = "store_location"
Y = baseline.DAY_COUNT

# The model's terms: the English weekday names, Monday first, then the holiday effect.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
HOLIDAY_TERM = "holiday"


def weekday_holiday_demand_model(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per store, weekday levels and the holiday effect of daily activity (one row per term)."""
    tagged = baseline.tag_holidays(baseline.daily_totals(sales), calendar)
    hol = F.col("is_bank_holiday") == "YES"
    y = F.col(Y).cast("double")
    per_weekday = tagged.groupBy(STORE, "week_day").agg(
        F.count(F.when(~hol, F.lit(1))).cast("double").alias("n0"),
        F.count(F.when(hol, F.lit(1))).cast("double").alias("n1"),
        F.coalesce(F.sum(F.when(~hol, y)), F.lit(0.0)).alias("s0"),
        F.coalesce(F.sum(F.when(hol, y)), F.lit(0.0)).alias("s1"),
    )
    n0, n1, s0, s1 = (F.col(c) for c in ("n0", "n1", "s0", "s1"))
    n = n0 + n1
    per_store = per_weekday.groupBy(STORE).agg(
        F.map_from_entries(
            F.collect_list(F.struct("week_day", F.struct("n0", "n1", "s0", "s1")))
        ).alias("stats"),
        F.sum(n).cast("bigint").alias("observations"),
        F.sum((n0 * s1 - n1 * s0) / n).alias("b_num"),
        F.sum(n0 * n1 / n).alias("b_den"),
    )
    b = F.when(F.col("b_den") > 0, F.col("b_num") / F.col("b_den"))
    with_b = per_store.withColumn("b", b)
    terms = F.array(*[F.lit(t) for t in WEEKDAYS + [HOLIDAY_TERM]])
    exploded = with_b.select(STORE, "observations", "b", "stats", F.explode(terms).alias("term"))
    st = F.col("stats")[F.col("term")]
    w_n0, w_n1, w_s0, w_s1 = st["n0"], st["n1"], st["s0"], st["s1"]
    w_n = w_n0 + w_n1
    level_with_b = (w_s0 + w_s1 - w_n1 * F.col("b")) / w_n
    level_without_b = F.when((w_n1 == 0) & (w_n0 > 0), w_s0 / w_n0)
    level = F.when(
        w_n > 0,
        F.when(F.col("b").isNotNull(), level_with_b).otherwise(level_without_b),
    )
    coefficient = F.when(F.col("term") == HOLIDAY_TERM, F.col("b")).otherwise(level)
    return exploded.select(
        STORE, "term", coefficient.cast("double").alias("coefficient"), "observations"
    )


FORECAST_SCHEMA = (
    "store_location string, forecast_date date, week_day string, "
    "is_bank_holiday string, forecast_transactions double, fitted_days bigint"
)


def daily_records_forecast(sales: DataFrame, calendar: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast each store's daily activity for the ``weeks`` after its last trading day.

    The future dates are generated in Spark from each store's last date and
    tagged with the same calendar; each store's history and future rows then go
    to one ``applyInPandas`` call that fits weekday levels, the holiday effect
    and a linear trend and predicts the future rows (negative forecasts clip to 0).
    A day for which the history cannot tell (a weekday the store never opened
    on, a holiday before it ever traded on one) gets NULL.
    """
    daily = baseline.daily_totals(sales)
    last = daily.groupBy(STORE).agg(F.max("transaction_date").alias("_last"))
    future = last.select(
        STORE,
        F.explode(
            F.sequence(F.date_add("_last", 1), F.date_add("_last", 7 * weeks))
        ).alias("transaction_date"),
    ).select(
        "transaction_date",
        weekday_name(F.col("transaction_date")).alias("week_day"),
        STORE,
        F.lit(None).cast("bigint").alias(Y),
    )
    both = baseline.tag_holidays(daily.unionByName(future), calendar)
    d = F.col("transaction_date")
    prepared = both.select(
        STORE,
        d.alias("date"),
        "week_day",
        F.unix_date(d).cast("double").alias("day"),
        weekday_number(d).alias("weekday_number"),
        (F.col("is_bank_holiday") == "YES").cast("int").alias("is_holiday"),
        F.col(Y).cast("double").alias("y"),
    )
    # Defined here so Spark ships the function itself to the Python workers.
    def _fit_and_forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        """Least-squares fit of weekday levels + holiday + trend on one store's days."""
        known = pdf[pdf["y"].notna()]
        future = pdf[pdf["y"].isna()].sort_values("day")
        design_cols = [f"wd{i}" for i in range(1, 8)] + ["hol", "trend"]

        def design(frame: pd.DataFrame) -> np.ndarray:
            x = np.zeros((len(frame), len(design_cols)))
            wd = frame["weekday_number"].to_numpy()
            for i in range(7):
                x[:, i] = wd == i + 1
            x[:, 7] = frame["is_holiday"].to_numpy()
            x[:, 8] = frame["day"].to_numpy() - origin
            return x

        origin = float(known["day"].min()) if len(known) else 0.0
        predicted = np.full(len(future), np.nan)
        if len(known) and len(future):
            scale = np.maximum(np.abs(design(known)).max(axis=0), 1.0)
            past, ahead = design(known) / scale, design(future) / scale
            coef, *_ = np.linalg.lstsq(past, known["y"].to_numpy(float), rcond=None)
            # A prediction is determined if its row is a combination of known rows.
            _, strength, directions = np.linalg.svd(past, full_matrices=False)
            directions = directions[strength > 1e-9 * strength[0]]
            outside = np.abs(ahead - ahead @ directions.T @ directions).max(axis=1)
            predicted = np.where(outside < 1e-6, np.maximum(ahead @ coef, 0.0), np.nan)
        return pd.DataFrame(
            {
                "store_location": future["store_location"].to_numpy(),
                "forecast_date": future["date"].to_numpy(),
                "week_day": future["week_day"].to_numpy(),
                "is_bank_holiday": np.where(future["is_holiday"].to_numpy() == 1, "YES", "NO"),
                "forecast_transactions": pd.array(predicted, dtype="Float64"),
                "fitted_days": np.full(len(future), len(known), dtype="int64"),
            }
        )

    return prepared.groupBy(STORE).applyInPandas(_fit_and_forecast, FORECAST_SCHEMA)
