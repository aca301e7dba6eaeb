"""The weekday/holiday demand model against a brute-force least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from baristat.plans import model
from baristat.plans.analyses import tag_holidays
from baristat.schema import CALENDAR
from baristat.sources.tables import read_calendar, read_transactions
from tests.fixtures import golden_calendar, golden_sales


def brute_force(tagged_rows):
    """numpy lstsq per store; NULL for coefficients outside the row space."""
    out = {}
    stores = {r.store_location for r in tagged_rows}
    for store in stores:
        rows = [r for r in tagged_rows if r.store_location == store]
        x = np.zeros((len(rows), 8))
        y = np.array([float(r.total_transactions_per_day) for r in rows])
        for i, r in enumerate(rows):
            x[i, model.WEEKDAYS.index(r.week_day)] = 1
            x[i, 7] = 1.0 if r.is_bank_holiday == "YES" else 0.0
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        projector = np.linalg.pinv(x) @ x
        for j, term in enumerate(model.WEEKDAYS + [model.HOLIDAY_TERM]):
            unit = np.zeros(8)
            unit[j] = 1
            identifiable = np.allclose(projector @ unit, unit, atol=1e-8)
            out[(store, term)] = coef[j] if identifiable else None
    return out


def compare(spark, sales, calendar):
    got = {
        (r.store_location, r.term): r.coefficient
        for r in model.weekday_holiday_demand_model(sales, calendar).collect()
    }
    want = brute_force(tag_holidays(sales, calendar).collect())
    assert got.keys() == want.keys()
    for key, value in want.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] is not None and abs(got[key] - value) < 1e-6 * max(1, abs(value)), key


def test_model_matches_least_squares_on_sample(spark, sample_dir):
    compare(spark, read_transactions(spark, sample_dir), read_calendar(spark, sample_dir))


def test_rank_deficient_designs_give_nulls(spark):
    compare(spark, golden_sales(spark), golden_calendar(spark))
    no_holidays = spark.createDataFrame([(dt.date(2030, 1, 1), "none")], CALENDAR)
    compare(spark, golden_sales(spark), no_holidays)


def test_forecast_covers_coming_weeks(spark, sample_dir):
    sales, cal = read_transactions(spark, sample_dir), read_calendar(spark, sample_dir)
    fc = model.daily_records_forecast(sales, cal, weeks=2)
    last = sales.groupBy("store_location").agg(F.max("transaction_date").alias("last"))
    per_store = fc.groupBy("store_location").agg(
        F.count(F.lit(1)).alias("n"), F.min("forecast_date").alias("first")
    )
    joined = per_store.join(last, "store_location").collect()
    assert joined and all(r.n == 14 and r.first == r.last + dt.timedelta(days=1) for r in joined)
    assert fc.where(F.col("forecast_transactions") < 0).count() == 0


def test_forecast_is_null_where_the_history_cannot_tell(spark):
    """Both stores of the fixture opened on Mondays and Tuesdays only."""
    rows = model.daily_records_forecast(golden_sales(spark), golden_calendar(spark), weeks=1).collect()
    known = {(r.store_location, r.week_day) for r in rows if r.forecast_transactions is not None}
    assert {day for _, day in known} <= {"Monday", "Tuesday"} and ("North", "Monday") in known
    assert len(rows) == 14
