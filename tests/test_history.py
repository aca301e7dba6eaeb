"""The growing history: repeated loads, interrupted ones, and late lines for old days."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from baristat.plans import history
from baristat.schema import EXPORT_LINES
from tests.fixtures import golden_sales

# Made-up register lines: one for a day the history has, one for a new day, one rejected.
LINES = [
    ("90", "2023-01-09", "7:00:00", "3", "1", "North", "11", "2.00", "Coffee", "Drip", "Drip Sm", "f1", 2),
    ("91", "2025-05-05", "7:00:00", "1", "1", "North", "11", "2.50", "Coffee", "Drip", "Drip Sm", "f1", 3),
    ("92", "2025-05-05", "7:00:00", "two", "1", "North", "11", "2.50", "Coffee", "Drip", "Drip Sm", "f1", 4),
]


def summary(spark, path):
    return {(r.store_id, str(r.transaction_date)): (r.lines, r.exported_lines, r.units, str(r.revenue)) for r in history.daily_summary(spark, path).collect()}


@pytest.fixture
def path(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history.start_history(spark, golden_sales(spark), folder)
    return folder


def test_a_repeated_load_changes_nothing(spark, path):
    before = summary(spark, path)
    assert before[1, "2023-01-09"] == (3, 0, 4, "13.50")
    lines = spark.createDataFrame([*LINES, LINES[0]], EXPORT_LINES)
    history.load_exports(spark, lines, path)
    after = summary(spark, path)
    assert after == before | {(1, "2023-01-09"): (4, 1, 7, "19.50"), (1, "2025-05-05"): (1, 1, 1, "2.50")}
    history.load_exports(spark, lines, path)
    assert summary(spark, path) == after
    assert history.transactions(spark, path).count() == 12
    assert [tuple(r) for r in history.quarantine(spark, path).collect()] == [("f1", 4, "bad_transaction_qty")]


def test_a_load_that_stopped_before_its_summary_is_finished_by_the_next(spark, path, monkeypatch):
    lines = spark.createDataFrame(LINES, EXPORT_LINES)
    with monkeypatch.context() as stopped:
        stopped.setattr(history, "refresh_summary", lambda *_: None)
        history.load_exports(spark, lines.where(F.col("line_no") == 2), path)
    assert summary(spark, path)[1, "2023-01-09"] == (3, 0, 4, "13.50")
    history.load_exports(spark, lines, path)
    assert summary(spark, path)[1, "2023-01-09"] == (4, 1, 7, "19.50")
    assert summary(spark, path)[1, "2025-05-05"] == (1, 1, 1, "2.50")
