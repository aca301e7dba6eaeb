"""Rejected register lines that are corrected, and reports published as a whole.

All register lines are made up for the tests, faults included.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from baristat.plans import publishing, recovery, restatements
from baristat.schema import EXPORT_LINES
from baristat.sources import pos_export
from baristat.sources.tables import read_export_lines
from tests.fixtures import golden_calendar, golden_sales

GOOD = {
    "transaction_id": "1", "transaction_date": "2024-01-31", "transaction_time": "7:05:00", "transaction_qty": "2", "store_id": "1",
    "store_location": "North", "product_id": "11", "unit_price": "2.50", "product_category": "Coffee", "product_type": "Drip",
    "product_detail": "Drip Sm", "source_file": "exports/20240201/a.csv",
}


def export(spark, *changes):
    """One line per change to ``GOOD``, numbered from 2."""
    rows = [tuple((GOOD | change | {"line_no": i}).get(name) for name in EXPORT_LINES.names) for i, change in enumerate(changes, 2)]
    return spark.createDataFrame(rows, EXPORT_LINES)


def test_faults_with_one_reading_are_corrected(spark):
    lines = export(
        spark,
        {},
        {"product_detail": "Drip small"},
        {"product_detail": "Drip small"},
        {"transaction_date": " 2/9/2024 ", "transaction_time": "17:30"},
        {"transaction_qty": "3.0", "unit_price": "$2,75"},
        {"store_location": None, "product_detail": 'Drip "Sm'},
        {"transaction_date": "2/30/2024"},
        {"transaction_qty": "2.5"},
        {"unit_price": "$$2.50"},
        {"store_id": "9", "store_location": ""},
        {"transaction_id": "x", "transaction_time": "7:05"},
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recovery.load_with_corrections(spark, lines.union(lines), f"{folder}/load")
    found = {r.line_no: r for r in recovery.recovered_lines(spark, f"{folder}/load").collect()}
    assert {number: r.corrected for number, r in found.items()} == {
        5: "transaction_date,transaction_time",
        6: "transaction_qty,unit_price",
        7: "store_location,product_detail",
    }
    assert (found[5].transaction_date, found[5].transaction_time) == (dt.date(2024, 2, 9), "17:30:00")
    assert (found[6].transaction_qty, found[6].unit_price) == (3, Decimal("2.75"))
    assert (found[7].store_location, found[7].product_detail) == ("North", "Drip small")
    assert spark.read.parquet(f"{folder}/load/curated").count() == 6
    left = {r.line_no: r.reason for r in spark.read.parquet(f"{folder}/load/quarantine").collect()}
    assert left == {8: "bad_transaction_date", 9: "bad_transaction_qty", 10: "bad_unit_price", 11: "bad_text", 12: "bad_transaction_id"}


def test_each_rejected_line_is_corrected_or_stays(spark, odd_dir):
    lines = read_export_lines(spark, odd_dir)
    again = recovery.corrected_lines(recovery.checked_with_texts(lines)).select("source_file", "line_no", "first_reason", "reason", "corrected")
    rejects = pos_export.pos_export_rejects(lines)
    assert again.select("source_file", "line_no", "first_reason").exceptAll(rejects).isEmpty()
    assert again.count() == rejects.count()
    assert again.where("reason is null and corrected = ''").isEmpty()
    assert not again.where("reason is null").isEmpty()


def test_late_exports_restate_a_day(spark):
    late = {"source_file": "exports/20240203/a.csv", "transaction_qty": "6"}
    lines = export(spark, late, {}, {"source_file": "exports/20241301/a.csv"}, {"source_file": "loose.csv"})
    found = restatements.restated_store_days(lines).orderBy("export_date").collect()
    assert [(r.export_date.day, r.lines, r.revenue, r.revenue_known, r.known_pct, r.is_restatement) for r in found] == [
        (1, 1, 5, 5, 25.0, False),
        (3, 1, 15, 20, 100.0, True),
    ]


def test_a_report_is_published_whole_or_not_at_all(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sales, calendar = golden_sales(spark), golden_calendar(spark)
    sizes = lambda tables: {(r.page, r.table_name): r.row_count for r in tables.collect()}
    first = publishing.publish_report(spark, sales, calendar, path)
    assert len(sizes(first)) == first.count() == 12
    assert sizes(first)["store_product_page", "store_scorecard"] == 2
    for row in first.collect():
        assert spark.read.parquet(row.path).count() == row.row_count

    with monkeypatch.context() as broken:
        right = publishing.outputs.report.store_scorecard
        broken.setattr(publishing.outputs.report, "store_scorecard", lambda rows: right(rows).withColumn("records", F.lit(0)))
        with pytest.raises(publishing.ReportCheckFailed, match="2 figures"):
            publishing.publish_report(spark, sales.where("store_id = 1").union(sales), calendar, path)
    assert publishing.published_tables(spark, path).collect() == first.collect()

    second = publishing.publish_report(spark, sales, calendar, path)
    assert sizes(second) == sizes(first)
    assert {r.path for r in second.collect()}.isdisjoint(r.path for r in first.collect())


def test_rows_that_arrive_during_a_run_are_in_no_page(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    golden_sales(spark).write.parquet(f"{path}/sales")
    build = publishing.outputs.build_store_product_page

    def build_while_rows_arrive(*args):
        golden_sales(spark).write.mode("append").parquet(f"{path}/sales")
        return build(*args)

    monkeypatch.setattr(publishing.outputs, "build_store_product_page", build_while_rows_arrive)
    published = publishing.publish_report(spark, spark.read.parquet(f"{path}/sales"), golden_calendar(spark), f"{path}/report")
    tables = {r.table_name: spark.read.parquet(r.path) for r in published.where("page <> 'trends_demand_page'").collect()}
    assert spark.read.parquet(f"{path}/sales").count() == 20
    assert tables["overview_kpis"].first().total_revenue == Decimal("51.50")
    assert tables["store_scorecard"].agg(F.sum("revenue")).first()[0] == Decimal("51.50")
