"""Report measures under groupings and selections, and the delimited-text reader."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from baristat.plans import report
from baristat.sources import pos_export, read_sales_csv
from tests.fixtures import golden_sales


def test_measures_by_store(spark):
    sales = golden_sales(spark)
    rev = {r[0]: r[1] for r in report.total_revenue(sales, ["store_location"]).collect()}
    assert rev == {"North": Decimal("42.50"), "South": Decimal("9.00")}
    [total] = report.total_units_sold(sales).collect()
    assert total[0] == 14
    recs = {r[0]: r[1] for r in report.transaction_records(sales, ["store_location"]).collect()}
    assert recs == {"North": 6, "South": 3}
    assert report.avg_record_value(sales).first()[0] == 5.72
    assert report.avg_record_quantity(sales).first()[0] == 1.4


def test_avg_daily_records_combines_stores_per_date(spark):
    sales = golden_sales(spark)
    [chain] = report.avg_daily_records(sales, by=[]).collect()
    # 10 rows with an id on 7 distinct dates.
    assert chain[0] == 10 / 7


def test_selection_from_another_visual(spark):
    sales = golden_sales(spark)
    tea = report.slice_sales(sales, ["North", "South"], "2023-01-01", "2023-12-31", product_category="Tea")
    assert tea.count() == 3
    assert tea.where(F.col("product_category") != "Tea").count() == 0


def test_product_level_ranks(spark):
    ranks = report.selection_product_ranks(golden_sales(spark), product="product_type")
    by_type = {r.product_type: (r.revenue_rank, r.frequency_rank) for r in ranks.collect()}
    assert by_type["Bag"][0] == 1


def test_csv_reader_keeps_text_and_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Register lines made up for the test; the second has a quoted name with a comma.
    lines = [
        "transaction_id,transaction_date,transaction_time,transaction_qty,store_id,"
        "store_location,product_id,unit_price,product_category,product_type,product_detail",
        "1,2023-01-02,7:05:00,2,1,North,11,2.50,Coffee,Drip,Drip Sm",
        '2,2023-01-02,7:06:00,1,1,North,12,3.50,Coffee,Drip,"Drip, Large"',
    ]
    with open(f"{folder}/branch_1.csv", "w") as handle:
        handle.write("\n".join(lines) + "\n")
    raw = read_sales_csv(spark, folder)
    assert raw.count() == 2
    loaded = pos_export.validate_export_lines(raw).where(F.col("reason").isNull())
    assert sorted(r.product_detail for r in loaded.collect()) == ["Drip Sm", "Drip, Large"]
    assert all(r.source_file.endswith("branch_1.csv") for r in raw.collect())
