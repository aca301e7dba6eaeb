"""Validation rules of the register export loader on hand-made lines."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from baristat.schema import EXPORT_LINES
from baristat.sources import pos_export, read_sales_csv

GOOD = ["1001", "2023-03-04", "7:05:09", "2", "1", "North", "11", "2.50", "Coffee", "Drip", "Drip Sm"]


def line(n, **changes):
    fields = dict(zip(EXPORT_LINES.names[:11], GOOD))
    fields.update(changes)
    return tuple(fields[c] for c in EXPORT_LINES.names[:11]) + ("exports/20230305/branch_1.csv", n)


# Export lines made up for the test, one per rule, in the order the checks run.
LINES = [
    line(2),
    line(3, transaction_id=" 1002 ", store_location="  North  ", unit_price="3"),
    line(4, transaction_id="transaction_id"),
    line(5, transaction_date="2023-02-30"),
    line(6, transaction_date="3/4/2023"),
    line(7, transaction_time="25:00:00"),
    line(8, transaction_time="7:05"),
    line(9, transaction_qty="two"),
    line(10, transaction_qty="-1"),
    line(11, transaction_qty="2.0"),
    line(12, store_id=""),
    line(13, product_id="99999999999"),
    line(14, unit_price="$2.50"),
    line(15, unit_price="2,50"),
    line(16, product_detail='Drip "Sm\nnext line'),
    line(17, product_type=""),
    line(2),
    line(18, transaction_date="2023-02-30", transaction_time="bad"),
]


def frame(spark):
    return spark.createDataFrame(LINES, EXPORT_LINES)


def test_first_failing_rule_is_reported(spark):
    got = {r.line_no: r.reason for r in pos_export.pos_export_rejects(frame(spark)).collect()}
    assert got == {
        4: "bad_transaction_id",
        5: "bad_transaction_date",
        6: "bad_transaction_date",
        7: "bad_transaction_time",
        8: "bad_transaction_time",
        9: "bad_transaction_qty",
        10: "bad_transaction_qty",
        11: "bad_transaction_qty",
        12: "bad_store_id",
        13: "bad_product_id",
        14: "bad_unit_price",
        15: "bad_unit_price",
        16: "bad_text",
        17: "bad_text",
        18: "bad_transaction_date",
    }


def test_valid_lines_are_trimmed_typed_and_loaded_once(spark):
    rows = sorted(pos_export.ingest_pos_export(frame(spark)).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [2, 3]
    second = rows[1]
    assert second.transaction_id == 1002
    assert second.store_location == "North"
    assert second.unit_price == Decimal("3.00")
    assert second.transaction_date == dt.date(2023, 3, 4)
    assert second.transaction_time == "7:05:09"


def test_reject_summary_shares(spark):
    got = {r.reason: (r.lines, r.share_pct) for r in pos_export.pos_export_reject_summary(frame(spark)).collect()}
    distinct_lines = 17
    assert got["bad_transaction_qty"] == (3, round(300 / distinct_lines, 2))
    assert sum(v[0] for v in got.values()) == 15


def csv_folder(*files):
    """A new folder with one register file for each list of (header names, rows)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, (names, rows) in enumerate(files):
        with open(f"{folder}/branch_{i}.csv", "w") as handle:
            handle.write("\n".join(",".join(row) for row in [names, *rows]) + "\n")
    return folder


NAMES = EXPORT_LINES.names[:11]


def test_every_line_of_a_csv_is_loaded(spark):
    """A hundred lines made up for the test; half of them are equal, and all are sales."""
    lines = read_sales_csv(spark, csv_folder((NAMES, [GOOD] * 50 + [[str(i), *GOOD[1:]] for i in range(50)])))
    assert pos_export.ingest_pos_export(lines).count() == 100
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pos_export.load_pos_export(spark, lines, f"{out}/sales", f"{out}/rejects")
    assert spark.read.parquet(f"{out}/sales").count() == 100
    assert spark.read.parquet(f"{out}/rejects").count() == 0


def test_csv_columns_are_found_by_name(spark):
    names = ["note", *reversed(NAMES)]
    names[names.index("store_id")] = " Store_ID"
    folder = csv_folder((names, [["x", *reversed(GOOD[:3] + ["8", "2"] + GOOD[5:])]]))
    [row] = pos_export.ingest_pos_export(read_sales_csv(spark, folder, multi_line=False)).collect()
    assert (row.transaction_qty, row.store_id, row.transaction_date) == (8, 2, dt.date(2023, 3, 4))


def test_csv_with_a_missing_column_is_refused_and_moved_ones_are_found(spark):
    with pytest.raises(ValueError, match="product_detail"):
        read_sales_csv(spark, csv_folder((NAMES[:-1], [GOOD[:-1]])))
    moved = csv_folder((NAMES, [GOOD]), (NAMES[::-1], [GOOD[::-1]]))
    found = pos_export.ingest_pos_export(read_sales_csv(spark, moved)).drop("source_file").collect()
    assert len(found) == 2 and found[0] == found[1]


def test_csv_dates_in_another_format(spark):
    rows = [[GOOD[0], date, *GOOD[2:]] for date in ("31/12/2023", "2023-12-30", "12/31/2023")]
    lines = read_sales_csv(spark, csv_folder((NAMES, rows)), date_format="dd/MM/yyyy")
    dates = sorted(r.transaction_date for r in pos_export.ingest_pos_export(lines).collect())
    assert dates == [dt.date(2023, 12, 30), dt.date(2023, 12, 31)]
