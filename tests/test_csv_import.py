"""Delimited extracts come back as they were written, whatever their header's order."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from baristat.schema import TRANSACTION_COLUMNS
from baristat.sources.csv_import import import_sales_csv, misfit_lines
from baristat.sources.tables import read_sales_csv

# Made-up rows with every character that delimited text has to protect.
TEXTS = ['"a\\"', 'say "hi", twice', "two\nlines", "two\r\nlines", "tail\\", " spaced ", "pipe | comma ,", "Café", "''", "x"]
ROWS = [
    (i, dt.date(2023, 1, 1 + i % 9), "7:05:09", 2, 3, text, 11, Decimal("2.50"), "Coffee", None if i % 2 else text, text)
    for i, text in enumerate([*TEXTS, *TEXTS[:3]])
]


def write(path: Path, rows, columns, sep=",", date="%Y-%m-%d", line_end="\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, delimiter=sep, lineterminator=line_end)
        out.writerow(columns)
        for row in rows:
            fields = dict(zip(TRANSACTION_COLUMNS, row), till="north")
            fields["transaction_date"] = fields["transaction_date"].strftime(date)
            out.writerow([fields[name.strip().lower()] for name in columns])


@pytest.fixture
def folder():
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def by_text(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("sep,date,pattern", [(",", "%Y-%m-%d", "yyyy-MM-dd"), ("|", "%d/%m/%Y", "dd/MM/yyyy")])
def test_files_with_different_headers_come_back_whole(spark, folder, sep, date, pattern):
    extract = folder / "extract"
    extract.mkdir()
    write(extract / "a.csv", ROWS[:4], TRANSACTION_COLUMNS, sep, date)
    write(extract / "b.csv", ROWS[4:9], ["till", *TRANSACTION_COLUMNS[::-1]], sep, date)
    write(extract / "c.csv", ROWS[9:], [f" {name.upper()} " for name in TRANSACTION_COLUMNS[3:] + TRANSACTION_COLUMNS[:3]], sep, date)
    (extract / "empty.csv").touch()
    found = import_sales_csv(spark, str(extract), str(folder / "table"), sep, pattern)
    assert by_text(found.collect()) == by_text(ROWS)
    assert misfit_lines(spark, str(folder / "table")).count() == 0


def test_files_with_windows_line_ends(spark, folder):
    write(folder / "a.csv", ROWS, TRANSACTION_COLUMNS, line_end="\r\n")
    found = import_sales_csv(spark, str(folder / "a.csv"), str(folder / "table")).collect()
    plain = [tuple(v.replace("\r\n", "\n") if isinstance(v, str) else v for v in row) for row in ROWS]
    assert by_text(found) == by_text(plain)


def test_lines_that_do_not_fit_are_set_aside(spark, folder):
    good = "1,2023-01-02,7:05:09,2,3,North,11,2.5,Coffee,Drip,x"
    bad = [
        good.replace("01-02", "02-30"), good.replace(",2,3", ",two,3"), good.replace("2.5", "2.505"), good.replace("2.5", "$2.5"),
        good[:-2], good + ",y", "99999999999999999999" + good[1:],
    ]
    (folder / "a.csv").write_text("\n".join([",".join(TRANSACTION_COLUMNS), good, *bad, ",".join(TRANSACTION_COLUMNS)]) + "\n")
    found = import_sales_csv(spark, str(folder / "a.csv"), str(folder / "table"))
    assert [(r.transaction_id, str(r.unit_price)) for r in found.collect()] == [(1, "2.50")]
    misfits = misfit_lines(spark, str(folder / "table")).collect()
    assert len(misfits) == len(bad) + 1
    assert {r.line.strip() for r in misfits if r.line} == {good[:-2], good + ",y"}


def test_a_file_without_a_column_is_refused(spark, folder):
    write(folder / "a.csv", ROWS, TRANSACTION_COLUMNS)
    write(folder / "b.csv", ROWS, TRANSACTION_COLUMNS[1:])
    with pytest.raises(ValueError, match="b.csv.*transaction_id"):
        import_sales_csv(spark, str(folder / "*.csv"), str(folder / "table"))
    assert not (folder / "table").exists()


def test_register_lines_keep_their_text(spark, folder):
    write(folder / "a.csv", ROWS[:5], TRANSACTION_COLUMNS, date="%d.%m.%Y")
    write(folder / "b.csv", ROWS[5:], TRANSACTION_COLUMNS[::-1], date="%d.%m.%Y")
    found = read_sales_csv(spark, str(folder), date_format="dd.MM.yyyy").collect()
    assert sorted((int(r.transaction_id), r.transaction_date, r.product_detail) for r in found) == [(r[0], str(r[1]), r[10]) for r in ROWS]
