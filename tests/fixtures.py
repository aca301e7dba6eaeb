"""Small hand-built inputs with known answers.

The rows are made up for the tests: two invented stores, "North" and "South",
with a repeated id, a revenue tie, one name in two categories, several prices
for one type, a missing month, a second year, a zero-revenue month, a NULL type
and price, and a holiday without an ordinary same-weekday day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from baristat.schema import CALENDAR, TRANSACTIONS

D = dt.date

GOLDEN_ROWS = [
    # id, date, time, qty, store_id, store, product_id, price, category, type, detail
    (1, D(2023, 1, 2), "07:05:00", 2, 1, "North", 11, Decimal("2.50"), "Coffee", "Drip", "Drip Sm"),
    (2, D(2023, 1, 9), "08:10:00", 1, 1, "North", 11, Decimal("2.50"), "Coffee", "Drip", "Drip Sm"),
    (3, D(2023, 1, 9), "08:40:00", 1, 1, "North", 12, Decimal("3.50"), "Coffee", "Drip", "Drip Lg"),
    (3, D(2023, 1, 9), "08:40:00", 2, 1, "North", 21, Decimal("3.75"), "Bakery", "Scone", "Plain"),
    (4, D(2023, 1, 10), "09:00:00", 1, 1, "North", 31, Decimal("3.00"), "Tea", "Chai", "Plain"),
    (5, D(2023, 3, 6), "10:15:00", 1, 1, "North", 41, Decimal("18.00"), "Beans", "Bag", "House Bag"),
    (6, D(2024, 1, 9), "09:30:00", 1, 1, "North", 31, Decimal("3.00"), "Tea", "Chai", "Plain"),
    (7, D(2023, 1, 16), "07:30:00", 1, 2, "South", 11, Decimal("0.00"), "Coffee", "Drip", "Drip Sm"),
    (8, D(2023, 2, 7), "14:00:00", 3, 2, "South", 31, Decimal("3.00"), "Tea", "Chai", "Plain"),
    (9, D(2023, 2, 7), "14:20:00", 1, 2, "South", 31, None, "Tea", None, "Plain"),
]

# Invented holidays: Mondays of early 2023.
GOLDEN_CALENDAR = [
    (D(2023, 1, 2), "New Years Day"),
    (D(2023, 1, 16), "MLK Jr. Day"),
    (D(2023, 2, 20), "Presidents Day"),
    (D(2023, 5, 29), "Memorial Day"),
    (D(2023, 6, 19), "Juneteenth"),
]


def golden_sales(spark):
    return spark.createDataFrame(GOLDEN_ROWS, TRANSACTIONS)


def golden_calendar(spark):
    return spark.createDataFrame(GOLDEN_CALENDAR, CALENDAR)
