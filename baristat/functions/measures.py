"""The report's measures as Spark aggregate expressions.

A row is one product transaction record, so revenue is the sum of each row's
line value (``unit_price * transaction_qty``), never a product of two totals or
averages. Three different counts are in use and each keeps its own name:

* ``records`` - distinct non-null transaction ids (the report's "transaction
  records"; lines rung up together share an id),
* ``lines`` - rows with a non-null transaction id (the daily activity count),
* ``rows`` - all rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


class DistinctValues(NamedTuple):
    """How many distinct non-null values ``column`` has, as a measure beside others in ``summarize``."""

    column: str


#: ``records()`` as a measure beside others.
RECORDS = DistinctValues("transaction_id")


def line_value() -> Column:
    """Exact line value ``unit_price * transaction_qty``; NULL if either is NULL.

    ``decimal(12,2) * int`` is ``decimal(23,2)``, so sums over it stay exact.
    """
    return F.col("unit_price") * F.col("transaction_qty")


def revenue() -> Column:
    """Exact sum of line values over rows where price and quantity are present."""
    return F.sum(line_value()).cast(MONEY)


def units() -> Column:
    """Units sold: sum of non-null quantities."""
    return F.sum("transaction_qty").cast("bigint")


def records() -> Column:
    """Distinct non-null transaction ids (not additive across groups)."""
    return F.count_distinct("transaction_id")


def lines() -> Column:
    """Rows with a non-null transaction id, repeated rows counted each time."""
    return F.count("transaction_id")


def rows() -> Column:
    """All rows."""
    return F.count(F.lit(1))
