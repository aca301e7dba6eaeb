"""Change of a measure against the previous observed period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baristat.functions.numeric import pct_change


def period_change(
    df: DataFrame,
    partition: Sequence[str],
    period: str,
    value: str,
    previous: str,
    difference: str,
    percent: str,
    scale: int = 0,
) -> DataFrame:
    """Add the previous observed period's ``value``, the difference and the percentage.

    ``df`` has one row per ``partition`` key and ``period``. The previous value
    comes from the next lower period present (gaps are skipped) and is NULL for
    the first. The percentage is exact and rounded once to 2 places, NULL when
    the previous value is NULL or zero. ``scale`` is the number of decimal places
    of ``value``.
    """
    window = Window.partitionBy(*partition).orderBy(period)
    prev = F.lag(value).over(window)
    return (
        df.withColumn(previous, prev)
        .withColumn(difference, F.col(value) - F.col(previous))
        .withColumn(percent, pct_change(F.col(value), F.col(previous), scale))
    )
