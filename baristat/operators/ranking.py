"""Ranks within groups.

Ranks always run on aggregated rows (store x product, store x day), never on raw
transactions, so a window partition is bounded by the catalogue or the calendar,
not by the data volume. With ``top`` set, Spark plans the rank filter as a
``WindowGroupLimit`` that keeps only the leading rows of each partition before the
window's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    name: str = "rank_position",
    top: int | None = None,
) -> DataFrame:
    """Add ``rank()`` over ``order`` within ``partition``; keep ``rank <= top``.

    Ties share a rank and the next rank skips (1, 2, 2, 4), so ``top`` can keep
    more than ``top`` rows. An empty ``partition`` ranks all rows in one task and
    is only for inputs whose size is bounded, such as one row per product.
    """
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    ranked = df.withColumn(name, F.rank().over(window))
    if top is not None:
        ranked = ranked.where(F.col(name) <= top)
    return ranked
