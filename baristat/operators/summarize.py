"""Grouped measures.

``summarize`` is a plain ``groupBy().agg()``. Spark plans it as a partial
aggregate on every input partition, a shuffle of the partial rows by the keys,
and a final aggregate, so a hot key (one product holding a tenth of all rows,
one store holding a third) is combined map-side before it is shuffled. A single
exact distinct count is planned by Spark as a two-level aggregate keyed first by
``(keys, id)``, which spreads a hot key over many tasks.

In one aggregate with a distinct count, all other measures would be kept and
shuffled for every ``(keys, id)`` too. Measures given as ``DistinctValues`` are
therefore counted on their own, and their few result rows put beside the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baristat.functions.measures import DistinctValues


def summarize(
    df: DataFrame,
    by: Sequence[str | Column],
    measures: Mapping[str, Column | DistinctValues],
) -> DataFrame:
    """Group ``df`` by ``by`` (empty for one total row) and compute ``measures``."""
    grouped = df.groupBy(*by)
    counted = {name: m.column for name, m in measures.items() if isinstance(m, DistinctValues)}
    others = [m.alias(name) for name, m in measures.items() if name not in counted]
    parts = [grouped.agg(*others)] if others else []
    parts += [grouped.agg(F.count_distinct(column).alias(name)) for name, column in counted.items()]
    if len(parts) == 1:
        return parts[0]
    keys = [name for name in parts[0].columns if name not in measures]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Every group has each measure in one of its rows and NULL in the others.
    return rows.groupBy(*keys).agg(*(F.max(name).alias(name) for name in measures))


def dated(df: DataFrame) -> DataFrame:
    """Rows with a transaction date; pushed down to the Parquet scan."""
    return df.where(F.col("transaction_date").isNotNull())
