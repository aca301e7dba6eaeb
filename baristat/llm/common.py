"""Helpers shared by the corpus operators: words, result columns, row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: A word: whatever stands between ASCII white space (space, tab, newline, VT, FF, CR).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def with_results(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the result columns; an input column of the same name is replaced.

    Names are compared as Spark does by default, without regard to case.
    """
    taken = {name.lower() for name in columns}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *(value.alias(name) for name, value in columns.items()))


def comparable_columns(df: DataFrame) -> list[Column]:
    """The columns that Spark can hash, to order rows whose keys are equal."""
    return [F.col(f"`{f.name}`") for f in df.schema if "map" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
