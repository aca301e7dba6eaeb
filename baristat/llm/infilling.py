"""Texts rearranged so that a language model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and written with the
middle last, behind what surrounds it. Regular expressions do the cutting: one
counts the text's units, and a pattern made for each row, with as many units in
its groups as the row's cuts say, matches the whole text once and hands its
groups to the new order. The groups are possessive: they never give a unit back,
so a match takes one pass however long the text is.
"""

from __future__ import annotations

import re
from itertools import permutations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F


#: The pattern of one code point, line breaks included.
CODE_POINT = "(?s:.)"
#: Units counted at a time, which keeps the list of matches short.
BLOCK = 1024


class Markers(NamedTuple):
    """What stands before the prefix, the suffix and the middle.

    No marker may hold another one, or begin as another one ends: then a marker
    is found again wherever texts without markers stand around it.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        for one, other in product(self, repeat=2):
            if not one or any(one.endswith(other[:n]) for n in range(1, len(other))):
                raise ValueError(f"marker {other!r} could begin inside {one!r}")
        if any(one in other for one, other in permutations(self, 2)):
            raise ValueError(f"one of the markers {', '.join(self)} holds another")

    def pattern(self) -> str:
        """A regular expression that any of the markers matches."""
        return "|".join(rf"\Q{marker}\E" for marker in self)


def unit_count(text: Column, unit: str = CODE_POINT) -> Column:
    """How many units follow one another from the start of ``text``."""
    block = F.lit(rf"\G(?:{unit}){{{BLOCK}}}+")
    rest = F.regexp_replace(text, block, F.lit(""))
    return (F.regexp_count(text, block) * BLOCK + F.regexp_count(rest, F.lit(rf"\G{unit}"))).cast("bigint")


def _draws(ids: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the id alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(ids.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digits, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    markers: Markers = Markers(),
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    unit: str = CODE_POINT,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with ``infilled``, ``form``, ``n_units``, ``prefix_units`` and ``middle_units``.

    Both cuts are drawn evenly from all places between units, the ends included,
    so any part may be empty. ``form`` says how ``infilled`` was put together:
    ``psm`` has prefix, suffix and middle, ``spm`` (``suffix_first_percent`` of
    those cut) suffix, prefix and middle, each behind its marker. ``plain`` is the
    text as it was, with null units: for ``plain_percent`` of texts, empty ones,
    and those that already hold a marker.

    A null text is empty. Rows with the same id are cut by the same draws, a null
    id drawing like an empty one. ``unit`` is the pattern of one unit; text behind
    the last unit belongs to the suffix. Input columns with the names of results
    are replaced. Nothing is shuffled; an empty table gives an empty table.
    """
    markers.check()
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))
    counted = docs.select(F.struct("*").alias("row")).select(
        "row", text.alias("text"), unit_count(text, unit).alias("n"), F.array(*_draws(F.col("row")[id_col], seed)).alias("draws")
    )
    one, other, plain, order = (F.col("draws")[i] for i in range(4))
    places = F.col("n") + 1
    form = (
        F.when((F.col("text") == "") | (plain % 100 >= 100 - plain_percent) | F.col("text").rlike(markers.pattern()), "plain")
        .when(order % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cut = counted.select(
        "row",
        "text",
        "n",
        form.alias("form"),
        F.least(one % places, other % places).alias("a"),
        F.greatest(one % places, other % places).alias("b"),
    )
    units = lambda number: F.concat(F.lit(f"((?:{unit}){{"), number.cast("string"), F.lit("}+)"))
    parts = F.concat(F.lit("^"), units(F.col("a")), units(F.col("b") - F.col("a")), F.lit("((?s:.*+))"))
    before = {name: re.sub(r"([\\$])", r"\\\1", marker) for name, marker in markers._asdict().items()}
    prefix, middle, suffix = before["prefix"] + "$1", before["middle"] + "$2", before["suffix"] + "$3"
    new_order = F.when(F.col("form") == "psm", prefix + suffix + middle).otherwise(suffix + prefix + middle)
    is_cut = F.col("form") != "plain"
    result = cut.select(
        "row",
        F.when(is_cut, F.regexp_replace("text", parts, new_order)).otherwise(F.col("text")).alias("infilled"),
        "form",
        F.col("n").alias("n_units"),
        F.when(is_cut, F.col("a")).alias("prefix_units"),
        F.when(is_cut, F.col("b") - F.col("a")).alias("middle_units"),
    )
    names = result.columns[1:]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in names]
    return result.select(*kept, *names)


def restored(infilled: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` made ``infilled`` from."""
    parts = F.split(infilled, markers.pattern())
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(infilled)
    )
