"""A training mixture that takes each source's share of words by its weight.

A source's target over its size says how often each of its documents should be
taken, on average. The whole part of that number is taken by all; the fraction
is rounded to one copy more or none by pivotal dependent rounding: two documents
meet and one passes words of its fraction to the other until one of the
fractions is 0 or 1. The direction is drawn so that every document keeps its
chance, and as words move rather than chances, the words taken stay on target
whatever the documents' lengths.

The documents of a source are dealt to groups, each of which leaves one
undecided document at most. Those meet in fewer groups, and so on until a source
has one group: a reduction tree in which no task gets a whole source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from baristat.llm.common import WORD_PATTERN
from baristat.session import checkpointed

#: Documents that meet in one group of the reduction tree.
GROUP_ROWS = 5000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, most_repeats: float) -> DataFrame:
    """Target words for each source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``source_size``. Sources in code point order,
    null last, weigh 1, 2, 3, 1, 2, 3 and so on. No target exceeds
    ``most_repeats`` times its source; what is cut goes to the others by weight.
    With water level L a source gets the lesser of L times its weight and its
    limit, so the sources that reach their limit are a prefix in the order of
    limit over weight.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.select("source", "source_size", (order % 3 + 1).alias("weight")).withColumn(
        "limit", most_repeats * F.col("source_size")
    )
    all_rows = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / weights)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    level = F.coalesce(F.min(fits).over(all_rows)["level"], F.lit(float("inf")))
    return levels.select("source", "source_size", F.least(level * F.col("weight"), "limit").alias("target"))


def _uniform(key: Column, level: int, name: str = "draw") -> Column:
    """A draw from 0 to 1 that depends on the key, the level of the tree and the name alone."""
    return F.pmod(F.xxhash64(key, F.lit(f"{name} {level}")), F.lit(2**53)) / float(2**53)


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    """Pivotal rounding of one group; all documents but one at most get 0 or 1 as ``copies``.

    Large documents meet first, as small ones can then take up what is left.
    """
    group = group.sort_values(["size", "turn"], ascending=False, kind="stable")
    words = (group["size"] * group["rows"]).to_numpy(float)
    chance, copies = group["chance"].to_numpy(float).copy(), np.full(len(group), np.nan)
    held = None
    for i, draw in enumerate(group["draw"]):
        if held is None:
            held = i
            continue
        rise = min((1 - chance[held]) * words[held], chance[i] * words[i])
        fall = min(chance[held] * words[held], (1 - chance[i]) * words[i])
        moved = rise if draw * (rise + fall) < fall else -fall
        chance[held] += moved / words[held]
        chance[i] -= moved / words[i]
        still_open = None
        for j in (held, i):
            if min(chance[j], 1 - chance[j]) < 1e-9:
                copies[j] = round(chance[j])
            else:
                still_open = j
        held = still_open
    return group.assign(chance=chance, copies=copies)


def _settle_all(group: pd.DataFrame) -> pd.DataFrame:
    """The root of a source's tree: the last document goes to the nearer side.

    The words that this adds or takes away are made up for by smaller documents
    of the group, the largest that fit first.
    """
    group = _settle(group)
    copies = group["copies"].fillna(group["chance"].round()).to_numpy(float).copy()
    words = (group["size"] * group["rows"]).to_numpy(float)
    too_many = float(((copies - group["chance"]) * words)[group["copies"].isna()].sum())
    for i in np.flatnonzero(group["copies"].notna()):
        if copies[i] == (too_many > 0) and words[i] <= abs(too_many):
            copies[i] = 1 - copies[i]
            too_many += words[i] if copies[i] else -words[i]
    return group.assign(copies=copies)


def planned_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most_repeats: float = 3.0,
    seed: int = 42,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """How often the mixture takes each document.

    One row for each distinct (``id``, ``source``, ``text_hash``) with the
    number of ``rows`` that share it, ``size`` in words, ``source_size``, the
    source's ``target`` and ``copies``, at most ``most_repeats`` rounded up.
    Rows that are equal in id, source and text share one decision. A null text
    has no words; documents without words get their copies by an independent
    draw. A null source is a source of its own, null ids are ids like others,
    and other columns are not read. An empty table gives an empty table. The
    same input and ``seed`` give the same mixture.
    """
    source = F.col(source_col).cast("string")
    units = checkpointed(
        docs.groupBy(
            F.col(id_col).cast("string").alias("id"),
            source.alias("source"),
            F.xxhash64(text_col).alias("text_hash"),
            word_count(F.col(text_col)).alias("size"),
        ).agg(F.count("*").alias("rows"))
    )
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units")
    )
    targets = checkpointed(
        sources.join(
            source_targets(sources, most_repeats).withColumnsRenamed({"source": "of", "source_size": "words"}),
            F.col("source").eqNullSafe(F.col("of")),
        ).select("source", "source_size", "target", F.ceil(F.col("units") / group_rows).alias("groups"))
    )
    groups = targets.agg(F.max("groups")).first()[0] or 0
    named = targets.withColumnRenamed("source", "of")
    times = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0)), F.lit(most_repeats))
    key = F.xxhash64(F.lit(seed), "id", "text_hash", "source")
    planned = (
        units.join(named, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("times", times)
        .withColumn("chance", F.col("times") - F.floor("times"))
        .withColumns({"draw": _uniform(key, 0), "turn": _uniform(key, 0, "turn")})
        .withColumn("copies", F.when((F.col("size") == 0) | (F.col("chance") < 1e-9), (F.col("draw") < F.col("chance")).cast("double")))
    )
    settled = [planned.where("copies is not null")]
    undecided, level = planned.where("copies is null"), 0
    while groups:
        dealt = undecided.withColumns(
            {"draw": _uniform(key, level), "turn": _uniform(key, level, "turn"), "group": F.pmod(F.xxhash64(key, F.lit(level)), F.col("groups"))}
        )
        rounded = checkpointed(
            dealt.groupBy("source", "group").applyInPandas(
                _settle if groups > 1 else _settle_all, dealt.schema
            )
        ).drop("group")
        settled.append(rounded.where("copies is not null"))
        undecided = rounded.where("copies is null").withColumn("groups", F.ceil(F.col("groups") / group_rows))
        groups, level = (-(-groups // group_rows) if groups > 1 else 0), level + 1
    whole = settled[0]
    for part in settled[1:]:
        whole = whole.unionByName(part)
    return whole.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias("id"),
        "source",
        "text_hash",
        "rows",
        "size",
        "source_size",
        "target",
        (F.floor("times") + F.col("copies")).cast("int").alias("copies"),
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` in the proportions of ``planned_copies``: rows left out, taken once, or repeated."""
    plan = planned_copies(docs, id_col, text_col, source_col, **options).where("copies > 0")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("row_id"),
        F.col(source_col).cast("string").alias("row_source"),
        F.xxhash64(text_col).alias("row_hash"),
    )
    same = (
        F.col("row_id").eqNullSafe(F.col("id"))
        & F.col("row_source").eqNullSafe(F.col("source"))
        & (F.col("row_hash") == F.col("text_hash"))
    )
    taken = rows.join(plan.select("id", "source", "text_hash", "copies"), same)
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
