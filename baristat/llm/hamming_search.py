"""Exact nearest neighbours of binary codes by multi-index hashing.

Vectors become binary codes: one bit for the side of each of ``BITS`` random
planes they lie on. Every code is indexed by each of its segments. A search looks up
the query's segments, then all segment values one bit away, two bits away, and so
on. A code whose segments all differ from the query's in more than r bits is
more than segments * (r + 1) - 1 bits away in all, so once the k-th verified
neighbour is within that distance, no other row can replace it and the query is
done. Only unfinished queries go on to the next radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from baristat.session import checkpointed

BITS = 64
SEGMENT_BITS = 16
SEGMENTS = BITS // SEGMENT_BITS
#: Codes that give each query a first bound for the distance of its neighbours.
SAMPLE_CODES = 4096


def binary_codes(vectors: Column, seed: int = 42) -> Column:
    """Each vector's code as a signed 64-bit number; null for null or empty vectors.

    Missing and undefined numbers in a vector count as 0.
    """

    @F.pandas_udf("bigint")
    def encode(values: pd.Series) -> pd.Series:
        codes = np.full(len(values), None, object)
        planes: dict[int, np.ndarray] = {}
        for i, vector in enumerate(values):
            if vector is not None and len(vector):
                at = np.nan_to_num(np.asarray(vector, float))
                if len(at) not in planes:
                    planes[len(at)] = np.random.default_rng(seed).normal(size=(BITS, len(at)))
                codes[i] = int(np.packbits(planes[len(at)] @ at > 0).view("<i8")[0])
        return pd.Series(codes, dtype="Int64")

    return encode(vectors)


def _segment(code: Column, segment: int) -> Column:
    return F.shiftrightunsigned(code, segment * SEGMENT_BITS).bitwiseAND(F.lit(2**SEGMENT_BITS - 1)).cast("int")


def _probes(known: list[np.ndarray], radius: int):
    """The indexed segment values exactly ``radius`` bits from each query's."""

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for query in (query for frame in frames for query in frame["query"]):
            parts = np.array([query], np.int64).view("<u2").astype(np.int32)
            values = [k[np.bitwise_count(k ^ part) == radius] for k, part in zip(known, parts)]
            segments = np.repeat(np.arange(SEGMENTS, dtype=np.int32), [len(v) for v in values])
            yield pd.DataFrame({"query": np.full(len(segments), query), "segment": segments, "value": np.concatenate(values)})

    return probe


def _with_bounds(queries: DataFrame, codes: DataFrame, wanted: int) -> DataFrame:
    """``query`` and ``bound``: no neighbour is further away than the ``wanted``-th of a sample of codes."""
    sample = np.array([r["code"] for r in codes.select("code").orderBy(F.xxhash64("code")).limit(SAMPLE_CODES).collect()], np.int64)

    def bound(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bounds = [np.partition(np.bitwise_count((sample ^ query).view(np.uint64)), wanted - 1)[wanted - 1] for query in frame["query"]]
            yield pd.DataFrame({"query": frame["query"], "bound": np.array(bounds, np.int32)})

    if not 0 < wanted <= len(sample):
        return queries.withColumn("bound", F.lit(BITS))
    return queries.mapInPandas(bound, "query bigint, bound int")


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query by Hamming distance, ties by the smaller id.

    Returns ``query_id``, ``rank`` from 1, ``neighbour_id`` and ``distance``. A
    query is no neighbour of itself (of its own id). Rows without an id or a
    vector are left out on both sides, and repeated ids count once for each
    different code. Fewer than ``k`` other rows give fewer neighbours, none give
    an empty table. Other columns are not read.

    Rows with the same code are found together, and only the ``k`` + 1 smallest
    of their ids can ever be neighbours, so a code shared by many rows costs no
    more than others.
    """

    def coded(frame: DataFrame) -> DataFrame:
        found = frame.select(F.col(id_col).alias("id"), binary_codes(F.col(vector_col)).alias("code"))
        return checkpointed(found.where("id is not null and code is not null").distinct())

    asked, stored = coded(queries), coded(rows)
    wanted = min(k + 1, stored.count())
    least = Window.partitionBy("code").orderBy("id")
    first_ids = stored.withColumn("n", F.row_number().over(least)).where(F.col("n") <= k + 1)
    codes = first_ids.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    segments = F.array(*(_segment(F.col("code"), i) for i in range(SEGMENTS)))
    index = checkpointed(codes.select("code", "ids", F.posexplode(segments).alias("segment", "value")))
    # At most SEGMENTS * 2**16 numbers, however many rows there are.
    values = index.select("segment", "value").distinct().toPandas()
    known = [values.loc[values["segment"] == i, "value"].to_numpy(np.int32) for i in range(SEGMENTS)]

    open_queries = checkpointed(_with_bounds(asked.select(F.col("code").alias("query")).distinct(), codes, wanted))
    best = open_queries.limit(0).select("query", F.lit(0).alias("distance"), F.lit(None).cast(stored.schema["id"].dataType).alias("id"))
    done = []
    nearest = Window.partitionBy("query").orderBy("distance", "id")
    for radius in range(SEGMENT_BITS + 1):
        probes = open_queries.select("query").mapInPandas(_probes(known, radius), "query bigint, segment int, value int")
        differing = F.col("query").bitwiseXOR(F.col("code"))
        apart = F.array(*(F.bit_count(_segment(differing, i)) for i in range(SEGMENTS)))
        # Several segments may lead to a row; it counts where the first of its nearest segments does.
        found = (
            probes.join(open_queries, "query")
            .join(index, ["segment", "value"])
            .where(F.bit_count(differing) <= F.col("bound"))
            .withColumn("apart", apart)
            .where((F.array_min("apart") == radius) & (F.array_position("apart", radius) == F.col("segment") + 1))
            .select("query", F.bit_count(differing).alias("distance"), F.explode("ids").alias("id"))
        )
        best = checkpointed(
            best.join(open_queries, "query", "left_semi").union(found)
            .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1).drop("n")
        )
        covered = SEGMENTS * (radius + 1) - 1
        within = F.count_if(F.col("distance") <= covered) >= wanted
        furthest = F.when(F.count("*") >= wanted, F.max("distance"))
        reached = best.groupBy("query").agg(within.alias("finished"), furthest.alias("furthest"))
        finished = reached.where("finished").select("query")
        done.append(best.join(finished, "query", "left_semi"))
        closer = open_queries.join(reached, "query", "left").where("not coalesce(finished, false)")
        open_queries = checkpointed(closer.select("query", F.least("bound", "furthest").alias("bound")))
        if open_queries.isEmpty():
            break
    results = done[0]
    for more in done[1:]:
        results = results.union(more)
    ranked = Window.partitionBy("query_id", "query").orderBy("distance", "neighbour_id")
    return (
        asked.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
        .join(results.withColumnRenamed("id", "neighbour_id"), "query")
        .where("query_id <> neighbour_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "neighbour_id", "distance")
    )
