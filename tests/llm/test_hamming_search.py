"""Nearest binary codes against a comparison of every query with every row."""

from __future__ import annotations

import numpy as np
import pytest

from baristat.llm import hamming_search

SCHEMA = "vec_id bigint, embedding array<float>, code string, distance int"


def brute_force(spark, vectors, queries, k):
    frame = spark.createDataFrame([(i, v, None, None) for i, v in vectors], SCHEMA)
    coded = frame.select("vec_id", hamming_search.binary_codes(frame["embedding"]).alias("c")).collect()
    codes = {(r["vec_id"], r["c"]) for r in coded if r["c"] is not None and r["vec_id"] is not None}
    found = set()
    for query, code in codes:
        if query in queries:
            apart = sorted((((code ^ other) % 2**64).bit_count(), i) for i, other in codes if i != query)
            found |= {(query, rank, i, distance) for rank, (distance, i) in enumerate(apart[:k], 1)}
    return found


@pytest.mark.parametrize("k", [1, 7])
def test_equals_brute_force_with_ties_and_odd_rows(spark, k):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    vectors = [(i, (centres[i % 6] + rng.normal(size=12) * (i % 4) / 6).tolist()) for i in range(160)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(30)]
    vectors += [(5, vectors[5][1]), (2000, None), (2001, []), (2002, [float("nan")] * 12), (None, vectors[1][1]), (2003, [0.0] * 12)]
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA)
    got = hamming_search.nearest_codes(rows, rows.where("vec_id % 5 = 0"), k).collect()
    queries = {i for i, _ in vectors if i is not None and i % 5 == 0}
    assert {tuple(r) for r in got} == brute_force(spark, vectors, queries, k)
    assert len(got) == len({tuple(r) for r in got})


def test_few_and_no_rows(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], "", 0), (1, [1.0, -2.0], "", 0)], SCHEMA)
    assert hamming_search.nearest_codes(two, two, 10).count() == 2
    none = two.limit(0)
    assert hamming_search.nearest_codes(none, none, 10).count() == 0
    assert hamming_search.nearest_codes(none, two, 10).count() == 0
