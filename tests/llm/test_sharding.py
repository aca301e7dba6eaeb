"""Shards are equally large and hold every source in proportion."""

from __future__ import annotations

from collections import Counter

import pytest

from baristat.llm import sharding

SCHEMA = "doc_id bigint, source string, bucket int, Shard string, text string"


def made_up_rows():
    rows = [(i, "web" if i % 3 else ("book" if i % 2 else None), i, "old", "x" * (i % 5)) for i in range(400)]
    return rows + [(7, "web", 7, "old", None)] * 20 + [(None, "", None, None, "é" * 10_000), (None, "", None, None, "")]


@pytest.mark.parametrize("n_shards, rows_per_bucket", [(1, 50_000), (24, 40), (7, 11), (600, 50)])
def test_every_row_has_one_slot(spark, n_shards, rows_per_bucket):
    rows = made_up_rows()
    out = sharding.interleaved_shards(spark.createDataFrame(rows, SCHEMA), n_shards, rows_per_bucket=rows_per_bucket)
    assert out.columns == ["doc_id", "source", "bucket", "text", "shard", "slot"]
    got = out.collect()
    assert Counter((r["doc_id"], r["source"], r["text"]) for r in got) == Counter((r[0], r[1], r[4]) for r in rows)
    sizes = Counter(r["shard"] for r in got)
    assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(n_shards)) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(size))
    if n_shards == 24:
        for source in ("web", "book", None):
            held = Counter(r["shard"] for r in got if r["source"] == source)
            share = sum(held.values()) / len(rows)
            assert all(abs(held[s] - share * sizes[s]) <= 2 for s in sizes)


def test_reruns_agree_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    once, again = (
        sorted(map(str, sharding.interleaved_shards(d, 5, rows_per_bucket=50).collect())) for d in (docs, docs.repartition(3))
    )
    assert once == again
    assert sharding.interleaved_shards(docs.limit(0), 5).count() == 0
