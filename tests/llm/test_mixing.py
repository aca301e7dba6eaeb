"""The mixture meets its targets, repeats itself, and repeats no document too often."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from baristat.llm import mixing

SCHEMA = "doc_id bigint, source string, text string, copies string, size int"


def made_up_rows():
    rows = [(i, ["a", "b", "c", "d", None][min(4, i % 11)], "word " * (1 + i * i % 40), "old", 1) for i in range(1500)]
    rows += [(9000, "tiny", "just three words", "", 1), (9001, "a", None, "", 1), (9002, "b", "", "", 1), (9003, "b", " \n ", "", 1)]
    return rows + [(9004, "c", "the same row again", "", 1)] * 12 + [(None, "a", "without an id", "", 1), (9005, "long", "w " * 30_000, "", 1)]


def expected_targets(sizes, most=3.0):
    """Water filling step by step: fix every source above its limit, share the rest anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, target = {s: i % 3 + 1 for i, s in enumerate(order)}, {}
    while True:
        left = sum(sizes.values()) - sum(target.values())
        free = [s for s in order if s not in target]
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s: most * sizes[s] for s in free if shares[s] > most * sizes[s]}
        if not over:
            return target | shares
        target |= over


@pytest.mark.parametrize("group_rows", [5000, 20])
def test_targets_are_met(spark, group_rows):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.planned_copies(docs, group_rows=group_rows).collect()
    sizes, longest, taken = Counter(), Counter(), Counter()
    for _, source, text, *_ in rows:
        words = len((text or "").split())
        sizes[source] += words
        longest[source] = max(longest[source], words)
    targets = expected_targets(sizes)
    for r in plan:
        taken[r["source"]] += r["size"] * r["copies"] * r["rows"]
        assert 0 <= r["copies"] <= 3 and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    assert sum(r["rows"] for r in plan) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= max(longest[s], 48) for s in sizes)
    again = mixing.planned_copies(docs.repartition(5), group_rows=group_rows).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))


def test_documents_of_every_size_keep_their_chance():
    """Seven documents of each of three sizes, each with a chance of 0.3."""
    rng, taken = np.random.default_rng(1), np.zeros(21)
    for _ in range(3000):
        group = pd.DataFrame({"size": np.repeat([10, 20, 40], 7), "rows": 1, "chance": 0.3, "draw": rng.random(21), "turn": rng.random(21)})
        taken += mixing._settle_all(group).sort_index()["copies"].to_numpy()
    assert np.abs(taken.reshape(3, 7).mean(axis=1) / 3000 - 0.3).max() < 0.04


def test_small_documents_make_up_for_a_large_one():
    group = pd.DataFrame({"size": [900] + [10] * 100, "rows": 1, "chance": 0.5, "draw": 0.4, "turn": np.linspace(0, 1, 101)})
    settled = mixing._settle_all(group)
    assert abs((settled["copies"] * settled["size"]).sum() - 950) <= 10


def test_documents_are_repeated_as_planned(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    planned = defaultdict(int)
    for r in mixing.planned_copies(docs).collect():
        planned[r["id"], r["source"], r["size"]] += r["copies"] * r["rows"]
    got = Counter((r["doc_id"], r["source"], len((r["text"] or "").split())) for r in mixed.collect())
    assert got == Counter({k: v for k, v in planned.items() if v})


def test_empty_tables_and_tables_without_words(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, "a", None, "", 0), (2, None, "", "", 0)], SCHEMA)
    assert {r["target"] for r in mixing.planned_copies(blank).collect()} == {0.0}
