"""Near-duplicate groups by shared word runs, against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

from baristat.llm import minhash
from tests.llm.test_simhash import groups

SCHEMA = "doc_id bigint, text string, component string, id string"


def plain_set(text, n_words):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n_words]) for i in range(max(1, len(words) - n_words + 1))} if words else set()


def made_up_rows():
    """Texts in groups of copies with some words changed, short ones, and odd ones."""
    rng = random.Random(5)
    words = [f"Word{i}" for i in range(2000)]
    rows = []
    for group, size in enumerate([1] * 20 + [2] * 10 + [6] * 5 + [60]):
        base = [rng.choice(words) for _ in range(rng.choice([2, 5, 40, 200]) if size < 60 else 150)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    rng.shuffle(rows)
    odd = [(2000, None), (2001, ""), (2002, "\n \t"), (2003, rows[0][1].upper()), (2003, rows[0][1]), (2004, "x y z " * 50_000), (2005, "z x y " * 9)]
    return rows + odd


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    found = minhash.near_duplicate_components(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), n_words=4).collect()
    sets = [(i, plain_set(t, 4)) for i, t in rows]
    near = [(a, b) for (a, x), (b, y) in combinations(sets, 2) if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    expected = groups({i for i, _ in rows}, near)
    assert sorted((r["id"], r["n_runs"], r["component"]) for r in found) == sorted((i, len(s), expected[i]) for i, s in sets)


def edited_copies(size):
    """A made-up text and ``size`` copies that each differ from it in other places."""
    rng = random.Random(8)
    base = [f"word{rng.randrange(10**6)}" for _ in range(160)]
    copies = []
    for i in range(size):
        copy = list(base)
        for place in rng.sample(range(4, 150), 4):
            copy[place] = f"edit{i}at{place}"
        copies.append(" ".join(copy))
    return [*copies[: size // 2], " ".join(base), *copies[size // 2 :]]


def test_copies_join_through_the_text_they_were_edited_from(spark):
    texts = edited_copies(1500)
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    found = minhash.near_duplicate_components(docs, n_words=4).collect()
    assert [r["id"] for r in found if r["component"] != 0] == []


def test_pairs_left_apart_are_compared_on_request(spark):
    """Links found without any star, by comparing the members of each bucket."""
    sets = {1: range(10), 2: range(1, 11), 3: range(2, 12), 4: range(50, 60)}
    members = spark.createDataFrame([(7, node, 4, node) for node in sets], "key bigint, node bigint, met bigint, root bigint")
    pairs = minhash._pairs_apart(members)
    assert sorted((r["node"], r["centre"]) for r in pairs.collect()) == list(combinations(sets, 2))
    runs = spark.createDataFrame([(node, list(of)) for node, of in sets.items()], "node bigint, runs array<bigint>")
    roots = minhash.similar_roots(members.drop("root"), runs, 80, every_pair=True)
    assert sorted((r["node"], r["root"]) for r in roots.collect()) == [(1, 1), (2, 1), (3, 1), (4, 4)]


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "the same text", "", ""), (None, "the same text", "", ""), (4, "the same  TEXT", "", ""), (None, None, "", "")], SCHEMA)
    found = minhash.near_duplicate_components(docs).collect()
    assert sorted((str(r["id"]), r["n_runs"], str(r["component"])) for r in found) == [
        ("4", 1, "4"), ("None", 0, "None"), ("None", 1, "4"), ("None", 1, "4"),
    ]
    assert minhash.near_duplicate_components(docs.limit(0)).count() == 0


def test_equal_bins_estimate_similarity_of_small_and_large_sets():
    rng = np.random.default_rng(3)
    for shared, extra in ((4, 1), (30, 10), (3000, 1500)):
        equal = []
        for _ in range(60):
            runs = rng.integers(0, 2**63, shared + extra, np.uint64)
            equal.append((minhash.signature(runs) == minhash.signature(runs[:shared])).mean())
        assert abs(np.mean(equal) - shared / (shared + extra)) < 0.04
