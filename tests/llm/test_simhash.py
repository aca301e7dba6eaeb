"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from baristat.llm import simhash
from baristat.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, root string, component string"


def plain_fingerprint(text, n_words=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n_words]) for i in range(max(1, len(words) - n_words + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    """The smallest node that each node is connected to."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= (root[a], root[b]) != (least, least)
            root[a] = root[b] = least
    return root


def made_up_rows():
    rng = random.Random(11)
    words = [f"Word{i}" for i in range(300)]
    rows = []
    for i in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 300]))]
        for j in range(rng.randrange(1, 5)):
            copy = list(base)
            for _ in range(j):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((i * 10 + j, " ".join(copy)))
    rng.shuffle(rows)
    return rows + [(900, None), (901, ""), (902, "\n \t"), (903, rows[0][1].upper()), (903, rows[0][1]), (904, "x y " * 50_000), (905, "one")]


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    got = simhash.fingerprint_groups(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = {(i, plain_fingerprint(t)) for i, t in rows}
    assert {(r["id"], r["print"] % 2**64) for r in got} == prints
    near = [(a, b) for (a, x), (b, y) in combinations(sorted(prints), 2) if (x ^ y).bit_count() <= 4]
    expected = groups({i for i, _ in rows}, near)
    assert {(r["id"], r["component"]) for r in got} == set(expected.items())


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
@pytest.mark.parametrize("bucket_rows", [4096, 1])
def test_links_reach_all_near_values(spark, radius, bucket_rows):
    """With ``bucket_rows`` 1 every bucket is solved by its midpoints."""
    rng = random.Random(radius)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for _ in range(rng.randrange(1, 6)):
                value ^= 1 << rng.randrange(64)
    signed = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print bigint"), radius, bucket_rows)
    found = [tuple(r) for r in links.collect()]
    apart = lambda a, b: ((a ^ b) % 2**64).bit_count()
    assert all(apart(a, b) <= radius for a, b in found)
    near = [(a, b) for a, b in combinations(signed, 2) if apart(a, b) <= radius]
    assert groups(signed, found) == groups(signed, near)


def test_masks_cover_every_set_of_positions():
    masks = [int(m) % 2**64 for m in simhash.covering_masks(2)]
    for at in combinations(range(64), 2):
        bits = sum(1 << b for b in at)
        assert any(mask & bits == 0 for mask in masks)


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    components = {r["component"] for r in simhash.fingerprint_groups(docs).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(components)
    without_ids = spark.createDataFrame([(None, "same text", "", "")] * 3 + [(None, "another one", "", "")], SCHEMA)
    assert simhash.drop_near_duplicates(without_ids).count() == 2
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 450)] + [(7, 7), (7, 8), (8, 7)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    frame = spark.createDataFrame(links + [(None, 3), (3, None)], "a bigint, b bigint")
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {tuple(r) for r in connected_components(frame).collect()} == set(groups(nodes, [x for x in links if x[0] != x[1]]).items())
    assert connected_components(frame.limit(0)).count() == 0
