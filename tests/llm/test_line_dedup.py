"""Repeated lines against a count of every line in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from baristat.llm import line_dedup

SCHEMA = "doc_id bigint, key string, text string, n_dropped string"
SPACE = " \t\n\x0b\x0c\r"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def brute_force(rows, min_chars=20, min_docs=3):
    keys = [[line.strip(SPACE).translate(UPPER) for line in (text or "").split("\n")] for _, text in rows]
    holders = defaultdict(list)
    for (doc, _), lines in zip(rows, keys):
        for key in set(lines):
            holders[key].append(doc)
    out = []
    for (doc, text), lines in zip(rows, keys):
        kept = []
        for line, key in zip((text or "").split("\n"), lines):
            known = [d for d in holders[key] if d is not None]
            gone = len(key) >= min_chars and len(holders[key]) >= min_docs and known and doc != max(known)
            kept += [] if gone else [line]
        n_dropped = len(lines) - len(kept)
        out.append((doc, "\n".join(kept) if n_dropped or text is not None else None, len(lines), n_dropped))
    return Counter(out)


def made_up_rows():
    rng = random.Random(5)
    shared = [f"{c} footer line that many pages share, number {i}" for i, c in enumerate("äbcdefgh")] + ["short", "", "É" * 20, "é" * 19]
    rows = []
    for i in range(150):
        lines = [rng.choice(shared) for _ in range(rng.randrange(6))] + [f"a line that only document {i} holds {j}" for j in range(3)]
        rng.shuffle(lines)
        rows.append((i, "\n".join(rng.choice(["", " ", "\t\r"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) + rng.choice(["", "\x0b "]) for x in lines)))
    long = "\n".join([shared[0]] * 3000 + [f"line {i} of a very long document" for i in range(30_000)])
    return rows + [rows[3], rows[3], (200, None), (201, ""), (202, "\n\n"), (203, long), (None, shared[1]), (None, None), (3, shared[2])]


@pytest.mark.parametrize("filter_bits", [2**30, 2**10])
def test_equals_brute_force(spark, monkeypatch, filter_bits):
    """A filter far too small only sends more lines to the exact count."""
    monkeypatch.setattr(line_dedup, "LEAST_FILTER_BITS", min(filter_bits, line_dedup.LEAST_FILTER_BITS))
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, "k", t, "old") for i, t in rows], SCHEMA)
    out = line_dedup.drop_repeated_lines(docs, most_filter_bits=filter_bits)
    assert out.columns == ["doc_id", "key", "text", "n_lines", "n_dropped"]
    assert Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()) == brute_force(rows)


def test_lines_without_any_id_stay_and_empty_tables_stay_empty(spark):
    line = "a line that four documents without ids share"
    docs = spark.createDataFrame([(None, "", line, "")] * 4, SCHEMA)
    assert {tuple(r) for r in line_dedup.drop_repeated_lines(docs).select("text", "n_dropped").collect()} == {(line, 0)}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
