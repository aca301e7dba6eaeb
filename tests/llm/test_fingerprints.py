"""Fingerprints against edited texts and similarities worked out in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from baristat.llm import fingerprints

SCHEMA = "doc_id bigint, text string, bucket string, own string"


def similarity(one, other):
    a, b = (Counter(w for w in re.split(r"[\x20\x09-\x0D]+", t) if w) for t in (one, other))
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def check(spark, rows, samples):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    prints = fingerprints.edited_fingerprints(docs, samples=samples, n_chars=F.char_length("text"))
    edits = fingerprints.edited_texts(docs).where("not guest").select("id", "edited_text")
    got = {r["id"]: r for r in prints.join(edits, "id").collect()}
    assert len(got) == len(rows)
    ordered, errors, by_text = sorted((i, t or "") for i, t in rows), [], defaultdict(set)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        row, quarter = got[i], len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert (row["n_chars"], row["edited_text"]) == (len(text), edited)
        by_text[text].add(row["fingerprint"])
        by_text[edited].add(row["edited_fingerprint"])
        errors += [row["near_edited"] - similarity(text, edited), row["near_next"] - similarity(text, after)]
    assert all(len(prints) == 1 for prints in by_text.values())
    return errors


def test_likeness_is_close_to_similarity(spark):
    """Every ten documents have words of their own, so their errors are independent."""
    rows = [(i * 3, " ".join(f"{i // 10}w{(i * j * j + j) % 60}" for j in range(5 + i % 50))) for i in range(240)]
    errors = check(spark, rows, samples=128)
    assert max(map(abs, errors)) < 0.22 and abs(sum(errors) / len(errors)) < 0.02


def test_odd_texts(spark):
    long = "many words in a very long text " * 20_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "äöü"), (5, "one"), (6, "one"), (7, long), (-8, "👩‍👧 x y z 👩‍👧 x"), (9, "a b\x0bc d  e\x0cf"), (10, long)]
    errors = check(spark, rows, samples=32)
    assert max(map(abs, errors)) < 0.5


def test_one_row_repeated_ids_and_none(spark):
    one = spark.createDataFrame([(1, "abcd efgh", "", "")], SCHEMA)
    assert fingerprints.edited_texts(one).where("not guest").first()["edited_text"] == "abcd efab"
    again = spark.createDataFrame([(1, "a b", "", "")] * 3 + [(None, "c d", "", "")] * 2 + [(None, None, "", "")], SCHEMA)
    assert fingerprints.edited_fingerprints(again).count() == 6
    assert fingerprints.edited_fingerprints(one.limit(0)).count() == 0
