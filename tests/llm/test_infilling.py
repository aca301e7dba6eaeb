"""Texts cut and rearranged, against plain string slicing and exact restoration."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from baristat.llm import infilling

SCHEMA = "doc_id bigint, text string, form string, extra map<string,int>"
ODD_TEXTS = [None, "", "x", "\r\n", "naïve 𝒳 🦜́\n", "a <M> b", "$1 \\Q {3}+ $", "long 🦜 " * 30_000, " \n\t", "<", "<P", "S>"]


def plain_cut(doc_id, text, seed=1):
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", len(text), None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", len(text), a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(text), a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_plain_slicing_and_texts_come_back(spark):
    rows = [(i, ODD_TEXTS[i % len(ODD_TEXTS)], "old", {"a": 1}) for i in range(120)] + [(None, "no id", "old", None), (5, "same id", "old", None)]
    cut = infilling.fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    assert cut.columns == ["doc_id", "text", "extra", "infilled", "form", "n_units", "prefix_units", "middle_units"]
    found = cut.withColumn("back", infilling.restored(F.col("infilled"), F.col("form"))).collect()
    assert len(found) == len(rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r["form"], r["n_units"], r["prefix_units"], r["middle_units"], r["infilled"]) == plain_cut(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")


def test_units_can_be_words_and_markers_a_vocabulary_s(spark):
    markers = infilling.Markers("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    docs = spark.createDataFrame([(i, "one two  three\nfour " * 400) for i in range(20)], "doc_id int, text string")
    cut = infilling.fill_in_middle(docs, markers=markers, unit=r"\S+\s*", plain_percent=0)
    for r in cut.withColumn("back", infilling.restored(F.col("infilled"), F.col("form"), markers)).collect():
        assert r["n_units"] == 1600 and r["back"] == r["text"]
        middle = r["infilled"].split(markers.middle)[1]
        assert len(middle.split()) == r["middle_units"] and (not middle or middle[-1].isspace())


def test_empty_table_and_ambiguous_markers(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert infilling.fill_in_middle(docs).count() == 0
    for markers in (("aba", "b", "c"), ("<P", "P>", "M"), ("x", "x", "y"), ("", "b", "c")):
        with pytest.raises(ValueError):
            infilling.fill_in_middle(docs, markers=infilling.Markers(*markers))


def test_cutting_needs_no_shuffle_and_no_python(spark):
    plan = infilling.fill_in_middle(spark.createDataFrame([(1, "text")], "doc_id int, text string"))._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
