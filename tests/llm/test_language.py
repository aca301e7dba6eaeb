"""Languages of documents that the network has not learned from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from baristat.llm import jobs, language


def test_held_out_accuracy(spark, sample_dir):
    found = jobs.document_languages(spark, sample_dir.replace("sf0.001", "sf0.01"))
    truth = spark.read.parquet(sample_dir.replace("sf0.001", "sf0.01") + "/documents.parquet").select("doc_id", "lang").dropDuplicates(["doc_id"])
    held = found.where("held_out and lang_pred <> 'und'").join(truth.where("lang is not null"), "doc_id")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[1] > 100 and right[0] > 0.95
    assert found.where("score not between 0 and 1 or score is null").isEmpty()


def test_odd_texts(spark):
    made_up = [("the cat sat on the mat and looked at the dog", "en"), ("die Katze sitzt auf der Matte und sieht den Hund", "de")] * 20
    docs = spark.createDataFrame([(t, l, "x") for t, l in made_up] + [(None, "en", ""), ("", "de", ""), ("12", None, "")], "text string, lang string, score string")
    network = language.train_on(docs)
    assert network.languages == ["de", "en"]
    texts = [None, "", " 12 !", "the dog", "der Hund und die Matte " * 20_000, "ж"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r["found"] for r in rows.select("i", language.language_of(network, F.col("text")).alias("found")).orderBy("i").collect()]
    assert [tuple(g) for g in got[:3]] == [("und", 0.0)] * 3
    assert (got[3]["lang"], got[4]["lang"]) == ("en", "de") and got[5]["lang"] in ("de", "en")


def test_copies_do_not_fill_the_sample(spark):
    docs = spark.createDataFrame([("the cat sat on the mat", "en"), ("die Katze sitzt auf der Matte", "de")] * 20, "text string, lang string")
    assert language.train_on(docs, max_docs=4).languages == ["de", "en"]


def test_no_labels(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    network = language.train_on(docs)
    assert network is None and language.train_on(docs.limit(0)) is None
    assert tuple(docs.select(language.language_of(network, F.col("text")).alias("f")).first()["f"]) == ("und", 0.0)


def test_windows_cover_every_byte():
    text = "ä" * 1000
    assert language.to_windows(text).size >= 2000
    assert bytes(language.to_windows(text).ravel()[:2000]).decode() == text
    assert np.count_nonzero(language.to_windows("")) == 0
