"""Toxicity scores of documents whose labels were not learned."""

from __future__ import annotations

import numpy as np
import pytest

from baristat.llm import jobs, toxicity

#: Texts made up for the test.
RUDE = ["You are a stupid idiot and a pathetic loser!!!", "SHUT UP you w0rthless clown, nobody likes you"]
KIND = ["The train leaves at nine and arrives before noon.", "Your letter about the garden made me happy, thank you."]


def test_held_out_ranking(spark, sample_dir):
    folder = sample_dir.replace("sf0.001", "sf0.1")
    scored = jobs.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "toxic", "predicted").toPandas()
    toxic, clean = (rows.loc[rows["toxic"] == t, "score"].to_numpy() for t in (1, 0))
    above = np.mean((toxic[:, None] > clean) + 0.5 * (toxic[:, None] == clean))
    assert above > 0.9
    assert rows.loc[rows["toxic"] == 0, "predicted"].mean() < 0.05


def test_odd_rows(spark):
    texts = [(i, (RUDE if i % 2 else KIND)[i // 2 % 2] + f" {i}", "x") for i in range(200)]
    odd = [(900, None, ""), (901, "", ""), (None, RUDE[0], ""), (902, KIND[0] * 5000, ""), (903, RUDE[0], ""), (903, RUDE[0], "")]
    docs = spark.createDataFrame(texts + odd, "doc_id bigint, text string, Score string")
    labels = spark.createDataFrame([(i, i % 2, "t") for i in range(200)] + [(3, 1, ""), (None, 1, ""), (5, None, ""), (7777, 0, "")], "doc_id bigint, toxic int, text string")
    out = toxicity.toxicity_scorer(docs, labels)(docs)
    assert out.columns == ["doc_id", "text", "score", "predicted"]
    rows = out.collect()
    assert len(rows) == len(texts) + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert all(r["predicted"] == (r["text"] or "").startswith(tuple(RUDE)) for r in rows)


@pytest.mark.parametrize("label, expected", [(None, 0.0), (0, 0.0), (1, 1.0)])
def test_labels_of_one_kind_or_none(spark, label, expected):
    docs = spark.createDataFrame([(i, KIND[0]) for i in range(30)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, label) for i in range(30)], "doc_id bigint, toxic int")
    score = toxicity.toxicity_scorer(docs, labels)
    assert {r["score"] for r in score(docs).collect()} == {expected}
    assert score(docs.limit(0)).count() == 0
