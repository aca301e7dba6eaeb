"""Each stage of the corpus pipeline over the sample documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from baristat.llm import bpe, jobs, simhash


def test_stages(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    stages, columns = dict(corpus_pipeline.STAGES), docs.columns
    assert len(stages) == 5
    kept = stages["toxicity"](spark, docs, sample_dir)
    assert kept.columns == columns and 0.8 * docs.count() < kept.count() <= docs.count()
    shorter = stages["line dedup"](spark, docs, sample_dir)
    assert shorter.schema == docs.schema and shorter.count() == docs.count()
    alone = stages["near-duplicates"](spark, docs, sample_dir)
    groups = simhash.fingerprint_groups(docs).select("component").distinct().count()
    assert alone.columns == columns and alone.count() == groups < docs.count()
    assert stages["source mixture"](spark, docs, sample_dir).columns == columns


def test_shared_line_survives_near_duplicates(spark, sample_dir):
    """Documents 1 and 4 are near copies; 4 is the last to hold the line that it shares with 2 and 3."""
    line = "this line stands in four documents"
    body = lambda name: " ".join(f"{name}{i}" for i in range(2000))
    rows = [(1, f"{body('a')}\n{line}"), (2, f"{body('b')}\n{line}"), (3, f"{body('c')}\n{line}"), (4, f"{body('a')}\n{line}\nend")]
    docs, stages = spark.createDataFrame(rows, "doc_id bigint, text string"), dict(corpus_pipeline.STAGES)
    kept = stages["near-duplicates"](spark, stages["line dedup"](spark, docs, sample_dir), sample_dir).collect()
    assert len(kept) == 3
    assert [r["doc_id"] for r in kept if line in r["text"]] == [4]


def test_run(spark, sample_dir):
    encoded = corpus_pipeline.run(spark, sample_dir)
    assert encoded.columns == ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert encoded.count() > 0
    decoded = F.sha2(bpe.bpe_text(spark, F.col("ids"), jobs.ENCODING_TOKENIZER).cast("binary"), 256)
    right = (F.size("ids") == F.col("n_tokens")) & (decoded == F.col("decoded_sha256"))
    assert encoded.where(~F.coalesce(right, F.lit(False))).isEmpty()


def test_empty_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sample_dir).count() == 0


def test_stages_leave_columns_with_the_names_of_results_alone(spark, sample_dir):
    mine = {name: F.lit(f"my {name}") for name in ("score", "predicted", "n_lines", "n_dropped")}
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumns(mine)
    for stage in (corpus_pipeline.without_toxic, corpus_pipeline.without_repeated_lines):
        kept = stage(spark, docs, sample_dir)
        assert kept.columns == docs.columns
        assert [tuple(r) for r in kept.select(*mine).distinct().collect()] == [tuple(f"my {name}" for name in mine)]
