"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, works on the whole table and
returns one row per document (per query and neighbour for the vector search).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from baristat.llm import (
    bpe, fingerprints, hamming_search, infilling, language, line_dedup, minhash, mixing, sharding, simhash, token_counts, toxicity,
)

SHARDS = 24
TOKEN_LIMIT = 2048
NEIGHBOURS = 10
COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _id_remainder(divisor: int) -> Column:
    """A stable split of the documents: the CRC-32 of the id's digits modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors, as 64-bit codes, of every vector whose id is divisible by 20."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return hamming_search.nearest_codes(rows, rows.where("vec_id % 20 = 0"), NEIGHBOURS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 equally large shards that hold the sources in proportion."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    sharded = sharding.interleaved_shards(docs, SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, those dropped as repeated elsewhere, and a digest of the text kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_id_remainder(3) == 1, F.lit(False))
    network = language.train_on(docs.where(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), language.language_of(network, F.col("text")).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = _table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(spark, F.col("text"), COUNTING_TOKENIZER).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture by source weights takes."""
    plan = mixing.planned_copies(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return plan.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
        F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")).alias("row"),
    ).drop("row")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_id_remainder(5) == 0, F.lit(False))
    score = toxicity.toxicity_scorer(docs.where(~held_out), _table(spark, folder, "labels"))
    return score(docs.withColumn("held_out", held_out)).select("doc_id", "held_out", "score", "predicted")


def token_ids(docs: DataFrame) -> DataFrame:
    """Token ids of every text, their number, and digests of them and of the text they decode to."""
    both = bpe.bpe_round_trip(docs.sparkSession, F.col("text"), ENCODING_TOKENIZER)
    return docs.select("doc_id", both.alias("both")).select("doc_id", "both.ids", "both.decoded").select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def token_digests(docs: DataFrame) -> DataFrame:
    """``token_ids`` without the ids themselves."""
    return token_ids(docs).drop("ids")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return token_digests(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    prints = fingerprints.edited_fingerprints(
        _table(spark, folder, "documents").select("doc_id", "text"),
        n_chars=F.char_length("text").cast("bigint"),
        edited_sha256=_sha256(F.col("edited_text")),
    )
    return prints.withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id that links of 4 bits or fewer lead to."""
    groups = simhash.fingerprint_groups(_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut and rearranged, with digests of the result and of the text restored from it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = infilling.fill_in_middle(docs)
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        _sha256(F.col("infilled")).alias("output_sha256"),
        _sha256(infilling.restored(F.col("infilled"), F.col("form"))).alias("restored_sha256"),
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of 4-word runs and the smallest id of those with 80 % of runs in common."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    groups = minhash.near_duplicate_components(docs, n_words=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.col("n_runs").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
