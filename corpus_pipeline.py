"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
every stage's result as Parquet and reads it again for the next, so a lost
executor never costs more than one stage. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from baristat.llm import jobs, line_dedup, mixing, simhash, toxicity
from baristat.session import run_folder


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all further columns in one, so that no result can take the name of any."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_packed`` was given, with the text as it is now."""
    return packed.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents not predicted to be toxic, by a model learned from the folder's labels."""
    score = toxicity.toxicity_scorer(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _unpacked(score(_packed(docs)).where(F.col("predicted") == 0), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share; one keeps each line."""
    shorter = _unpacked(line_dedup.drop_repeated_lines(_packed(docs)), docs.columns)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return shorter


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by 4 bits or fewer.

    It is the one with the largest id, as that is where a repeated line was left.
    """
    return simhash.drop_near_duplicates(docs, n_words=4, radius=4, keep_largest=True)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents left out, kept or repeated so that each source has its share of words."""
    return mixing.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document taken, with digests to check them and the text they decode to."""
    return jobs.token_ids(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("source mixture", mixed_by_source),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; results lie in a new folder under spark.checkpoint.dir."""
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{results}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
