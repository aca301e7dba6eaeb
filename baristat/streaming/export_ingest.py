"""Continuous loading of register export files with validation and quarantine.

Export lines stream in from landing files. Each line is loaded once: streaming
deduplication on (source_file, line_no) drops a re-sent line, also when it
arrives in a later file. The remaining lines are checked with the same rules as
the batch loader; every micro-batch writes its valid rows to the curated table
and its invalid lines, with the first rule they break, to the quarantine. Both
writes replace only that micro-batch's own partition, so a micro-batch that is
run again after a failure replaces its earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from baristat.schema import TRANSACTION_COLUMNS
from baristat.session import state_on_disk
from baristat.sources.pos_export import LINE_KEY, validate_export_lines

BATCH = "load_batch"


def _write_batch_partition(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def start_export_ingest(
    spark: SparkSession,
    lines: DataFrame,
    curated_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading a stream of raw export lines into the curated table and the quarantine.

    Lines without a number cannot be told from each other and are all loaded.
    """
    numbered = F.col("line_no").isNotNull()
    unique_lines = lines.where(numbered).dropDuplicates(LINE_KEY).union(lines.where(~numbered))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_export_lines(batch).withColumn(BATCH, F.lit(batch_id)).persist()
        try:
            valid = checked.where(F.col("reason").isNull()).select(
                *LINE_KEY, *TRANSACTION_COLUMNS, BATCH
            )
            invalid = checked.where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason", BATCH)
            _write_batch_partition(valid, curated_path)
            _write_batch_partition(invalid, quarantine_path)
        finally:
            checked.unpersist()

    writer = unique_lines.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.start()


def read_curated(spark: SparkSession, curated_path: str) -> DataFrame:
    """The curated export rows loaded so far."""
    return spark.read.parquet(curated_path).select(*LINE_KEY, *TRANSACTION_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined export lines loaded so far, with their reasons."""
    return spark.read.parquet(quarantine_path).select(*LINE_KEY, "reason")
