"""The store-day summary kept current as rows arrive, late rows included.

Two ways to keep it current:

* ``merge_arrivals`` - incremental batch: each run picks up the landing files
  not merged yet (the file stream's checkpoint records which were), sums each
  batch per store and day, and adds the sums into the days they belong to. The
  counts are additive, so a batch only touches its own days.
* ``start_daily_totals_upsert`` - continuous: a streaming aggregation keeps the
  current revenue, units and rows of every store-day in its state, and a second
  one counts distinct transaction ids per store-day after streaming
  deduplication. Each micro-batch replaces the changed store-days in the
  summary tables.

Summary tables are partitioned by ``month_start``, the month of the trading day;
a batch rewrites only the months it touches (late rows reach back days, so
usually one or two months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from baristat.functions.calendar import month_start
from baristat.functions.measures import line_value
from baristat.session import state_on_disk
from baristat.streaming.upsert import PartitionedSummary, add_rows, replace_rows

STORE = "store_location"
DAY = "transaction_date"
MONTH = "month_start"
KEYS = [STORE, DAY]

MERGE_SCHEMA = StructType(
    [
        StructField(STORE, StringType()),
        StructField("total_transactions_per_day", LongType()),
        StructField("units", LongType()),
        StructField("revenue", DecimalType(38, 2)),
        StructField(DAY, DateType()),
        StructField(MONTH, DateType()),
    ]
)

SUMS_SCHEMA = StructType(
    [
        StructField(STORE, StringType()),
        StructField("revenue", DecimalType(38, 2)),
        StructField("units", LongType()),
        StructField("lines", LongType()),
        StructField(DAY, DateType()),
        StructField(MONTH, DateType()),
    ]
)

RECORDS_SCHEMA = StructType(
    [
        StructField(STORE, StringType()),
        StructField("records", LongType()),
        StructField(DAY, DateType()),
        StructField(MONTH, DateType()),
    ]
)


def _store_day_sums(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col(DAY).isNotNull())
        .groupBy(STORE, DAY)
        .agg(
            F.count("transaction_id").alias("total_transactions_per_day"),
            F.sum("transaction_qty").cast("bigint").alias("units"),
            F.sum(line_value()).cast("decimal(38,2)").alias("revenue"),
        )
        .withColumn(MONTH, month_start(F.col(DAY)))
    )


def merge_summary(spark: SparkSession, summary_dir: str) -> PartitionedSummary:
    """The additive store-day summary table of ``merge_arrivals``."""
    return PartitionedSummary(
        spark,
        summary_dir,
        MERGE_SCHEMA,
        MONTH,
        add_rows(KEYS, ["total_transactions_per_day", "units", "revenue"]),
    )


def merge_arrivals(
    spark: SparkSession,
    arrivals: DataFrame,
    summary_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Merge every landing file not merged yet into the store-day summary, then stop.

    ``arrivals`` is a file stream of transaction rows (see
    ``baristat.streaming.sources.transaction_stream``). The run processes what
    has landed (``availableNow``) in batches of files and returns the finished
    query; run it again when more files land.
    """
    summary = merge_summary(spark, summary_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        summary.apply(batch_id, _store_day_sums(batch))

    return (
        arrivals.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_merged_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The merged store-day summary: store, date, rows with an id, units, revenue."""
    return merge_summary(spark, summary_dir).read().select(
        STORE, DAY, "total_transactions_per_day", "units", "revenue"
    )


def _upsert_tables(spark: SparkSession, summary_dir: str):
    sums = PartitionedSummary(
        spark, f"{summary_dir}/sums", SUMS_SCHEMA, MONTH, replace_rows(KEYS)
    )
    records = PartitionedSummary(
        spark, f"{summary_dir}/records", RECORDS_SCHEMA, MONTH, replace_rows(KEYS)
    )
    return sums, records


def start_daily_totals_upsert(
    spark: SparkSession,
    rows: DataFrame,
    summary_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two streaming aggregations that keep the store-day summary current.

    ``rows`` is a stream of transaction rows. Rows without a date are dropped.
    With ``available_now`` the queries stop once all landed files are processed;
    otherwise they keep running. Returns the started queries.
    """
    sums_table, records_table = _upsert_tables(spark, summary_dir)
    dated = rows.where(F.col(DAY).isNotNull())
    sums = dated.groupBy(STORE, DAY).agg(
        F.sum(line_value()).cast("decimal(38,2)").alias("revenue"),
        F.sum("transaction_qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    records = (
        dated.dropDuplicates([STORE, DAY, "transaction_id"])
        .groupBy(STORE, DAY)
        .agg(F.count("transaction_id").alias("records"))
    )

    def start(frame: DataFrame, table: PartitionedSummary, name: str) -> StreamingQuery:
        writer = (
            frame.withColumn(MONTH, month_start(F.col(DAY)))
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: table.apply(batch_id, batch))
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        with state_on_disk(spark):
            return writer.start()

    return [start(sums, sums_table, "sums"), start(records, records_table, "records")]


def read_daily_totals_upsert(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The upserted store-day summary: revenue, units, rows and distinct records."""
    sums_table, records_table = _upsert_tables(spark, summary_dir)
    sums, records = sums_table.read().drop(MONTH), records_table.read().drop(MONTH)
    return sums.join(records, KEYS, "full_outer").select(
        STORE, DAY, "revenue", "units", "lines", "records"
    )
