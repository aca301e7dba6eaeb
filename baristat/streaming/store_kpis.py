"""Per-store revenue, units and distinct records kept current over a stream.

Revenue and units are additive and live in one small state row per store.
Distinct records are not: the stream first drops repeated (store, id) pairs
with streaming deduplication, whose state is keyed by the pair and spread over
the state store's partitions, and then counts ids per store. A repeated row or
a late row with an id already seen is therefore not counted twice. Each
micro-batch replaces the changed stores' rows in two summary tables, bucketed
by a hash of the store name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from baristat.functions.measures import line_value
from baristat.session import state_on_disk
from baristat.streaming.upsert import PartitionedSummary, replace_rows

STORE = "store_location"
BUCKET = "store_bucket"
# Number of hash buckets the per-store tables are partitioned into.
STORE_BUCKETS = 16

TOTALS_SCHEMA = StructType(
    [
        StructField(STORE, StringType()),
        StructField("revenue", DecimalType(38, 2)),
        StructField("units_sold", LongType()),
        StructField(BUCKET, IntegerType()),
    ]
)
RECORDS_SCHEMA = StructType(
    [
        StructField(STORE, StringType()),
        StructField("transactions", LongType()),
        StructField(BUCKET, IntegerType()),
    ]
)


def _bucket():
    return F.pmod(F.xxhash64(F.col(STORE)), F.lit(STORE_BUCKETS)).cast("int").alias(BUCKET)


def _tables(spark: SparkSession, out_dir: str):
    totals = PartitionedSummary(
        spark, f"{out_dir}/totals", TOTALS_SCHEMA, BUCKET, replace_rows([STORE])
    )
    records = PartitionedSummary(
        spark, f"{out_dir}/records", RECORDS_SCHEMA, BUCKET, replace_rows([STORE])
    )
    return totals, records


def start_store_kpis(
    spark: SparkSession,
    rows: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two streaming aggregations behind the per-store KPIs."""
    totals_table, records_table = _tables(spark, out_dir)
    totals = rows.groupBy(STORE).agg(
        F.sum(line_value()).cast("decimal(38,2)").alias("revenue"),
        F.sum("transaction_qty").cast("bigint").alias("units_sold"),
    )
    records = (
        rows.dropDuplicates([STORE, "transaction_id"])
        .groupBy(STORE)
        .agg(F.count("transaction_id").alias("transactions"))
    )

    def start(frame: DataFrame, table: PartitionedSummary, name: str) -> StreamingQuery:
        bucketed = frame.select("*", _bucket())
        writer = (
            bucketed.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: table.apply(batch_id, batch))
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        with state_on_disk(spark):
            return writer.start()

    return [start(totals, totals_table, "totals"), start(records, records_table, "records")]


def read_store_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-store revenue, units sold and distinct transaction records."""
    totals_table, records_table = _tables(spark, out_dir)
    joined = totals_table.read().drop(BUCKET).join(
        records_table.read().drop(BUCKET), [STORE], "full_outer"
    )
    return joined.select(STORE, "revenue", "units_sold", "transactions")
