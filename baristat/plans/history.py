"""The transaction history and its daily store summary, extended by each night's exports.

Both are tables that only grow. ``lines`` holds every line once, good or rejected,
under the number of the load that brought it; ``summary`` holds the store days
that a load touched, as they were after it. Readers take the latest row of each
store day. Nothing is rewritten, so a load that stops half-way is finished by the
next one, and a load that is run twice changes nothing.

Loads into one history have to follow one another.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from baristat.functions.calendar import month_start
from baristat.functions.measures import revenue, rows, units
from baristat.plans.outputs import rebalanced
from baristat.schema import TRANSACTION_COLUMNS, TRANSACTIONS
from baristat.sources.pos_export import LINE_KEY, once_per_line, validate_export_lines

STORE_DAY = ["store_id", "transaction_date"]
PARTITIONS = ["load", "accepted", "month_start"]


def _append(lines: DataFrame, path: str, load: int) -> None:
    """Write lines (transaction columns, line key and ``reason``) as one load."""
    placed = lines.select(
        *TRANSACTION_COLUMNS,
        *LINE_KEY,
        "reason",
        F.lit(load).alias("load"),
        F.when(F.col("reason").isNull(), 1).otherwise(0).alias("accepted"),
        month_start(F.col("transaction_date")).alias("month_start"),
    )
    rebalanced(placed, PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(f"{path}/lines")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    key = [StructField("source_file", StringType()), StructField("line_no", LongType()), StructField("reason", StringType())]
    places = [StructField("load", IntegerType()), StructField("accepted", IntegerType()), StructField("month_start", TRANSACTIONS["transaction_date"].dataType)]
    return spark.read.schema(StructType([*TRANSACTIONS, *key, *places])).parquet(f"{path}/lines")


def start_history(spark: SparkSession, sales: DataFrame, path: str) -> None:
    """Begin a history at ``path`` with transactions that are already clean, repeated rows kept."""
    no_key = {name: F.lit(None).cast(kind) for name, kind in (("source_file", "string"), ("line_no", "bigint"), ("reason", "string"))}
    _append(sales.withColumns(no_key), path, 0)
    refresh_summary(spark, path)


def load_exports(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Add register export lines to the history at ``path`` and refresh the days they touch.

    A line is known by its file and number: one that the history already has,
    accepted or rejected, adds nothing. Lines without a number can't be known
    again and are added each time.
    """
    have = _lines(spark, path).where("source_file is not null")
    sent_again = have.join(lines.select("source_file").distinct(), "source_file", "left_semi").select(*LINE_KEY)
    new = once_per_line(lines).join(sent_again, LINE_KEY, "left_anti")
    latest = _lines(spark, path).agg(F.max("load")).first()[0]
    _append(validate_export_lines(new), path, latest + 1)
    refresh_summary(spark, path)


def refresh_summary(spark: SparkSession, path: str) -> None:
    """Summarise the store days of all loads that the summary doesn't have yet."""
    history = _lines(spark, path).where("accepted = 1 and transaction_date is not null")
    loads = {r["load"] for r in history.select("load").distinct().collect()}
    done = {r["load"] for r in _summaries(spark, path).select("load").distinct().collect()}
    new = [load for load in loads if load > max(done, default=-1)]
    if not new:
        return
    touched = history.where(F.col("load").isin(new)).select("store_id", "month_start", "transaction_date").distinct()
    days = history.join(touched, ["store_id", "month_start", "transaction_date"], "left_semi").groupBy(*STORE_DAY)
    summary = days.agg(rows().alias("lines"), F.count("source_file").alias("exported_lines"), units().alias("units"), revenue().alias("revenue"))
    summary.withColumn("load", F.lit(max(new))).write.mode("append").partitionBy("load").parquet(f"{path}/summary")


def _summaries(spark: SparkSession, path: str) -> DataFrame:
    kinds = "store_id int, transaction_date date, lines bigint, exported_lines bigint, units bigint, revenue decimal(38,2), load int"
    try:
        return spark.read.schema(kinds).parquet(f"{path}/summary")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], kinds)


def daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """Lines, exported lines, units and revenue of each store day in the history."""
    measures = ["lines", "exported_lines", "units", "revenue"]
    latest = _summaries(spark, path).groupBy(*STORE_DAY).agg(F.max_by(F.struct(*measures), "load").alias("day"))
    return latest.select(*STORE_DAY, "day.*")


def transactions(spark: SparkSession, path: str) -> DataFrame:
    """Every transaction of the history."""
    return _lines(spark, path).where("accepted = 1").select(*TRANSACTION_COLUMNS)


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines, each with the first rule that it breaks."""
    return _lines(spark, path).where("accepted = 0").select(*LINE_KEY, "reason")
