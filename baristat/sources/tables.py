"""Table readers.

Each reader takes the folder that holds the tables and returns a lazy
``DataFrame`` with a declared schema, so Spark prunes columns and pushes filters
down to the Parquet scan of whatever the analysis needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baristat.schema import CALENDAR, EXPORT_LINES, TRANSACTION_COLUMNS, TRANSACTIONS
from baristat.sources.csv_import import read_fields

TRANSACTIONS_TABLE = "coffee_transactions"
CALENDAR_TABLE = "holiday_calendar"
EXPORT_TABLE = "register_export"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed transaction table, one row per product line."""
    return spark.read.schema(TRANSACTIONS).parquet(table_path(data_dir, TRANSACTIONS_TABLE))


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holiday calendar as stored (a date may be listed more than once)."""
    return spark.read.schema(CALENDAR).parquet(table_path(data_dir, CALENDAR_TABLE))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw register export lines with a declared all-string schema."""
    return spark.read.schema(EXPORT_LINES).parquet(table_path(data_dir, EXPORT_TABLE))


def read_sales_csv(
    spark: SparkSession, path: str, sep: str = ",", date_format: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read delimited register files as all-string export lines.

    See ``csv_import.read_fields`` for how files are read. ``date_format`` is the
    pattern of the dates in the files, if it is not ``yyyy-MM-dd``; dates that do
    not follow it stay as they are and fail validation.

    ``source_file`` is the file each row came from. Delimited text carries no
    line numbers, so ``line_no`` is NULL; pass the result to
    ``baristat.sources.pos_export`` to type and check it.
    """
    lines = read_fields(spark, path, sep, multi_line)
    if date_format:
        iso = F.date_format(F.try_to_date(F.trim("transaction_date"), date_format), "yyyy-MM-dd")
        lines = lines.withColumn("transaction_date", F.coalesce(iso, "transaction_date"))
    return lines.select(*TRANSACTION_COLUMNS, "source_file", F.lit(None).cast("bigint").alias("line_no"))
