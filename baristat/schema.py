"""Declared schemas of the tables the analyses read.

Schemas are declared, never inferred: a scan then reads exactly these columns
with these types, whatever a file's writer chose.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The eleven columns of a transaction record, in table order.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "transaction_time",
    "transaction_qty",
    "store_id",
    "store_location",
    "product_id",
    "unit_price",
    "product_category",
    "product_type",
    "product_detail",
]

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("transaction_date", DateType()),
        StructField("transaction_time", StringType()),
        StructField("transaction_qty", IntegerType()),
        StructField("store_id", IntegerType()),
        StructField("store_location", StringType()),
        StructField("product_id", IntegerType()),
        StructField("unit_price", DecimalType(12, 2)),
        StructField("product_category", StringType()),
        StructField("product_type", StringType()),
        StructField("product_detail", StringType()),
    ]
)

CALENDAR = StructType(
    [
        StructField("holiday_date", DateType()),
        StructField("bank_holiday", StringType()),
    ]
)

# A raw register export line: every field is the text that was in the file,
# plus the file it came from and its line number (the header is line 1).
EXPORT_LINES = StructType(
    [StructField(name, StringType()) for name in TRANSACTION_COLUMNS]
    + [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
    ]
)
