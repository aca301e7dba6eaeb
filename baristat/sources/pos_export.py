"""Validating loader for raw register export lines.

Every field of an export line arrives as text. A line is checked field by field
after trimming white space; a valid line is typed into a transaction row and an
invalid one goes to quarantine with the first rule it breaks. A line re-sent in
a later export (same ``source_file`` and ``line_no``) is loaded once.

The checks are regular expressions and ``try_cast``/``try_to_date`` calls, all
JVM-side expressions; a line never enters Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baristat.functions.numeric import round_ratio
from baristat.schema import TRANSACTION_COLUMNS
from baristat.session import checkpointed

LINE_KEY = ["source_file", "line_no"]
TEXT_FIELDS = ["store_location", "product_category", "product_type", "product_detail"]

# Reasons in the order the checks are applied; a line gets the first that fails.
REASONS = [
    "bad_transaction_id",
    "bad_transaction_date",
    "bad_transaction_time",
    "bad_transaction_qty",
    "bad_store_id",
    "bad_product_id",
    "bad_unit_price",
    "bad_text",
]

EDGE_SPACE = r"^\s+|\s+$"
DIGITS = r"^[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK_TIME = r"^([0-9]{1,2}):[0-5][0-9]:[0-5][0-9]$"
PRICE = r"^[0-9]+(\.[0-9]{1,2})?$"
# A line break or a double quote inside a text field means a broken line.
BROKEN_TEXT = "[\r\n\"]"


def trimmed(name: str) -> Column:
    """A field's text without white space at its ends."""
    return F.regexp_replace(F.col(name), EDGE_SPACE, "")


def _whole_number(text: Column, type_name: str) -> Column:
    """The value of a digits-only field that fits ``type_name``; NULL otherwise."""
    return F.when(text.rlike(DIGITS), text.try_cast(type_name))


def validate_export_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim, check and type export lines; adds ``reason`` (NULL for a valid line).

    Returns the line key, the eleven typed transaction columns (NULL where a
    field does not parse), ``reason`` and the further columns named in ``keep``.
    """
    t = {name: trimmed(name) for name in TRANSACTION_COLUMNS}
    transaction_id = _whole_number(t["transaction_id"], "bigint")
    transaction_date = F.when(
        t["transaction_date"].rlike(ISO_DATE), F.try_to_date(t["transaction_date"], "yyyy-MM-dd")
    )
    hour = F.regexp_extract(t["transaction_time"], CLOCK_TIME, 1).try_cast("int")
    time_ok = t["transaction_time"].rlike(CLOCK_TIME) & (hour <= 23)
    transaction_qty = _whole_number(t["transaction_qty"], "int")
    store_id = _whole_number(t["store_id"], "int")
    product_id = _whole_number(t["product_id"], "int")
    unit_price = F.when(t["unit_price"].rlike(PRICE), t["unit_price"].try_cast("decimal(12,2)"))
    text_ok = F.lit(True)
    for name in TEXT_FIELDS:
        text_ok = text_ok & (F.coalesce(t[name], F.lit("")) != "") & ~F.coalesce(
            t[name].rlike(BROKEN_TEXT), F.lit(False)
        )
    checks = [
        transaction_id.isNotNull(),
        transaction_date.isNotNull(),
        F.coalesce(time_ok, F.lit(False)),
        transaction_qty.isNotNull() & (transaction_qty >= 1),
        store_id.isNotNull(),
        product_id.isNotNull(),
        unit_price.isNotNull(),
        text_ok,
    ]
    reason = F.lit(None).cast("string")
    for ok, name in reversed(list(zip(checks, REASONS))):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return lines.select(
        *LINE_KEY,
        transaction_id.alias("transaction_id"),
        transaction_date.alias("transaction_date"),
        t["transaction_time"].alias("transaction_time"),
        transaction_qty.alias("transaction_qty"),
        store_id.alias("store_id"),
        t["store_location"].alias("store_location"),
        product_id.alias("product_id"),
        unit_price.alias("unit_price"),
        t["product_category"].alias("product_category"),
        t["product_type"].alias("product_type"),
        t["product_detail"].alias("product_detail"),
        reason.alias("reason"),
        *keep,
    )


def once_per_line(lines: DataFrame) -> DataFrame:
    """Keep one copy of each (source_file, line_no); re-sent copies are equal.

    Lines without a number cannot be told from each other and are all kept.
    """
    unnumbered = F.when(F.col("line_no").isNull(), F.monotonically_increasing_id())
    return lines.withColumn("_unnumbered", unnumbered).dropDuplicates([*LINE_KEY, "_unnumbered"]).drop("_unnumbered")


def ingest_pos_export(lines: DataFrame) -> DataFrame:
    """The valid export lines, once each, typed as transaction rows with their line key."""
    checked = validate_export_lines(once_per_line(lines))
    return checked.where(F.col("reason").isNull()).select(*LINE_KEY, *TRANSACTION_COLUMNS)


def pos_export_rejects(lines: DataFrame) -> DataFrame:
    """The quarantine: each invalid export line once, with the first rule it breaks."""
    checked = validate_export_lines(once_per_line(lines))
    return checked.where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")


def pos_export_reject_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines per reason and their share of all distinct export lines.

    One pass: every distinct line is checked once, and the total of distinct
    lines comes from the same aggregate as the per-reason counts (a rollup).
    """
    checked = validate_export_lines(once_per_line(lines))
    rolled = checked.rollup("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.grouping("reason").alias("_all")
    )
    everything = F.max(F.when(F.col("_all") == 1, F.col("lines"))).over(Window.partitionBy())
    shares = rolled.select(
        "reason",
        "lines",
        "_all",
        (F.col("lines") * F.lit(100)).cast("decimal(38,0)").alias("_num"),
        everything.alias("_den"),
    )
    return shares.where((F.col("_all") == 0) & F.col("reason").isNotNull()).select(
        "reason",
        F.col("lines").cast("bigint"),
        round_ratio(F.col("_num"), F.col("_den")).alias("share_pct"),
    )


def load_pos_export(
    spark: SparkSession, lines: DataFrame, curated_path: str, quarantine_path: str
) -> None:
    """Validate export lines and write the curated rows and the quarantine.

    The checked lines are checkpointed in the shared folder and written to both
    tables from there, so the export is read and validated a single time and a
    lost executor costs nothing. Both writes replace their target, so a rerun
    after a failure loads every line exactly once.
    """
    checked = checkpointed(validate_export_lines(once_per_line(lines)))
    valid = checked.where(F.col("reason").isNull()).select(*LINE_KEY, *TRANSACTION_COLUMNS)
    rejected = checked.where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")
    valid.write.mode("overwrite").parquet(curated_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
