"""Corrects rejected register lines whose faults have one clear reading.

A date written month first, a time without seconds, a quantity with a decimal part
of zeros and a price with a currency sign or a decimal comma are rewritten. Missing
or broken names are taken from the valid lines of the same store or product. The
corrected line then has to pass the same checks as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from baristat.plans.clean_model import PRODUCT_NAMES, agreed_names
from baristat.schema import TRANSACTION_COLUMNS
from baristat.session import checkpointed
from baristat.sources.pos_export import BROKEN_TEXT, LINE_KEY, TEXT_FIELDS, once_per_line, trimmed, validate_export_lines

MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
NO_SECONDS = r"^[0-9]{1,2}:[0-9]{2}$"
ZERO_DECIMALS = r"^([0-9]+)\.0+$"


def _rewritten(texts: Column) -> dict[str, Column]:
    """Every field's text in the form that the checks expect, where it has one clear reading."""
    date, time, price = texts["transaction_date"], texts["transaction_time"], texts["unit_price"]
    as_date = F.date_format(F.try_to_date(date, "M/d/yyyy"), "yyyy-MM-dd")
    return {name: texts[name] for name in TRANSACTION_COLUMNS} | {
        "transaction_date": F.when(date.rlike(MONTH_FIRST), F.coalesce(as_date, date)).otherwise(date),
        "transaction_time": F.when(time.rlike(NO_SECONDS), F.concat(time, F.lit(":00"))).otherwise(time),
        "transaction_qty": F.regexp_replace(texts["transaction_qty"], ZERO_DECIMALS, "$1"),
        "unit_price": F.translate(F.regexp_replace(price, r"^\$", ""), ",", "."),
    }


def checked_with_texts(lines: DataFrame) -> DataFrame:
    """Every export line once, checked and typed, with its trimmed fields in ``texts``."""
    texts = F.struct(*(trimmed(name).alias(name) for name in TRANSACTION_COLUMNS))
    return validate_export_lines(once_per_line(lines).withColumn("texts", texts), keep=["texts"])


def corrected_lines(checked: DataFrame) -> DataFrame:
    """The rejected lines of ``checked_with_texts``, corrected and checked again.

    ``reason`` is null for lines that are valid now, ``first_reason`` says why a
    line was rejected, and ``corrected`` names the changed columns. A name column
    takes the value that most valid lines of the same id carry, the first in byte
    order among equals.
    """
    valid = checked.where("reason is null")
    rejected = checked.where("reason is not null").select(*LINE_KEY, "store_id", "product_id", "texts", F.col("reason").alias("first_reason"))
    for key, names in (("store_id", ["store_location"]), ("product_id", PRODUCT_NAMES)):
        agreed = agreed_names(valid, key, names)
        rejected = rejected.join(agreed.select(key, *(F.col(name).alias(f"agreed_{name}") for name in names)), key, "left")
    texts = F.col("texts")
    fields = _rewritten(texts)
    for name in TEXT_FIELDS:
        sound = F.coalesce((texts[name] != "") & ~texts[name].rlike(BROKEN_TEXT), F.lit(False))
        fields[name] = F.when(sound, texts[name]).otherwise(F.coalesce(f"agreed_{name}", texts[name]))
    changed = F.concat_ws(",", *(F.when(~field.eqNullSafe(texts[name]), F.lit(name)) for name, field in fields.items()))
    again = rejected.select(*LINE_KEY, "first_reason", *(field.alias(name) for name, field in fields.items()), changed.alias("corrected"))
    return validate_export_lines(again, keep=["first_reason", "corrected"])


def load_with_corrections(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Load export lines into ``curated`` and ``quarantine``, two tables in a new ``folder``.

    Curated rows name their corrected columns in ``corrected``, null for lines that
    were valid as they came. Lines that stay rejected keep their reason.
    """
    checked = checkpointed(checked_with_texts(lines))
    again = checkpointed(corrected_lines(checked))
    columns = [*LINE_KEY, *TRANSACTION_COLUMNS, "corrected"]
    as_sent = checked.where("reason is null").withColumn("corrected", F.lit(None).cast("string"))
    as_sent.select(*columns).union(again.where("reason is null").select(*columns)).write.parquet(f"{folder}/curated")
    again.where("reason is not null").select(*LINE_KEY, F.col("first_reason").alias("reason")).write.parquet(f"{folder}/quarantine")


def recovered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The curated rows that a correction saved from quarantine."""
    return spark.read.parquet(f"{folder}/curated").where("corrected is not null")
