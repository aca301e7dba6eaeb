"""Products that a store ran out of."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from baristat.operators.summarize import dated


def product_availability_gaps(sales: DataFrame) -> DataFrame:
    """Runs of trading days on which a store sold none of a product it sold before and after.

    A store trades on the dates on which it has any row, so days on which it is
    closed neither make nor split a gap. ``expected_units`` is what the product's
    mean per trading day, from its first to its last day there, gives for the
    gap's days.

    All steps after the first work on one row per store, product and day.
    """
    store_day = ["store_id", "transaction_date"]
    sold = dated(sales).groupBy(*store_day, "product_id").agg(F.coalesce(F.sum("transaction_qty"), F.lit(0)).alias("units"))
    by_date = Window.partitionBy("store_id").orderBy("transaction_date")
    trading = sold.select(*store_day).distinct().select(
        F.col("store_id").alias("store"),
        F.col("transaction_date").alias("day"),
        F.row_number().over(by_date).alias("number"),
        F.lag("transaction_date").over(by_date).alias("day_before"),
        F.lead("transaction_date").over(by_date).alias("day_after"),
    )
    same_day = F.col("store_id").eqNullSafe(F.col("store")) & (F.col("transaction_date") == F.col("day"))
    product = Window.partitionBy("store_id", "product_id")
    before = lambda name: F.lag(name).over(product.orderBy("transaction_date"))
    days_listed = F.max("number").over(product) - F.min("number").over(product) + 1
    gaps = sold.join(trading, same_day).select(
        "store_id",
        "product_id",
        before("day_after").alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("number") - before("number") - 1).cast("bigint").alias("trading_days"),
        (F.sum("units").over(product) / days_listed).alias("units_per_day"),
    )
    return (
        gaps.where("trading_days > 0")
        .withColumn("expected_units", F.col("trading_days") * F.col("units_per_day"))
        .drop("units_per_day")
        .orderBy(F.desc("expected_units"), "store_id", "product_id", "gap_start")
    )
