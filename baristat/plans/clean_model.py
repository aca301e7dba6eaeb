"""The report's data model with one agreed name for each store and product.

Registers spell names differently and leave some out. For each id the spelling
that most rows carry wins, column by column; equally frequent ones are decided by
byte order. The votes are counted once per distinct spelling, so a product with a
tenth of all rows is no heavier than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from baristat.schema import TRANSACTION_COLUMNS

PRODUCT_NAMES = ["product_category", "product_type", "product_detail"]


def agreed_names(sales: DataFrame, key: str, names: list[str]) -> DataFrame:
    """One row per non-null ``key`` with the most frequent non-null value of each name column."""
    spellings = sales.where(F.col(key).isNotNull()).groupBy(key, *names).agg(F.count("*").alias("rows"))
    votes = spellings.select(
        key, "rows", F.posexplode(F.array(*names)).alias("column", "value")
    ).groupBy(key, "column", "value").agg(F.sum("rows").alias("rows"))
    # The least of (-rows, value) has the most rows, and the first value among equals.
    order = F.struct((-F.col("rows")).alias("rows"), "value")
    best = [F.min(F.when((F.col("column") == i) & F.col("value").isNotNull(), order))["value"].alias(name) for i, name in enumerate(names)]
    return votes.groupBy(key).agg(*best)


def with_agreed_names(sales: DataFrame, *tables: DataFrame) -> DataFrame:
    """``sales`` with the names that the tables give for their key, their first column.

    Rows without the key keep their own names. Small tables are broadcast by
    Spark's own size check.
    """

    def rename(rows: DataFrame, table: DataFrame) -> DataFrame:
        key, *names = table.columns
        agreed = table.select(key, *(F.col(name).alias(f"agreed_{name}") for name in names))
        better = {name: F.coalesce(f"agreed_{name}", name) for name in names}
        return rows.join(agreed, key, "left").withColumns(better).drop(*agreed.columns[1:])

    return reduce(rename, tables, sales).select(*TRANSACTION_COLUMNS)


def write_clean_model(spark: SparkSession, sales: DataFrame, folder: str) -> DataFrame:
    """Write ``stores``, ``products`` and the cleaned ``transactions`` to a new ``folder``; returns the last."""
    agreed_names(sales, "store_id", ["store_location"]).write.parquet(f"{folder}/stores")
    agreed_names(sales, "product_id", PRODUCT_NAMES).write.parquet(f"{folder}/products")
    stores, products = (spark.read.parquet(f"{folder}/{name}") for name in ("stores", "products"))
    with_agreed_names(sales, stores, products).write.parquet(f"{folder}/transactions")
    return spark.read.parquet(f"{folder}/transactions")
