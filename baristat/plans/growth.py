"""Where growth comes from: volume, prices or mix, and old stores or new ones.

Both analyses first sum transactions to store months; all pairing of months is
done on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from baristat.functions.calendar import month_start
from baristat.functions.measures import MONEY, revenue, units
from baristat.functions.numeric import pct_change
from baristat.operators.summarize import dated

STORE_MONTH = ["store_id", "month_start"]


def monthly_price_volume_mix(sales: DataFrame) -> DataFrame:
    """Each store's monthly revenue change, split into volume, price and mix effects.

    A month is compared with the store's latest earlier month that has sales.
    Volume is the change in units at the earlier month's revenue per unit; price
    is the change in each product's revenue per unit, for products sold in both
    months, times the units sold now. The rest is mix: other products, or the same
    ones in other proportions. The effects add up to the change.
    """
    known = dated(sales).where("unit_price is not null and transaction_qty is not null")
    products = known.groupBy("store_id", month_start(F.col("transaction_date")).alias("month_start"), "product_id").agg(
        revenue().alias("revenue"), units().alias("units")
    )
    by_month = Window.partitionBy("store_id").orderBy("month_start")
    by_product = Window.partitionBy("store_id", "product_id").orderBy("month_start")
    before = lambda name: F.lag(name).over(by_product)
    rate = lambda money, number: money.cast("double") / number
    numbered = products.withColumn("number", F.dense_rank().over(by_month))
    follows = (before("number") == F.col("number") - 1) & (F.col("units") > 0) & (before("units") > 0)
    dearer = rate(F.col("revenue"), F.col("units")) - rate(before("revenue"), before("units"))
    months = (
        numbered.withColumn("price_effect", F.when(follows, F.col("units") * dearer))
        .groupBy(*STORE_MONTH)
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("units").alias("units"),
            F.coalesce(F.sum("price_effect"), F.lit(0.0)).alias("price_effect"),
        )
    )
    last = lambda name: F.lag(name).over(by_month)
    volume = F.when(last("units") != 0, (F.col("units") - last("units")) * rate(last("revenue"), last("units")))
    effects = months.select(
        *STORE_MONTH,
        "revenue",
        (F.col("revenue") - last("revenue")).cast(MONEY).alias("revenue_change"),
        volume.alias("volume_effect"),
        F.when(last("revenue").isNotNull(), F.col("price_effect")).alias("price_effect"),
    )
    rest = F.col("revenue_change").cast("double") - F.col("volume_effect") - F.col("price_effect")
    return effects.withColumn("mix_effect", rest)


def comparable_store_growth(sales: DataFrame) -> DataFrame:
    """The chain's revenue per month against a year before, for all and for comparable stores.

    A store is comparable in a month if it has rows then and a year before, and
    did not open in that earlier month. Stores that trade in the table's first
    month were open before it.
    """
    store_months = (
        dated(sales)
        .groupBy("store_id", month_start(F.col("transaction_date")).alias("month_start"))
        .agg(revenue().alias("revenue"))
        .withColumn("first_month", F.min("month_start").over(Window.partitionBy("store_id")))
        .withColumn("opened", F.when(F.col("first_month") != F.min("month_start").over(Window.partitionBy()), F.col("first_month")))
    )
    # Every row counts for its own month and, as the year before, for the month a year later.
    measures = ["revenue", "revenue_year_before"]
    now = store_months.select(*STORE_MONTH, "revenue", F.lit(None).cast(MONEY).alias("revenue_year_before"), F.lit(1).alias("now"), F.lit(0).alias("then"), F.lit(False).alias("new"))
    then = store_months.select(
        "store_id",
        F.add_months("month_start", 12).alias("month_start"),
        F.lit(None).cast(MONEY).alias("revenue"),
        F.col("revenue").alias("revenue_year_before"),
        F.lit(0).alias("now"),
        F.lit(1).alias("then"),
        F.coalesce(F.col("opened") == F.col("month_start"), F.lit(False)).alias("new"),
    )
    pairs = now.unionByName(then).groupBy(*STORE_MONTH).agg(
        *(F.sum(name).cast(MONEY).alias(name) for name in measures),
        F.max("now").alias("now"),
        F.max("then").alias("then"),
        F.max("new").alias("new"),
    )
    comparable = (F.col("now") == 1) & (F.col("then") == 1) & ~F.col("new")
    months = pairs.groupBy("month_start").agg(
        *(F.sum(name).cast(MONEY).alias(name) for name in measures),
        F.count_if(comparable).alias("comparable_stores"),
        *(F.sum(F.when(comparable, F.col(name))).cast(MONEY).alias(f"comparable_{name}") for name in measures),
        (F.max("now") + F.max("then")).alias("years"),
    )
    growth = lambda prefix: pct_change(F.col(f"{prefix}revenue"), F.col(f"{prefix}revenue_year_before"), scale=2)
    return months.where("years = 2").select(
        "month_start",
        *measures,
        growth("").alias("growth_pct"),
        "comparable_stores",
        "comparable_revenue",
        "comparable_revenue_year_before",
        growth("comparable_").alias("comparable_growth_pct"),
    )
