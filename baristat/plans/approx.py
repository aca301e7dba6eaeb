"""Approximate answers that stay cheap at very large scale.

Each uses a mergeable sketch that Spark builds per partition and combines after
the shuffle, so memory per group is fixed whatever the number of rows:
HyperLogLog++ for distinct counts, a quantile summary for percentiles, and a
frequent-items sketch for the heaviest products.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baristat.functions.calendar import month_start
from baristat.functions.measures import line_value
from baristat.operators.baseline import DAY_COUNT, daily_totals
from baristat.operators.summarize import dated, summarize

STORE = "store_location"

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 5% error.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: a relative rank error of 1 / 10000.
QUANTILE_ACCURACY = 10000
# Frequent-items sketch: items tracked, and its error as a share of all rows.
TOP_K_TRACKED = 10000
TOP_K_ERROR = 3.5 / TOP_K_TRACKED


def approx_records_by_store_month(sales: DataFrame) -> DataFrame:
    """Estimated distinct transaction records per store and calendar month."""
    return summarize(
        dated(sales),
        [STORE, month_start(F.col("transaction_date")).alias("month_start")],
        {
            "approx_records": F.approx_count_distinct("transaction_id", DISTINCT_RSD).cast(
                "double"
            )
        },
    )


def approx_record_value_quantiles_by_store(sales: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the line value per store."""
    value = line_value()
    return summarize(
        sales.where(value.isNotNull()),
        [STORE],
        {
            "p50": F.percentile_approx(value, 0.5, QUANTILE_ACCURACY),
            "p90": F.percentile_approx(value, 0.9, QUANTILE_ACCURACY),
        },
    )


def approx_daily_records_median(sales: DataFrame) -> DataFrame:
    """Number of trading days and approximate median, 10th and 90th percentile day per store."""
    daily = daily_totals(sales)
    quantiles = F.percentile_approx(DAY_COUNT, [0.5, 0.1, 0.9], QUANTILE_ACCURACY)
    per_store = summarize(
        daily, [STORE], {"trading_days": F.count(F.lit(1)), "_q": quantiles}
    )
    return per_store.select(
        STORE,
        "trading_days",
        F.col("_q")[0].alias("median_day"),
        F.col("_q")[1].alias("p10_day"),
        F.col("_q")[2].alias("p90_day"),
    )


def approx_top_products_by_frequency(
    sales: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """The most frequent product names by rows with an id, in one pass.

    A frequent-items sketch per partition is merged into one; its estimates are
    within ``TOP_K_ERROR`` of the row count. All products whose estimate is at
    least ``min_share`` of all rows are returned (the default lies between the 1%
    that must be reported and the 0.5% that must not). A share of less than
    twice the error is refused, as the sketch cannot tell such products apart.
    """
    if min_share < 2 * TOP_K_ERROR:
        raise ValueError(f"min_share must be at least {2 * TOP_K_ERROR}")
    most_items = math.ceil(1 / (min_share - TOP_K_ERROR))
    with_id = sales.where(F.col("transaction_id").isNotNull())
    sketch = with_id.agg(
        F.call_function(
            "approx_top_k",
            F.col("product_detail"),
            F.lit(most_items),
            F.lit(TOP_K_TRACKED),
        ).alias("items"),
        F.count(F.lit(1)).alias("total"),
    )
    items = sketch.select(F.explode("items").alias("item"), "total")
    return items.where(
        F.col("item.count") >= F.lit(min_share) * F.col("total")
    ).select(
        F.col("item.item").alias("product_detail"),
        F.col("item.count").cast("bigint").alias("approx_records"),
    )
