"""Checks the written report pages against the analyses and publishes them together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from baristat.functions.measures import MONEY
from baristat.plans import analyses, outputs

#: Headline measures of the chain: analysis column and page column.
CHAIN = {
    "revenue": ("total_revenue", "total_revenue"),
    "units_sold": ("total_units_sold", "total_units_sold"),
    "records": ("transactions_records", "transaction_records"),
}
#: The same for each store; the last two come from the averages by store.
STORE = {
    "revenue": ("revenue", "revenue"),
    "units_sold": ("units_sold", "units_sold"),
    "records": ("transactions", "records"),
    "avg_record_value": ("avg_transaction_value", "avg_record_value"),
    "avg_record_quantity": ("avg_item_qty", "avg_record_quantity"),
}

#: Published tables of each page, and the page's table that holds each.
PAGES = {
    "overview_page": {name: name for name in ("overview_kpis", "revenue_breakdown", "monthly_revenue_trend")},
    "store_product_page": {
        name: name for name in ("store_scorecard", "top_products_by_revenue", "top_products_by_frequency", "product_ranks_with_total")
    },
    "trends_demand_page": {
        name: name for name in ("monthly_revenue_trend", "monthly_transaction_trend", "avg_daily_records_by_weekday", "hourly_activity")
    }
    | {"holiday_vs_weekday_baseline": "holiday_comparison"},
}


class ReportCheckFailed(Exception):
    """The new report has figures that disagree with the analyses; it was not published."""


def _figures(table: DataFrame, scope: str, columns: dict[str, str], value: str) -> DataFrame:
    """One row per measure of each row of ``table``."""
    store = F.col("store_location") if scope == "store" else F.lit(None).cast("string")
    figures = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(column).cast(MONEY).alias(value)) for name, column in columns.items()))
    return table.select(F.lit(scope).alias("scope"), store.alias("store_location"), F.inline(figures))


def compare_headlines(sales: DataFrame, headline: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Each headline figure of the pages beside the one that the analyses give.

    ``headline`` and ``scorecard`` are tables of the overview and the store page.
    A figure that only one side has does not match.
    """
    by_store = analyses.store_kpis(sales).join(analyses.avg_record_value_by_store(sales), "store_location", "full")
    analysed, reported = (
        _figures(chain, "chain", {name: pair[side] for name, pair in CHAIN.items()}, value).unionByName(
            _figures(stores, "store", {name: pair[side] for name, pair in STORE.items()}, value)
        )
        for side, value, chain, stores in (
            (0, "analysis_value", analyses.overall_kpis(sales), by_store),
            (1, "report_value", headline, scorecard),
        )
    )
    a, r = analysed.alias("a"), reported.alias("r")
    same = F.col("a.store_location").eqNullSafe(F.col("r.store_location"))
    both = a.join(r, (F.col("a.scope") == F.col("r.scope")) & (F.col("a.measure") == F.col("r.measure")) & same, "full")
    found_twice = F.col("a.scope").isNotNull() & F.col("r.scope").isNotNull()
    return both.select(
        *(F.coalesce(f"a.{name}", f"r.{name}").alias(name) for name in ("scope", "store_location", "measure")),
        "analysis_value",
        "report_value",
        (found_twice & F.col("analysis_value").eqNullSafe(F.col("report_value"))).alias("matches"),
    )


def report_qa(spark: SparkSession, sales: DataFrame, folder: str) -> DataFrame:
    """Write the overview and the store page to ``folder`` and check their headline figures."""
    outputs.build_overview_page(spark, sales, f"{folder}/overview")
    outputs.build_store_product_page(spark, sales, f"{folder}/stores")
    headline = spark.read.parquet(f"{folder}/overview/overview_kpis")
    return compare_headlines(sales, headline, spark.read.parquet(f"{folder}/stores/store_scorecard"))


def publish_report(spark: SparkSession, sales: DataFrame, calendar: DataFrame, path: str) -> DataFrame:
    """Build all report pages from ``sales``, check them and publish them as one report under ``path``.

    Spark lists a table's files when the table is read, so files that are added
    during the run count in no page. Each report has a folder of its own. What makes
    it the published one is its entry in the index, a single file that is written
    last: readers find the whole previous report or the whole new one. If a check
    fails, the previous report stays and ``ReportCheckFailed`` is raised.

    Returns the published tables, see ``published_tables``.
    """
    version = dt.datetime.now(dt.UTC).strftime("%Y%m%d-%H%M%S-%f")
    folder = f"{path}/reports/{version}"
    written = {
        "overview_page": outputs.build_overview_page(spark, sales, f"{folder}/overview_page"),
        "store_product_page": outputs.build_store_product_page(spark, sales, f"{folder}/store_product_page"),
        "trends_demand_page": outputs.build_trends_demand_page(spark, sales, calendar, f"{folder}/trends_demand_page"),
    }
    headline = spark.read.parquet(f"{folder}/overview_page/overview_kpis")
    scorecard = spark.read.parquet(f"{folder}/store_product_page/store_scorecard")
    wrong = compare_headlines(sales, headline, scorecard).where("not matches").count()
    if wrong:
        raise ReportCheckFailed(f"{wrong} figures of {folder} disagree with the analyses")
    index = [
        (version, page, name, row["rows"], row["path"])
        for page, tables in written.items()
        for row in tables.collect()
        for name, table in PAGES[page].items()
        if table == row["table"]
    ]
    entry = spark.createDataFrame(index, "version string, page string, table_name string, row_count bigint, path string")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/index")
    return published_tables(spark, path)


def published_tables(spark: SparkSession, path: str) -> DataFrame:
    """``page``, ``table_name``, ``row_count`` and ``path`` of each table of the report published last."""
    index = spark.read.parquet(f"{path}/index")
    latest = index.agg(F.max("version")).first()[0]
    return index.where(F.col("version") == latest).drop("version")
