"""Jobs that write tables: the report model refresh, the report pages and the full
exploratory run.

Each writes Parquet tables under a folder the caller gives and returns a lazy
manifest ``DataFrame`` (table, rows, path) read back from what was written.
Written tables also cut the lineage: a lost executor only recomputes the stage
that was writing, never the work behind a finished table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baristat.functions.calendar import month_start
from baristat.functions.measures import MONEY, line_value, lines, records, units
from baristat.operators.summarize import summarize
from baristat.plans import analyses, demand, report
from baristat.schema import TRANSACTIONS

STORE = "store_location"


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` spread over tasks for a write partitioned by ``partition_by``.

    Rows are rebalanced on the partition columns, so each task writes one or a
    few partitions instead of every partition it happens to hold, and adaptive
    execution splits a partition larger than the advisory size over several
    tasks. Without partition columns ``df`` is returned as it is.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = rebalanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def manifest(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Row counts of written tables, read back lazily: (table, rows, path)."""
    parts = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "rows", F.lit(path).alias("path"))
        for name, path in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Independent output tables are written by this many concurrent Spark jobs, so
# small tables do not leave executors idle while one job finishes.
CONCURRENT_WRITES = 4


def write_all(spark: SparkSession, outputs: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each named output to ``out_dir/<name>`` and return the manifest.

    The outputs do not depend on each other, so they are submitted as
    concurrent Spark jobs from a few driver threads.
    """
    tables = {name: f"{out_dir}/{name}" for name in outputs}
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        done = [pool.submit(write_table, df, tables[name]) for name, df in outputs.items()]
        for future in done:
            future.result()
    return manifest(spark, tables)


def refresh_report_model(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    """Write the transaction-level report model under ``path`` and return it.

    Each refresh is a folder of its own, partitioned by ``month_start``, and
    takes the place of the previous one for ``read_report_model`` as soon as it
    is complete. A reader of the previous one is not disturbed; its folder stays
    until an operator removes it.
    """
    started = dt.datetime.now(dt.UTC).strftime("at-%Y%m%d-%H%M%S-%f")
    write_table(report.calculated_columns(sales), f"{path}/refresh={started}", ["month_start"])
    return read_report_model(spark, path)


def read_report_model(spark: SparkSession, path: str) -> DataFrame:
    """The latest refresh of the report model under ``path``, in model column order."""
    refreshes = spark.read.parquet(path)
    latest = refreshes.agg(F.max("refresh")).first()[0]
    columns = report.calculated_columns(spark.createDataFrame([], TRANSACTIONS)).columns
    return refreshes.where(F.col("refresh") == latest).select(*columns)


def _store_category_month(sales: DataFrame) -> DataFrame:
    """Additive store x category x month summary of a selection."""
    return summarize(
        sales,
        [STORE, "product_category", month_start(F.col("transaction_date")).alias("month_start")],
        {
            "revenue": F.sum(line_value()).cast(MONEY),
            "units": units(),
            "lines": lines(),
        },
    )


def build_overview_page(
    spark: SparkSession,
    sales: DataFrame,
    out_dir: str,
    stores: Sequence[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Tables of the overview page under a store and date selection.

    The selection is aggregated once into an additive store x category x month
    summary, written first; revenue by store, by category and by month are
    rolled up from it. The headline needs the distinct record count, which is
    not additive, and takes one more pass over the selection.
    """
    selected = report.slice_sales(sales, stores, start, end)
    summary_path = f"{out_dir}/store_category_month"
    write_table(_store_category_month(selected), summary_path)
    summary = spark.read.parquet(summary_path)

    def total_by(keys: list[str], rows: DataFrame = summary) -> DataFrame:
        return summarize(rows, keys, {"revenue": F.sum("revenue").cast(MONEY)})

    outputs = {
        "overview_kpis": report.overview_kpis(selected),
        "revenue_by_store": total_by([STORE]).orderBy(F.desc("revenue"), STORE),
        "revenue_by_category": total_by(["product_category"]).orderBy(
            F.desc("revenue"), "product_category"
        ),
        "revenue_breakdown": report.revenue_breakdown(summary),
        "monthly_revenue_trend": total_by(
            [STORE, "month_start"], summary.where(F.col("month_start").isNotNull())
        ),
    }
    listing = write_all(spark, outputs, out_dir)
    return manifest(spark, {"store_category_month": summary_path}).unionByName(listing)


def build_store_product_page(
    spark: SparkSession,
    sales: DataFrame,
    out_dir: str,
    stores: Sequence[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Tables of the store and product page: scorecard, top products, product ranks."""
    selected = report.slice_sales(sales, stores, start, end)
    outputs = {
        "store_scorecard": report.store_scorecard(selected),
        "top_products_by_revenue": report.top_products_by_revenue(selected),
        "top_products_by_frequency": report.top_products_by_frequency(selected),
        "product_ranks_with_total": report.product_ranks_with_total(selected),
        "top_products_per_store": analyses.top_products_per_store(selected),
    }
    return write_all(spark, outputs, out_dir)


def build_trends_demand_page(
    spark: SparkSession,
    sales: DataFrame,
    calendar: DataFrame,
    out_dir: str,
    stores: Sequence[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Tables of the trends and demand page: monthly trends, weekday, hourly and holiday activity."""
    selected = report.slice_sales(sales, stores, start, end)
    outputs = {
        "monthly_revenue_trend": report.monthly_revenue_trend(selected),
        "monthly_transaction_trend": report.monthly_transaction_trend(selected),
        "avg_daily_records_by_weekday": report.avg_daily_records_by_weekday(selected),
        "hourly_activity": report.hourly_activity(selected),
        "store_weekday_hour_activity": demand.store_weekday_hour_activity(selected),
        "holiday_comparison": report.selection_holiday_comparison(
            sales, calendar, stores, start, end
        ),
    }
    return write_all(spark, outputs, out_dir)


def run_exploratory_analysis(
    spark: SparkSession, sales: DataFrame, calendar: DataFrame, out_dir: str
) -> DataFrame:
    """Run all sixteen exploratory analyses, each written to its own folder."""
    outputs = {
        name: (fn(sales, calendar) if needs_calendar else fn(sales))
        for name, fn, needs_calendar in analyses.EDA_ANALYSES
    }
    return write_all(spark, outputs, out_dir)
