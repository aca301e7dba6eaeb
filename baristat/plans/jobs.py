"""Entry points: one function per analysis, taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the Parquet tables ``coffee_transactions``,
``holiday_calendar`` and ``register_export``. Each function reads what it
needs and returns the analysis as a lazy ``DataFrame``; jobs that write tables
put them in a new folder under ``spark.checkpoint.dir`` and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from baristat.plans import (
    analyses, approx, availability, backtest, clean_model, demand, growth, history, model, outputs, preparation, products, publishing,
    quality, recovery, report, restatements, trends,
)
from baristat.session import checkpoint_root, run_folder
from baristat.sources import pos_export
from baristat.sources.tables import read_calendar, read_export_lines, read_transactions

# Report selections used by the report's selection-dependent tables.
SLICE_STORES = None
SLICE_START, SLICE_END = "2023-04-01", "2023-09-30"
RANK_START, RANK_END = "2024-01-01", "2024-06-30"
HOLIDAY_START, HOLIDAY_END = "2024-01-01", "2024-12-31"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir)


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_calendar(spark, data_dir)


# The exploratory analyses.


def sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.sales_records(_sales(spark, data_dir))


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.overall_kpis(_sales(spark, data_dir))


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.store_kpis(_sales(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.product_revenue(_sales(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.category_revenue(_sales(spark, data_dir))


def product_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.product_category_revenue(_sales(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_products_per_store(_sales(spark, data_dir), n=5)


def store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.store_comparison(_sales(spark, data_dir))


def monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_revenue_change(_sales(spark, data_dir))


def monthly_revenue_change_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_revenue_change_calendar(_sales(spark, data_dir))


def avg_record_value_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.avg_record_value_by_store(_sales(spark, data_dir))


def avg_record_value_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.avg_record_value_by_store_month(_sales(spark, data_dir))


def avg_quantity_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.avg_quantity_by_store(_sales(spark, data_dir))


def avg_quantity_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.avg_quantity_by_store_month(_sales(spark, data_dir))


def price_point_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.price_point_frequency(_sales(spark, data_dir))


def revenue_vs_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.revenue_vs_frequency_rank(_sales(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.daily_totals(_sales(spark, data_dir))


def store_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.store_daily_baseline(_sales(spark, data_dir))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.weekday_activity(_sales(spark, data_dir))


def holiday_calendar_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.holiday_calendar_dedup(_calendar(spark, data_dir))


def tag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.tag_holidays(_sales(spark, data_dir), _calendar(spark, data_dir))


def weekday_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.weekday_baseline(_sales(spark, data_dir), _calendar(spark, data_dir))


def holiday_vs_weekday_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.holiday_vs_weekday_baseline(
        _sales(spark, data_dir), _calendar(spark, data_dir)
    )


# Report measures and visuals.


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.slice_sales(_sales(spark, data_dir), SLICE_STORES, SLICE_START, SLICE_END)


def calculated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{checkpoint_root(spark)}/baristat/report_model"
    return outputs.refresh_report_model(spark, _sales(spark, data_dir), path)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.overview_kpis(_sales(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The breakdown as the overview page shows it, read from the page's tables."""
    folder = run_folder(spark, "overview_page")
    outputs.build_overview_page(spark, _sales(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/revenue_breakdown").orderBy("dimension", F.desc("revenue"), "member")


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.store_scorecard(_sales(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_products_by_revenue(_sales(spark, data_dir), n=5)


def top_products_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_products_by_frequency(_sales(spark, data_dir), n=5)


def selection_product_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    selected = report.slice_sales(_sales(spark, data_dir), None, RANK_START, RANK_END)
    return report.selection_product_ranks(selected)


def product_ranks_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    selected = report.slice_sales(_sales(spark, data_dir), None, RANK_START, RANK_END)
    return report.product_ranks_with_total(selected)


def selection_holiday_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.selection_holiday_comparison(
        _sales(spark, data_dir), _calendar(spark, data_dir), None, HOLIDAY_START, HOLIDAY_END
    )


def avg_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.avg_daily_records(_sales(spark, data_dir))


def avg_daily_records_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.avg_daily_records_by_weekday(_sales(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.hourly_activity(_sales(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.monthly_revenue_trend(_sales(spark, data_dir))


def monthly_transaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.monthly_transaction_trend(_sales(spark, data_dir))


# Report pages and full runs (write tables, return their manifest).


def overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return outputs.build_overview_page(
        spark, _sales(spark, data_dir), run_folder(spark, "overview_page")
    )


def store_product_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return outputs.build_store_product_page(
        spark, _sales(spark, data_dir), run_folder(spark, "store_product_page")
    )


def trends_demand_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return outputs.build_trends_demand_page(
        spark,
        _sales(spark, data_dir),
        _calendar(spark, data_dir),
        run_folder(spark, "trends_demand_page"),
    )


def eda_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return outputs.run_exploratory_analysis(
        spark, _sales(spark, data_dir), _calendar(spark, data_dir), run_folder(spark, "eda")
    )


def report_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.report_qa(spark, _sales(spark, data_dir), run_folder(spark, "report_qa"))


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report over all transactions; returns its pages' tables and their sizes."""
    path = f"{checkpoint_root(spark)}/baristat/published_report"
    published = publishing.publish_report(spark, _sales(spark, data_dir), _calendar(spark, data_dir), path)
    return published.select("page", "table_name", "row_count")


def clean_report_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_model.write_clean_model(spark, _sales(spark, data_dir), run_folder(spark, "clean_model"))


# Trends.


def daily_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_revenue_by_store(_sales(spark, data_dir))


def rolling_7_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_7_day_revenue(_sales(spark, data_dir))


def cumulative_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cumulative_revenue_by_store(_sales(spark, data_dir))


def store_revenue_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.store_revenue_rank_by_month(_sales(spark, data_dir))


def monthly_record_count_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_record_count_change(_sales(spark, data_dir))


def monthly_growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_growth_decomposition(_sales(spark, data_dir))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_share_by_month(_sales(spark, data_dir))


def monthly_price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.monthly_price_volume_mix(_sales(spark, data_dir))


def comparable_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.comparable_store_growth(_sales(spark, data_dir))


# Products.


def revenue_frequency_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.revenue_frequency_rank_gap(_sales(spark, data_dir))


def products_strong_on_both_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.products_strong_on_both_ranks(_sales(spark, data_dir), k=5)


def store_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.store_product_mix(_sales(spark, data_dir))


def store_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.store_size_mix(_sales(spark, data_dir))


def store_quantity_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.store_quantity_drivers(_sales(spark, data_dir))


def store_value_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.store_value_drivers(_sales(spark, data_dir))


def product_availability_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.product_availability_gaps(_sales(spark, data_dir))


def store_product_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.store_product_pricing(_sales(spark, data_dir))


def price_points_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_points_per_product(_sales(spark, data_dir))


def detail_names_across_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.detail_names_across_categories(_sales(spark, data_dir))


def store_month_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.store_month_category_cube(_sales(spark, data_dir))


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_lifecycle(_sales(spark, data_dir))


def hourly_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.hourly_category_mix(_sales(spark, data_dir))


def price_rise_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_rise_response(_sales(spark, data_dir), weeks=4)


def price_change_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_rise_response(_sales(spark, data_dir), weeks=4, by=("store_location",))


# Demand.


def holiday_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.holiday_history(_sales(spark, data_dir), _calendar(spark, data_dir))


def notable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.notable_dates(_sales(spark, data_dir), _calendar(spark, data_dir))


def extreme_days_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.extreme_days_per_store(_sales(spark, data_dir), _calendar(spark, data_dir), k=3)


def store_weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.store_weekday_hour_activity(_sales(spark, data_dir))


def peak_hours_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.peak_hours_per_store(_sales(spark, data_dir), k=3)


def weekday_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekday_hour_revenue(_sales(spark, data_dir))


def weekday_holiday_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.weekday_holiday_demand_model(_sales(spark, data_dir), _calendar(spark, data_dir))


def daily_records_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.daily_records_forecast(_sales(spark, data_dir), _calendar(spark, data_dir))


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.demand_forecast_backtest(_sales(spark, data_dir), _calendar(spark, data_dir))


def morning_preparation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.morning_preparation_plan(_sales(spark, data_dir))


# Data quality.


def grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grain_profile(_sales(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_profile(_sales(spark, data_dir))


def lines_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lines_per_record(_sales(spark, data_dir))


def store_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.store_trading_gaps(_sales(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(_sales(spark, data_dir))


def store_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.store_name_variants(_sales(spark, data_dir))


# Approximations.


def approx_records_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_records_by_store_month(_sales(spark, data_dir))


def approx_record_value_quantiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_record_value_quantiles_by_store(_sales(spark, data_dir))


def approx_top_products_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products_by_frequency(_sales(spark, data_dir))


def approx_daily_records_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_records_median(_sales(spark, data_dir))


# Register export loading.


def ingest_pos_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export, write the curated rows and the quarantine, return the curated rows."""
    folder = run_folder(spark, "pos_export_load")
    curated, quarantine = f"{folder}/curated", f"{folder}/quarantine"
    pos_export.load_pos_export(spark, read_export_lines(spark, data_dir), curated, quarantine)
    return spark.read.parquet(curated)


def pos_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_export.pos_export_rejects(read_export_lines(spark, data_dir))


def pos_export_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_export.pos_export_reject_summary(read_export_lines(spark, data_dir))


def restated_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.restated_store_days(read_export_lines(spark, data_dir))


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export with corrections; returns the lines that were corrected."""
    folder = run_folder(spark, "corrected_export_load")
    recovery.load_with_corrections(spark, read_export_lines(spark, data_dir), folder)
    return recovery.recovered_lines(spark, folder)


def nightly_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A history begun with the transactions and extended by the exports; returns its daily summary."""
    folder = run_folder(spark, "history")
    history.start_history(spark, _sales(spark, data_dir), folder)
    history.load_exports(spark, read_export_lines(spark, data_dir), folder)
    return history.daily_summary(spark, folder)
