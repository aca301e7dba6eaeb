"""Laws that tie the analyses together, checked on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from baristat.plans import analyses, jobs, report
from baristat.sources.tables import read_calendar, read_transactions


def test_revenue_sums_to_total(spark, sample_dir):
    total = jobs.overall_kpis(spark, sample_dir).first()["total_revenue"]
    stores = jobs.store_kpis(spark, sample_dir).agg(F.sum("revenue")).first()[0]
    cats = jobs.category_revenue(spark, sample_dir).agg(F.sum("category_revenue")).first()[0]
    months = jobs.monthly_revenue_trend(spark, sample_dir).agg(F.sum("revenue")).first()[0]
    undated = read_transactions(spark, sample_dir).where(F.col("transaction_date").isNull())
    undated_rev = undated.agg(F.sum(F.col("unit_price") * F.col("transaction_qty"))).first()[0] or 0
    assert stores == total and cats == total and months + undated_rev == total


def test_distinct_records_are_not_additive_but_bounded(spark, sample_dir):
    total = jobs.overall_kpis(spark, sample_dir).first()["transactions_records"]
    per_store = jobs.store_kpis(spark, sample_dir).agg(F.sum("transactions")).first()[0]
    assert per_store >= total


def test_store_comparison_equals_store_kpis(spark, sample_dir):
    a = {tuple(r) for r in jobs.store_kpis(spark, sample_dir).collect()}
    b = {
        (r.store_location, r.total_revenue, r.total_units, r.transactions_records)
        for r in jobs.store_comparison(spark, sample_dir).collect()
    }
    assert a == b


def test_quantity_means_agree(spark, sample_dir):
    q = {tuple(r) for r in jobs.avg_quantity_by_store(spark, sample_dir).collect()}
    v = {(r[0], r[1]) for r in jobs.avg_record_value_by_store(spark, sample_dir).collect()}
    assert q == v


def test_selection_comparison_without_selection_equals_holiday_comparison(spark, sample_dir):
    sales, cal = read_transactions(spark, sample_dir), read_calendar(spark, sample_dir)
    a = analyses.holiday_vs_weekday_baseline(sales, cal).collect()
    b = report.selection_holiday_comparison(sales, cal).collect()
    assert a == b


def test_holiday_counts_do_not_move_baselines(spark, sample_dir):
    sales, cal = read_transactions(spark, sample_dir), read_calendar(spark, sample_dir)
    holidays = [r.holiday_date for r in cal.collect()]
    doubled = sales.unionByName(sales.where(F.col("transaction_date").isin(holidays)))
    base = analyses.holiday_vs_weekday_baseline(sales, cal).select(
        "store_location", "transaction_date", "normal_weekday_average"
    )
    moved = analyses.holiday_vs_weekday_baseline(doubled, cal).select(
        "store_location", "transaction_date", "normal_weekday_average"
    )
    assert sorted(base.collect()) == sorted(moved.collect())


def test_avg_daily_records_equals_store_daily_baseline(spark, sample_dir):
    a = {r[0]: r[1] for r in jobs.avg_daily_records(spark, sample_dir).collect()}
    b = {
        r[0]: r[1]
        for r in jobs.store_daily_baseline(spark, sample_dir)
        .select("store_location", "store_daily_average")
        .distinct()
        .collect()
    }
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_cube_subtotals_equal_sum_of_level_below(spark, sample_dir):
    cube = jobs.store_month_category_cube(spark, sample_dir)
    lvl0 = cube.where("level = 0").groupBy("store_location", "month_start").agg(F.sum("revenue").alias("s"))
    lvl1 = cube.where("level = 1").select("store_location", "month_start", F.col("revenue").alias("s"))
    assert sorted(lvl0.collect()) == sorted(lvl1.collect())
    grand = cube.where("level = 3").first()["revenue"]
    assert grand == cube.where("level = 2").agg(F.sum("revenue")).first()[0]


def test_slice_law(spark, sample_dir):
    sales = read_transactions(spark, sample_dir)
    sliced = report.slice_sales(sales, None, "2023-04-01", "2023-09-30")
    direct = sales.where(F.col("transaction_date").between("2023-04-01", "2023-09-30"))
    assert sliced.count() == direct.count()
    assert (
        analyses.overall_kpis(sliced).first() == analyses.overall_kpis(direct).first()
    )


def test_every_export_line_lands_in_exactly_one_table(spark, sample_dir):
    good = jobs.ingest_pos_export(spark, sample_dir).select("source_file", "line_no")
    bad = jobs.pos_export_rejects(spark, sample_dir).select("source_file", "line_no")
    from baristat.sources.tables import read_export_lines

    lines = read_export_lines(spark, sample_dir).select("source_file", "line_no").distinct()
    assert good.join(bad, ["source_file", "line_no"]).count() == 0
    assert good.count() + bad.count() == lines.count()
