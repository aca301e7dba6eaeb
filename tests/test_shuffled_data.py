"""What the widest aggregates send between tasks, and that their figures stay whole."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from baristat.functions.measures import RECORDS, units
from baristat.operators.summarize import summarize
from baristat.plans import quality, report
from baristat.schema import TRANSACTION_COLUMNS, TRANSACTIONS
from tests.test_plans import plan_text


def _sales(spark, rows):
    """Rows made up for the test: id, quantity and store; the other columns are NULL."""
    blank = dict.fromkeys(TRANSACTION_COLUMNS)
    named = [blank | {"transaction_id": i, "transaction_qty": n, "store_location": store} for i, n, store in rows]
    return spark.createDataFrame([tuple(row.values()) for row in named], TRANSACTIONS)


def test_sums_are_not_kept_for_every_record_id(spark):
    plan = plan_text(report.store_scorecard(_sales(spark, [(1, 2, "North")])))
    by_id = [line for line in plan.splitlines() if re.search(r"Aggregate\(keys=\[[^]]*transaction_id", line)]
    assert by_id and not any("sum(" in line for line in by_id)


def test_distinct_records_stand_beside_other_measures(spark):
    sales = _sales(spark, [(1, 2, "North"), (1, 3, "North"), (None, 1, "North"), (None, None, None), (2, 5, None)])
    found = summarize(sales, ["store_location"], {"records": RECORDS, "units": units()})
    assert found.columns == ["store_location", "records", "units"]
    assert {tuple(r) for r in found.collect()} == {("North", 1, 6), (None, 1, 5)}
    assert [tuple(r) for r in summarize(sales.limit(0), [], {"records": RECORDS, "units": units()}).collect()] == [(0, None)]


def test_only_rows_that_may_have_copies_are_compared_whole(spark):
    sales = _sales(spark, [(1, 2, "North")] * 3 + [(1, 2, None), (None, None, None), (None, None, None), (3, 1, "South")])
    repeated = quality.exact_duplicate_rows(sales)
    assert "LeftSemi" in plan_text(repeated)
    found = {(r["transaction_id"], r["store_location"], r["copies"]) for r in repeated.collect()}
    assert found == {(1, "North", 3), (None, None, 2)}
    assert tuple(quality.grain_profile(sales).first()) == (7, 2, 2, 1, 4, 3, None, None)


def test_every_copy_is_found_among_many_rows(spark):
    ids = spark.range(20000).select(F.col("id").alias("transaction_id"))
    rows = ids.unionByName(ids.where("transaction_id % 7 = 0"))
    sales = rows.select(*(F.col(n) if n == "transaction_id" else F.lit(None).cast(TRANSACTIONS[n].dataType).alias(n) for n in TRANSACTION_COLUMNS))
    assert quality.exact_duplicate_rows(sales).agg(F.count("*"), F.sum("copies")).first()[:] == (2858, 5716)
