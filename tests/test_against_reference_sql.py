"""Every analysis with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from baristat.plans import jobs
from baristat.plans.oracle import oracle_queries
from tests.helpers import assert_same_rows, duckdb_rows

REFERENCE = oracle_queries()
# Analyses whose reference mixes floating-point means; compared with a tolerance.
LOOSE = {"holiday_history", "monthly_price_volume_mix", "monthly_growth_decomposition", "weekday_baseline", "store_daily_baseline"}


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_sample_matches_reference(spark, sample_dir, name):
    df = getattr(jobs, name)(spark, sample_dir)
    cols, want = duckdb_rows(sample_dir, REFERENCE[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), want, rel=1e-6 if name in LOOSE else 1e-9)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_odd_rows_match_reference(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, want = duckdb_rows(odd_dir, REFERENCE[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), want, rel=1e-6 if name in LOOSE else 1e-9)
