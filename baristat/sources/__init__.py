"""Readers for the transaction table, the holiday calendar and register exports."""

from baristat.sources.tables import (
    read_calendar,
    read_export_lines,
    read_sales_csv,
    read_transactions,
)

__all__ = ["read_calendar", "read_export_lines", "read_sales_csv", "read_transactions"]
