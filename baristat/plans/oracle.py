"""Reference SQL for the analyses, used to test them.

Each ``sql/<name>.sql`` file states in DuckDB SQL what the analysis of that name
returns, over the tables ``coffee_transactions``, ``holiday_calendar`` and
``register_export`` registered as views. Ratios are rounded exactly with integer
arithmetic, the same rule the analyses use.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """All reference SQL texts keyed by analysis name."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
