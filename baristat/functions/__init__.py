"""Column expressions shared by all analyses."""

from baristat.functions.calendar import (
    hour_of_time,
    month_start,
    weekday_name,
    weekday_number,
)
from baristat.functions.measures import (
    line_value,
    lines,
    records,
    revenue,
    rows,
    units,
)
from baristat.functions.numeric import pct_change, round_ratio, scaled_integer
from baristat.functions.product_names import cup_size

__all__ = [
    "cup_size",
    "hour_of_time",
    "line_value",
    "lines",
    "month_start",
    "pct_change",
    "records",
    "revenue",
    "round_ratio",
    "rows",
    "scaled_integer",
    "units",
    "weekday_name",
    "weekday_number",
]
