"""Calendar parts of dates and register times, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A register time is H:mm:ss with one or two hour digits (7:05:09 or 07:05:09).
TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$"

# English weekday names, Monday first.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday_name(date: Column) -> Column:
    """Full English weekday name (Monday ... Sunday).

    An array lookup on the weekday number; cheaper per row than formatting the
    date with a locale-aware pattern.
    """
    names = F.array(*[F.lit(name) for name in WEEKDAY_NAMES])
    return F.when(date.isNotNull(), F.element_at(names, F.weekday(date) + 1))


def weekday_number(date: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(date) + F.lit(1)).cast("int")


def month_start(date: Column) -> Column:
    """First day of the calendar month of ``date`` (years stay apart)."""
    return F.trunc(date, "month")


def hour_of_time(time_text: Column) -> Column:
    """Hour 0-23 of an ``H:mm:ss`` time string; NULL if NULL or malformed.

    The text is checked against the pattern once; the hour is then the digits
    before the first colon.
    """
    hour = F.when(time_text.rlike(TIME_PATTERN), F.substring_index(time_text, ":", 1).cast("int"))
    return F.when(hour <= 23, hour)
