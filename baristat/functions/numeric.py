"""Exact rounding of ratios.

Spark and DuckDB round the quotient of two decimals differently (the quotient is
itself rounded to a fixed scale first), so a mean or a percentage that lies on a
rounding boundary can come out one cent apart. The analyses therefore express
every rounded ratio as a quotient of two integers ``n / d`` and round it once,
half away from zero, with integer arithmetic only:

    round(n / d, p) = sign(n) * sign(d) * ((2 * 10^p * |n| + |d|) div (2 * |d|)) / 10^p

The result is NULL when ``d`` is zero or either side is NULL. Everything stays a
JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def scaled_integer(col: Column, scale: int = 0) -> Column:
    """``col * 10^scale`` as an exact integer-valued ``decimal(38,0)``.

    Use it to turn a money amount with ``scale`` decimal places into an integer
    number of the smallest unit (cents for scale 2) before building a ratio.
    """
    if scale:
        col = col * F.lit(10**scale)
    return col.cast(_INT)


def round_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Round the exact quotient of two integer-valued columns, half away from zero.

    Both arguments must hold whole numbers (counts, sums of integers, or money
    already scaled to its smallest unit). Returns a ``double``.
    """
    n = numerator.cast(_INT)
    d = denominator.cast(_INT)
    unit = 10**places
    magnitude = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * unit).cast(_INT) + F.abs(d),
        F.abs(d) * F.lit(2).cast(_INT),
    )
    signed = F.signum(n) * F.signum(d) * magnitude.cast("double") / F.lit(float(unit))
    return F.when(d != 0, signed)


def pct_change(current: Column, previous: Column, scale: int = 0, places: int = 2) -> Column:
    """``(current - previous) / previous * 100``, exact and rounded once.

    ``scale`` is the number of decimal places of the two values (2 for money,
    0 for counts). NULL when ``previous`` is NULL or zero.
    """
    diff = scaled_integer(current - previous, scale) * F.lit(100).cast(_INT)
    return round_ratio(diff, scaled_integer(previous, scale), places)
