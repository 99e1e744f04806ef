"""Exact sums and rounding. Reported figures never use floating-point arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type for all reported storage totals.
AMOUNT_TYPE = "decimal(25,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum over a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def nearest_hour(seconds: Column) -> Column:
    """Convert seconds to the nearest whole number of hours, rounding half away from zero."""
    return integer_divide(seconds + F.when(seconds < 0, -1800).otherwise(1800), 3600)


def percent_of(part: Column, whole: Column) -> Column:
    """Return a non-negative ``part`` as a percentage, rounded half to even to two decimals; 0 if ``whole`` is 0.

    Decimal division followed by ``bround`` rounds twice, which can turn a near tie into an exact
    tie. Using the remainder of an integer division determines the last digit exactly.
    """
    scaled = part.cast("decimal(30,2)") * 10_000
    hundredths = integer_divide(scaled, whole)
    twice_remainder = scaled % whole * 2
    round_up = (twice_remainder > whole) | (
        (twice_remainder == whole) & (hundredths % 2 == 1)
    )
    percent = (hundredths + round_up.cast("long")).cast("decimal(10,0)") / 100
    return F.when(whole != 0, percent).otherwise(0).cast("decimal(5,2)")
