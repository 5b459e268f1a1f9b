"""Rounding and exact summation of monetary amounts.

Amounts are stored as doubles, and floating-point sums depend on the order of addition. Every job therefore
sums integer cents and converts back at the end, so totals are deterministic under any partitioning.
Cents use decimal(38,0), so sums stay exact even for outliers such as a barcode entered as a price.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint, signum, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values. Uses range comparisons to allow Parquet predicate pushdown."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def round_to(value: Column | str, decimals: int) -> Column:
    """Round a double to `decimals` places by scaling it, rounding half away from zero and scaling back.

    This rounds the binary value, so 1.005 (stored just below the midpoint) gives 1.0. Spark's built-in `round`
    uses the decimal representation and gives 1.01.
    """
    scale = float(10**decimals)
    scaled = as_column(value) * scale
    nearest = rint(scaled)
    rounded = when(
        F.abs(scaled - nearest) == 0.5, scaled + signum(scaled) * 0.5
    ).otherwise(nearest)
    # Adding zero normalises -0.0 to 0.0.
    return rounded / scale + 0.0


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer and return it as decimal(38,0)."""
    nearest = rint(value)
    # Spark casts double to decimal via a string, so use the faster cast via long when the value fits.
    return coalesce(
        nearest.try_cast("long").cast("decimal(38,0)"), nearest.cast("decimal(38,0)")
    )


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return round_to_integer(as_column(amount) * 100.0)


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an amount."""
    return as_column(cents) / 100.0


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double. Decimal division of cents would keep only six decimal places."""
    return as_column(dividend).cast("double") / as_column(divisor)


def average_order_value(revenue: Column | str, orders: Column | str) -> Column:
    """Return revenue per order rounded to two decimal places, or null if there are no orders."""
    return round_to(try_divide(revenue, orders), 2)
