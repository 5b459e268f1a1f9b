"""Aggregate expressions whose result does not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from tillhouse.functions.money import as_column, from_cents, to_cents


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum amounts with cent precision, returning null if every amount is null."""
    return from_cents(F.sum(to_cents(amount)))


def sum_cents(amount: Column | str) -> Column:
    """Sum amounts as integer cents for further aggregation, treating nulls as 0."""
    return sum_or_zero(to_cents(amount))


def most_frequent(value: Column | str, occurrences: Column | str) -> Column:
    """Return the most frequent non-null value, given one row per value with its count; ties go to the smallest.

    Using pre-aggregated counts keeps one candidate per group in memory, whereas Spark's `mode`
    buffers every distinct value.
    """
    value = as_column(value)
    candidate = struct((-as_column(occurrences)).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]
