"""Null-safe arithmetic.

Missing values are always null in this library, never NaN: Spark orders NaN above every number, so a NaN score would
exceed any threshold.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigmatide.defaults import EPSILON


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, in a form that supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column | str) -> Column:
    """Return true for finite positive numbers, in a form that supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0.0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, else null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, else null."""
    value = as_column(value)
    return F.when(is_positive(value), value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null where the denominator is below ``EPSILON``."""
    denominator = as_column(denominator)
    return as_column(numerator) / F.when(denominator >= EPSILON, denominator)


def fraction_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 where the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of several columns."""
    return reduce(operator.add, terms)


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Return true where none of the columns is null."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def classify_direction(
    value: Column | str, lower: Column | float, upper: Column | float
) -> Column:
    """Return ``High`` above ``upper``, ``Low`` below ``lower``, and ``Normal`` otherwise (including for null)."""
    value = as_column(value)
    return F.when(value > upper, "High").when(value < lower, "Low").otherwise("Normal")
