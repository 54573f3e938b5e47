"""Numeric expressions that handle missing values and division by zero."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName, to_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates and comparisons treat both as missing."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, to_column(value))


def fill_null(value: ColumnOrName, default) -> Column:
    """Replace null with the constant ``default``."""
    return F.coalesce(value, F.lit(default))


def total(value: ColumnOrName) -> Column:
    """Aggregate with ``sum``, returning 0 for empty or all-null input."""
    return fill_null(F.sum(value), 0)


def varies(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Computed variance can be nonzero even for a constant."""
    return F.max(value) > F.min(value)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return fill_null(F.try_divide(numerator, denominator), 0.0)


def clip(value: ColumnOrName, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``greatest(least(...))``, this preserves nulls."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number with a point or comma as the decimal separator. Return null if invalid."""
    return F.translate(text, ",", ".").try_cast("double")


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions, or null if any of them is null."""
    return reduce(operator.add, terms)


def quadratic_terms(columns: Sequence[str]) -> dict[str, Column]:
    """Build linear, squared and pairwise interaction terms, named ``a``, ``a_x_a`` and ``a_x_b``."""
    products = {
        f"{a}_x_{b}": F.col(a) * F.col(b)
        for a, b in combinations_with_replacement(columns, 2)
    }
    return {name: F.col(name) for name in columns} | products
