"""Expressions for rule-based classification, recoding and binning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName, to_column

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
EDGE_TOLERANCE = 1e-9


def first_match(rules: Iterable[tuple[Column, object]], default=None) -> Column:
    """Return the result of the first matching ``(condition, result)`` rule, or ``default`` if none match."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def replace_where(value: ColumnOrName, condition: Column, replacement) -> Column:
    """Return ``replacement`` where the condition is true, and ``value`` where it is false or null."""
    return F.when(condition, replacement).otherwise(to_column(value))


def recode(value: ColumnOrName, mapping: Mapping) -> Column:
    """Map values to their canonical form, leaving unmapped values unchanged."""
    value = to_column(value)
    return first_match(((value == old, new) for old, new in mapping.items()), value)


def classify_by_substring(
    text: ColumnOrName, mapping: Mapping[str, str], default=None
) -> Column:
    """Return the label of the first substring, in mapping order, that occurs in ``text``."""
    return first_match(
        (
            (to_column(text).contains(substring), label)
            for substring, label in mapping.items()
        ),
        default,
    )


def classify_by_prefix(
    text: ColumnOrName, mapping: Mapping[str, str], default=None
) -> Column:
    """Return the label of the first prefix, in mapping order, that ``text`` starts with."""
    return first_match(
        (
            (to_column(text).startswith(prefix), label)
            for prefix, label in mapping.items()
        ),
        default,
    )


def cut(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence,
    include_lowest: bool = False,
) -> Column:
    """Bin ``value`` into right-closed intervals defined by ``edges``. Return the label, or null if out of range."""
    value = to_column(value)
    meets_lower_bound = value >= edges[0] if include_lowest else value > edges[0]
    rules = (
        (value <= edge, label) for edge, label in zip(edges[1:], labels, strict=True)
    )
    return F.when(meets_lower_bound, first_match(rules))


def unit_bin(value: ColumnOrName) -> Column:
    """Assign right-closed bins of width 1, numbered by their upper edge. All values up to 1 go in bin 1."""
    value = to_column(value)
    return F.when(value <= 1, 1).otherwise(F.ceil(value)).try_cast("int")


def histogram_bin(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, num_bins: int
) -> Column:
    """Assign 1-based, equal-width, left-closed bins over ``[low, high]``. The last bin includes ``high``."""
    offset = to_column(value) - to_column(low)
    width = to_column(high) - to_column(low)
    bin_index = F.when(width == 0, 1).otherwise(
        F.floor(num_bins * offset / width + EDGE_TOLERANCE) + 1
    )
    return F.when(offset.isNotNull(), F.least(bin_index, F.lit(num_bins))).cast("int")
