"""Array expressions for list literals stored as strings, positional arrays and vectors.

For wide tables, wrap the columns in ``F.array(...)`` to compute row-wise sums, counts or spacing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName, to_column
from tablewright.functions.numbers import fill_null
from tablewright.functions.strings import matches

LIST_ITEM = "(?:'([^']*+)'|None)"
# Possessive quantifiers avoid per-item stack usage in the regex engine on long lists.
LIST_LITERAL = rf" *+\[ *+(?:{LIST_ITEM}(?: *+, *+{LIST_ITEM})*+)? *+\] *+"
NUMERIC_ID = "[0-9]{1,9}"


def parse_list_literal(text: ColumnOrName) -> Column:
    """The items of a text such as ``['7', '243', None]``, with None as ''; null if it is malformed."""
    return F.when(
        matches(text, LIST_LITERAL),
        F.regexp_extract_all(to_column(text), F.lit(LIST_ITEM), 1),
    )


def first_id(items: ColumnOrName) -> Column:
    """Return the first element as an int, or null if it is not a numeric ID."""
    first = F.get(items, 0)
    return F.when(matches(first, NUMERIC_ID), first).cast("int")


def last_id(items: ColumnOrName) -> Column:
    """Return the last numeric ID in the array as an int."""
    return F.try_element_at(
        F.filter(items, lambda item: matches(item, NUMERIC_ID)), F.lit(-1)
    ).cast("int")


def list_count(values: ColumnOrName) -> Column:
    """Count the non-null elements, returning 0 for a null array."""
    return fill_null(F.array_size(F.array_compact(values)), 0)


def list_sum(values: ColumnOrName) -> Column:
    """Sum the non-null elements, returning 0 if there are none."""
    return fill_null(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + fill_null(value, 0.0)),
        0.0,
    )


def elements_at(values: ColumnOrName, positions: Sequence[int]) -> Column:
    """Select the elements at the given 1-based positions, in array order. Out-of-range positions yield null."""
    return (
        F.array(*(F.get(values, pos - 1) for pos in sorted(positions)))
        if positions
        else F.slice(values, 1, 0)
    )


def is_finite_vector(values: ColumnOrName, size: int) -> Column:
    """Check whether an array has exactly ``size`` elements, none of them null, NaN or infinite."""
    all_finite = F.forall(
        values, lambda value: fill_null(F.abs(value) < math.inf, False)
    )
    return (F.array_size(values) == size) & all_finite
