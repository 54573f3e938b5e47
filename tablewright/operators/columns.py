"""Work on many columns at once: their names, their presence, and clean-up by type."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.strings import squeeze

log = logging.getLogger(__name__)

KINDS = {
    "number": NumericType,
    "text": StringType,
    "boolean": BooleanType,
    "time": (DateType, TimestampType, TimestampNTZType),
}


def lower_case(name: str) -> str:
    """A header in lower case with underscores for its blanks: ``Heart rate`` gives ``heart_rate``."""
    return "_".join(name.lower().split())


def snake_case(name: str) -> str:
    """A header with every inner capital starting a new word: ``FuelType`` gives ``fuel_type``."""
    return lower_case(re.sub(r"(?<=[^_])([A-Z])", r" \1", name))


def kind_of(data_type: DataType) -> str:
    """'number', 'text', 'boolean', 'time' or, for lists and records, 'nested'."""
    return next(
        (kind for kind, types in KINDS.items() if isinstance(data_type, types)),
        "nested",
    )


def columns_of_kind(df: DataFrame, *kinds: str) -> list[str]:
    """The names of the columns of the given kinds, in table order."""
    return [field.name for field in df.schema if kind_of(field.dataType) in kinds]


def common_columns(tables: Iterable[DataFrame]) -> list[str]:
    """The columns that all tables have, in the order of the first."""
    first, *others = tables
    return [
        name for name in first.columns if all(name in other.columns for other in others)
    ]


def require_columns(
    present: Collection[str], required: Iterable[str], what: str
) -> None:
    """Stop, before any data is read, if a required column is absent."""
    absent = [name for name in required if name not in present]
    if absent:
        raise ValueError(
            f"Required columns are absent from {what}: {', '.join(absent)}"
        )


def warn_about_extra_columns(
    present: Iterable[str], known: Collection[str], what: str
) -> list[str]:
    """Log and return the columns that nobody declared."""
    extra = [name for name in present if name not in known]
    if extra:
        log.warning("Ignoring extra columns of %s: %s", what, ", ".join(extra))
    return extra


def map_text_columns(
    df: DataFrame, change: Callable[[Column], Column] = squeeze
) -> DataFrame:
    """Apply ``change`` to every text column; by default, tidy its white space."""
    return df.withColumns(
        {name: change(F.col(name)) for name in columns_of_kind(df, "text")}
    )


def fill_nulls_by_kind(
    df: DataFrame, text: str = "unknown", number: float = -1
) -> DataFrame:
    """Mark missing texts and missing numbers with one placeholder each."""
    return df.fillna(text).fillna(number)
