"""Expressions for cleaning and parsing short strings. Whitespace always means Unicode whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName, to_column

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
UNSIGNED_INTEGER = "[0-9]+"
UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
SIGNED_DECIMAL = f"[+-]?{UNSIGNED_DECIMAL}"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(text, rf"\A{SPACE}+|(?<!{SPACE}){SPACE}++\z", "")


def squeeze(text: ColumnOrName) -> Column:
    """Trim the string and collapse each run of internal whitespace to a single space."""
    # Skipping single spaces, which need no replacement, halves the runtime on prose.
    return F.trim(F.regexp_replace(text, f"{SPACE}(?:{SPACE}+|(?<! ))", " "))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(to_column(text), F.lit(""))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the regex."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def first_item(text: ColumnOrName) -> Column:
    """Return the first item of a comma-separated list, with whitespace normalised."""
    return squeeze(F.substring_index(text, ",", 1))


def first_number(text: ColumnOrName) -> Column:
    """Extract the first run of digits as an int. Return null if there is none or it overflows."""
    return F.regexp_substr(to_column(text), F.lit(UNSIGNED_INTEGER)).try_cast("int")


def from_first_capital(text: ColumnOrName) -> Column:
    """Return the suffix starting at the first uppercase letter, or the whole string if there is none."""
    return F.coalesce(F.regexp_substr(to_column(text), F.lit(r"(?s)\p{Lu}.*")), text)


def before_first_capital(text: ColumnOrName) -> Column:
    """Return the trimmed prefix before the first uppercase letter, or the whole trimmed string if there is none."""
    return strip(F.regexp_extract(text, r"\A\P{Lu}*", 0))
