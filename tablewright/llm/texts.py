"""Column expressions shared by the corpus operators. Null text is treated as empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName
from tablewright.functions.numbers import fill_null

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"
KEY_BYTES = 12


def utf8(text: ColumnOrName = "text") -> Column:
    """Return the text as UTF-8 bytes."""
    return fill_null(text, "").cast("binary")


def words(text: ColumnOrName = "text", pattern: str = WORD) -> Column:
    """Split the text into an array of words, preserving order."""
    return F.regexp_extract_all(fill_null(text, ""), F.lit(pattern), 0)


def word_count(text: ColumnOrName = "text", pattern: str = WORD) -> Column:
    """Count the words in the text."""
    return F.size(words(text, pattern)).cast("long")


def content_key(content: ColumnOrName) -> Column:
    """Return the SHA-256 of ``content`` truncated to 96 bits, a compact key to shuffle instead of the content.

    With a hundred billion distinct values, the probability of any collision is under one in ten million.
    """
    return F.substring(F.unhex(F.sha2(content, 256)), 1, KEY_BYTES)


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
