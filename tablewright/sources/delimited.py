"""Read CSV and TSV files with a declared schema, and write them losslessly."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import parse_decimal
from tablewright.operators.columns import (
    require_columns,
    snake_case,
    warn_about_extra_columns,
)
from tablewright.session import prepare_session
from tablewright.sources.filesystem import find_first_existing_path
from tablewright.sources.schemas import Schema, to_ddl
from tablewright.sources.tables import replace_nan_with_null

log = logging.getLogger(__name__)

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Sentinel for nullValue: Spark substitutes it for unquoted empty fields and then reads it as null. With the
# default, the empty string, quoted empty strings would become null as well.
EMPTY_CELL = "\x00"
# Matches the header of an exported row index column, such as the one pandas writes.
INDEX_COLUMN_PATTERN = re.compile(rf"{EMPTY_CELL}|\s*|Unnamed: \d+")


def _has_unclosed_quote(spark: SparkSession, path: str) -> bool:
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace(F.col("value"), F.lit('"'))
    )
    return not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema,
    *,
    separator: str = ",",
    rename: Callable[[str], str] = snake_case,
    required: Collection[str] | None = None,
    decimal_comma: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers from the first existing path in ``paths``.

    Headers are normalised with ``rename`` and then matched to ``schema`` by name, in any order. Exported
    index columns are dropped silently, and undeclared columns are dropped with a warning. Values that
    cannot be parsed as their declared type become null.

    :param required: the columns that must be present; defaults to all.
    :param decimal_comma: accept ``0,5`` as well as ``0.5`` in double columns.
    :param multiline: quoted fields contain line breaks, so each file must be read by a single task. If false,
        the input is scanned first and multiline mode is still enabled if any line has an unclosed quote.
    """
    prepare_session(spark)
    path = find_first_existing_path(spark, [paths] if isinstance(paths, str) else paths)
    if not multiline and _has_unclosed_quote(spark, path):
        log.warning("Cells in %s hold line breaks, so its files cannot be split", path)
        multiline = True
    options = {
        **DIALECT,
        "sep": separator,
        "nullValue": EMPTY_CELL,
        "multiLine": multiline,
    }
    header_row = spark.read.options(**options).csv(path).first() or ()
    headers = [EMPTY_CELL if field is None else field for field in header_row]
    column_mapping = {
        header: rename(header)
        for header in headers
        if not INDEX_COLUMN_PATTERN.fullmatch(header)
    }
    require_columns(
        column_mapping.values(), schema if required is None else required, path
    )
    warn_about_extra_columns(column_mapping.values(), schema, path)

    output_schema = {
        name: dtype for name, dtype in schema.items() if name in column_mapping.values()
    }
    string_overrides = {
        name: "string"
        for name, dtype in output_schema.items()
        if decimal_comma and dtype == "double"
    }
    read_schema = {
        header: (output_schema | string_overrides).get(
            column_mapping.get(header), "string"
        )
        for header in headers
    }
    # With enforceSchema disabled, the job fails if any file's header differs from the first file's.
    df = (
        spark.read.options(**options, header=True, enforceSchema=False)
        .schema(to_ddl(read_schema))
        .csv(path)
    )
    df = df.withColumnsRenamed(column_mapping)
    return replace_nan_with_null(
        df.select(
            *(
                parse_decimal(c).alias(c) if c in string_overrides else c
                for c in output_schema
            )
        )
    )


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files with headers to a new directory, preserving whitespace, empty strings and microseconds."""
    options = {**DIALECT, "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    df.write.options(**options, header=True, sep=separator).csv(path)
