"""Rule-based row validation, and rejection of files that contain an invalid row."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import broadcast_if_small, join_lookup


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on a column's values. Bounds are inclusive, and nulls pass unless ``required`` is set."""

    low: float | None = None
    high: float | None = None
    allowed: tuple = ()
    required: bool = False

    def broken_by(self, value: Column) -> Column:
        """Return true where the value violates the rule, and false or null otherwise."""
        is_invalid = value.isNull() if self.required else F.lit(False)
        if self.low is not None:
            is_invalid |= value < self.low
        if self.high is not None:
            is_invalid |= value > self.high
        if self.allowed:
            is_invalid |= ~value.isin(*self.allowed)
        return is_invalid


def validate_rows(df: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Add ``reasons`` (the sorted, comma-separated names of columns that fail validation) and ``row_valid``."""
    violations = [
        F.when(rules[name].broken_by(F.col(name)), name) for name in sorted(rules)
    ]
    return df.withColumn("reasons", F.concat_ws(",", *violations)).withColumn(
        "row_valid", F.col("reasons") == ""
    )


def validate_files(
    df: DataFrame, rules: Mapping[str, ColumnRule], file_column: str
) -> DataFrame:
    """Apply :func:`validate_rows` and add ``file_accepted``, which is true if every row in the file is valid."""
    validated_df = validate_rows(df, rules)
    rejected_files = (
        validated_df.filter("NOT row_valid")
        .select(file_column, F.lit(True).alias("_refused"))
        .distinct()
    )
    flagged_df = join_lookup(
        validated_df, broadcast_if_small(rejected_files), [file_column]
    )
    return flagged_df.withColumn("file_accepted", F.isnull("_refused")).drop("_refused")
