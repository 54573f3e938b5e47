"""Reshape DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName, to_column


def melt(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    keep: Sequence[str] = (),
    var_name: str = "column_name",
    value: str = "value",
    kind: str = "double",
) -> DataFrame:
    """Unpivot the given columns or named expressions to long format, so that one aggregation covers them all."""
    expressions = (
        columns
        if isinstance(columns, Mapping)
        else {column: F.col(column) for column in columns}
    )
    wide_df = df.select(
        *keep,
        *(
            expression.cast(kind).alias(name)
            for name, expression in expressions.items()
        ),
    )
    return wide_df.unpivot(list(keep), list(expressions), var_name, value)


def conditional_pivot(
    cases: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
    value: ColumnOrName,
    prefix: str = "",
) -> list[Column]:
    """Pivot over known cases by building one conditional aggregate per case.

    Unlike ``pivot``, this needs no scan for distinct values and no second shuffle. A case may reference several
    columns, and the result can be combined with other aggregates.
    """
    return [
        agg_func(F.when(case, to_column(value))).alias(prefix + name)
        for name, case in cases.items()
    ]
