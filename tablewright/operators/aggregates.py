"""Grouped summaries that need more than one built-in aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName
from tablewright.operators.joins import join_lookup
from tablewright.operators.ordering import top_per_group
from tablewright.session import checkpoint


def most_frequent(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the mode of each column per group, ignoring nulls and taking the smallest value on a tie.

    ``<column>_share`` is the mode's share of the non-null values. Values are counted before the per-group
    aggregation, so no task has to hold a group's frequency table in memory.
    """
    counts_df = df.groupingSets(
        [[*by, name] for name in columns], *by, *columns
    ).count()
    agg_exprs = []
    for name in columns:
        frequency = F.when(F.col(name).isNotNull(), F.col("count"))
        agg_exprs.append(
            F.min_by(name, F.when(frequency > 0, F.struct(-frequency, name))).alias(
                name
            )
        )
        agg_exprs.append((F.max(frequency) / F.sum(frequency)).alias(f"{name}_share"))
    return counts_df.groupBy(*by).agg(*agg_exprs)


def pool_rare_values(
    counts_df: DataFrame,
    column: str,
    size_col: str,
    keep: int,
    by: Sequence[str] = (),
    other_label: str = "other",
) -> DataFrame:
    """Keep each group's top ``keep`` values by ``size_col`` and sum the remaining counts under ``other_label``."""
    counts_df = checkpoint(counts_df)
    top_df = top_per_group(counts_df, [F.desc(size_col), column], keep, by).select(
        *by, column, "rank"
    )
    category = (
        F.when(F.col("rank").isNull(), other_label)
        .otherwise(F.col(column))
        .alias(column)
    )
    sums = [
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name not in (*by, column)
    ]
    return (
        join_lookup(counts_df, top_df, [*by, column]).groupBy(*by, category).agg(*sums)
    )


def share_of_total(value: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Return each report row's share of its group total, or null if the total is 0."""
    return F.try_divide(value, F.sum(value).over(Window.partitionBy(*by)))


def max_date(df: DataFrame, column: str) -> Column:
    """Return the latest date as a literal, so that filters on it are pushed down to the file scan."""
    return F.lit(df.agg(F.max(column)).first()[0]).cast("date")


def mean_gap_days(date_col: ColumnOrName) -> Column:
    """Return an aggregate for the mean number of days between consecutive distinct dates.

    The gaps sum to the overall date range, so no sort is needed.
    """
    return F.try_divide(
        F.datediff(F.max(date_col), F.min(date_col)), F.count_distinct(date_col) - 1
    )
