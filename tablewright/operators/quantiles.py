"""Exact medians and quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import join_lookup
from tablewright.operators.ordering import running_counts_near_quantiles
from tablewright.operators.reshape import melt
from tablewright.session import max_group_rows

# Maximum number of large groups to aggregate separately. Above this, all groups are treated as large.
MAX_LARGE_GROUPS = 1000

# Maps each column name to its requested quantile probabilities.
QuantileSpec = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Quantile:
    """A linearly interpolated quantile of a column's non-null values. Defaults to the median."""

    column: str
    probability: float = 0.5


def aggregate(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column | Quantile]
) -> DataFrame:
    """Run ``groupBy(by).agg(measures)``, where a measure may also be an exact :class:`Quantile`.

    Spark's ``percentile`` buffers a group's values in a single task, so it is used only for groups whose row
    count is within ``spark.tablewright.maxGroupRows``. Larger groups use a distributed ranking of their distinct
    values and keep only the two around each quantile. Both methods give the same result.
    """
    spec: dict[str, list[float]] = {}
    agg_exprs, output_cols = [], []
    for name, measure in measures.items():
        if isinstance(measure, Quantile):
            probabilities = spec.setdefault(measure.column, [])
            output_cols.append(
                F.get(f"_{measure.column}_quantiles", len(probabilities)).alias(name)
            )
            probabilities.append(float(measure.probability))
        else:
            agg_exprs.append(measure.alias(name))
            output_cols.append(F.col(name))
    aggregated = (
        _aggregate_by_group_size(df, by, agg_exprs, spec)
        if spec
        else df.groupBy(*by).agg(*agg_exprs)
    )
    return aggregated.select(*by, *output_cols)


def find_large_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the groups that have too many rows for a single task."""
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_group_rows(df.sparkSession))
    )


def _aggregate_by_group_size(
    df: DataFrame, by: Sequence[str], agg_exprs: Sequence[Column], spec: QuantileSpec
) -> DataFrame:
    sizes = find_large_groups(df, by)
    large_groups = sizes.limit(MAX_LARGE_GROUPS + 1).toArrow()
    if not len(large_groups):
        return _aggregate_small_groups(df, by, agg_exprs, spec)
    if not by or len(large_groups) > MAX_LARGE_GROUPS:
        return _aggregate_by_rank(df, by, agg_exprs, spec)
    keys = F.broadcast(
        df.sparkSession.createDataFrame(large_groups, sizes.schema).select(*by)
    )
    small_groups = _aggregate_small_groups(
        join_lookup(df, keys, by, "left_anti"), by, agg_exprs, spec
    )
    return small_groups.unionByName(
        _aggregate_by_rank(join_lookup(df, keys, by, "left_semi"), by, agg_exprs, spec)
    )


def _aggregate_small_groups(
    df: DataFrame, by: Sequence[str], agg_exprs: Sequence[Column], spec: QuantileSpec
) -> DataFrame:
    quantile_exprs = [
        F.percentile(name, probabilities).alias(f"_{name}_quantiles")
        for name, probabilities in spec.items()
    ]
    return df.groupBy(*by).agg(*agg_exprs, *quantile_exprs)


def _aggregate_by_rank(
    df: DataFrame, by: Sequence[str], agg_exprs: Sequence[Column], spec: QuantileSpec
) -> DataFrame:
    long_df = melt(
        df, {f"_{name}": F.col(name) for name in spec}, by, "_column", "_number"
    )
    # Keep nulls with a count of zero so that all-null groups still appear in the output.
    counts = long_df.groupBy(*by, "_column", "_number").agg(
        F.count("_number").alias("_copies")
    )
    all_probabilities = sorted(set().union(*spec.values()))
    ranked = running_counts_near_quantiles(
        counts, ["_number"], "_copies", all_probabilities, [*by, "_column"]
    )

    def build_quantile(name: str, probability: float) -> Column:
        return _value_at(
            "_number",
            F.when(
                F.col("_column") == f"_{name}", (F.col("seen_total") - 1) * probability
            ),
        )

    quantile_exprs = [
        F.array(
            *(build_quantile(name, probability) for probability in probabilities)
        ).alias(f"_{name}_quantiles")
        for name, probabilities in spec.items()
    ]
    quantiles = ranked.groupBy(*by).agg(*quantile_exprs)
    return (
        join_lookup(df.groupBy(*by).agg(*agg_exprs), quantiles, by)
        if agg_exprs
        else quantiles
    )


def _value_at(column: str, position: Column) -> Column:
    """Build an aggregate that interpolates the value at a 0-based ``position`` using the running count ``seen``."""
    low, high = (
        F.min(F.when(F.col("seen") > index, F.col(column)))
        for index in (F.floor(position), F.ceil(position))
    )
    fraction = F.max(position - F.floor(position))
    return F.when(low == high, low).otherwise((1 - fraction) * low + fraction * high)


def weighted_medians(
    counts: DataFrame, column: str, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` for groups of any size, counting each non-null value ``count_col`` times."""
    value_counts = (
        counts.dropna(subset=column)
        .groupBy(*by, column)
        .agg(F.sum(count_col).alias(count_col))
    )
    ranked = running_counts_near_quantiles(value_counts, [column], count_col, [0.5], by)
    return ranked.groupBy(*by).agg(
        _value_at(column, (F.col("seen_total") - 1) / 2).alias("median")
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float | None]:
    """Return the given quantile of each column over the whole table."""
    return (
        aggregate(df, [], {name: Quantile(name, probability) for name in columns})
        .first()
        .asDict()
    )
