"""Missing value imputation using group statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.operators.quantiles import (
    Quantile,
    aggregate,
    find_large_groups,
    weighted_medians,
)
from tablewright.session import checkpoint


def fill_with_statistic(
    df: DataFrame,
    statistics: Mapping[str, Column | Quantile],
    by: Sequence[str] = (),
    donors: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in each named column with that column's per-group statistic.

    Statistics are computed from ``donors``, which defaults to ``df``. Nulls remain in groups with no values.
    """
    aggregations = {
        f"_{name}_fill": statistic for name, statistic in statistics.items()
    }
    fill_values = aggregate(df if donors is None else donors, by, aggregations)
    imputed = {name: F.coalesce(name, f"_{name}_fill") for name in statistics}
    return (
        join_lookup(df, broadcast_if_small(fill_values) if by else fill_values, by)
        .withColumns(imputed)
        .drop(*aggregations)
    )


def fill_with_median(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    donors: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in several columns with exact per-group medians, computed in a single aggregation."""
    return fill_with_statistic(
        df, {name: Quantile(name) for name in columns}, by, donors
    )


def _first_small_level(counts: DataFrame, keys: Sequence[str]) -> int:
    """Return the length of the shortest key prefix whose groups each fit in one task.

    A single aggregation over prefix hashes measures the group sizes at all levels.
    """
    prefix_hashes = F.array(
        *(F.xxhash64(F.lit(depth), *keys[:depth]) for depth in range(len(keys) + 1))
    )
    groups = counts.select(F.posexplode(prefix_hashes).alias("depth", "prefix"))
    max_large_depth = (
        find_large_groups(groups, groups.columns).agg(F.max("depth")).first()[0]
    )
    return 0 if max_large_depth is None else max_large_depth + 1


def fill_from_coarser_groups(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls with the median grouped by ``keys``, falling back to successively shorter key prefixes.

    The last fallback is the global median. Each level's medians include previously imputed values, and null is
    a valid group key. Rows are counted once by keys and value, every level operates on those counts, and the
    fill values are joined back once. Levels with small groups use nested windows that share a single shuffle.
    Coarser levels rank only the groups that still have nulls, and checkpoint only the originally null rows.
    """
    value = F.col(column)
    counts = checkpoint(
        df.groupBy(*keys, column)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_gap", value.isNull())
    )
    min_window_depth = _first_small_level(counts, keys)
    if min_window_depth <= len(keys):
        counts = counts.repartition(*keys[: max(min_window_depth, 1)])
        for depth in range(len(keys), min_window_depth - 1, -1):
            median = F.percentile(value, 0.5, F.col("_copies")).over(
                Window.partitionBy(*keys[:depth])
            )
            counts = counts.withColumn(column, F.coalesce(value, median))
        counts = checkpoint(counts) if min_window_depth else counts

    missing = counts.filter("_gap")
    for depth in reversed(range(min_window_depth)):
        group_keys = keys[:depth]
        unfilled = missing.filter(value.isNull())
        if unfilled.isEmpty():
            break
        donors = counts.filter("NOT _gap").union(missing)
        donors = (
            join_lookup(
                donors, unfilled.select(*group_keys).distinct(), group_keys, "left_semi"
            )
            if group_keys
            else donors
        )
        with_medians = join_lookup(
            missing, weighted_medians(donors, column, "_copies", group_keys), group_keys
        )
        missing = checkpoint(
            with_medians.withColumn(column, F.coalesce(value, "median")).drop("median")
        )
    fill_values = broadcast_if_small(missing.select(*keys, value.alias("_fill")))
    return (
        join_lookup(df, fill_values, keys)
        .withColumn(column, F.coalesce(value, "_fill"))
        .drop("_fill")
    )
