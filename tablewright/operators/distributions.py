"""Aggregations for distribution plots: bins, histograms, density grids and density curves."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.functions.rules import cut, histogram_bin
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.operators.quantiles import Quantile, aggregate
from tablewright.operators.reshape import melt
from tablewright.sources.tables import literal_table

# Bin width for density curves, as a fraction of the bandwidth. Values in a bin are replaced by their mean.
# The error is second order: below 0.03% even six bandwidths away from the data.
DENSITY_RESOLUTION = 1 / 128


def equal_width_edges(df: DataFrame, column: str, bins: int) -> list[float]:
    """Return the distinct edges that split a column's range into equal-width bins."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return (
        []
        if low is None
        else sorted({low + (high - low) * step / bins for step in range(bins)} | {high})
    )


def equal_frequency_edges(df: DataFrame, column: str, bins: int) -> list[float]:
    """Return the distinct exact quantiles that split a column into equal-frequency bins."""
    edges_df = aggregate(
        df,
        [],
        {f"edge_{step}": Quantile(column, step / bins) for step in range(bins + 1)},
    )
    return sorted(set(edges_df.first()) - {None})


def aggregate_by_bin(
    df: DataFrame,
    column: str,
    edges: Mapping[str, Sequence[float]],
    measures: Mapping[str, Column | Quantile],
) -> DataFrame:
    """Aggregate over right-closed bins of a column for each binning ``method`` in ``edges``.

    The first bin includes its lower edge, and a single edge produces one bin. Empty bins have null measures.
    """
    bounds = {
        method: [*points, *points] if len(points) == 1 else points
        for method, points in edges.items()
    }
    bins = [
        (method, bin_number, float(low), float(high))
        for method, points in bounds.items()
        for bin_number, (low, high) in enumerate(pairwise(points), start=1)
    ]
    bin_exprs = {
        method: (
            cut(column, points, range(1, len(points)), include_lowest=True)
            if points
            else F.lit(None)
        )
        for method, points in bounds.items()
    }
    stats_df = aggregate(
        melt(df, bin_exprs, df.columns, "method", "bin", "int"),
        ["method", "bin"],
        measures,
    )
    all_bins_df = literal_table(
        df.sparkSession, bins, "method string, bin int, low double, high double"
    )
    return all_bins_df.join(stats_df, ["method", "bin"], "left")


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram per column and group, including empty bins. All groups share a column's bin edges."""
    values_df = melt(df, columns, by).dropna(subset="value")
    ranges_df = values_df.groupBy("column_name").agg(
        F.min("value").alias("_min"), F.max("value").alias("_max")
    )
    keys = ["column_name", *by, "_min", "_max"]
    bin_number = histogram_bin("value", "_min", "_max", bins).alias("bin")
    # Safe to broadcast: there is one row per listed column, regardless of table size.
    counts_df = (
        values_df.join(F.broadcast(ranges_df), "column_name")
        .groupBy(*keys, bin_number)
        .count()
    )
    histograms_df = counts_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_counts"),
        F.sum("count").alias("_total"),
    )
    width = (F.col("_max") - F.col("_min")) / bins
    n = fill_null(F.try_element_at("_counts", "bin"), 0)
    return histograms_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        "column_name",
        *by,
        "bin",
        (F.col("_min") + (F.col("bin") - 1) * width).alias("low"),
        (F.col("_min") + F.col("bin") * width).alias("high"),
        n.alias("n"),
        (n / F.col("_total")).alias("share"),
    )


def equal_width_bins(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, Column]:
    """Return an equal-width bin expression for each column, based on its range in ``df``."""
    ranges = df.agg(
        *(F.array(F.min(name), F.max(name)).cast("array<double>") for name in columns)
    ).first()
    return {
        name: histogram_bin(
            name, F.lit(low).cast("double"), F.lit(high).cast("double"), bins
        )
        for name, (low, high) in zip(columns, ranges, strict=True)
    }


def grid_counts(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Return the row count and centroid (``mean_x``, ``mean_y``) of each non-empty cell in a square grid."""
    points_df = df.dropna(subset=[x, y])
    bin_exprs = equal_width_bins(points_df, [x, y], bins)
    return points_df.groupBy(
        bin_exprs[x].alias("x_bin"), bin_exprs[y].alias("y_bin")
    ).agg(F.count("*").alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"))


def density_curves(
    df: DataFrame, column: str, by: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Compute each group's Gaussian kernel density estimate at evenly spaced points over its range.

    The bandwidth follows Scott's rule. Values are pre-aggregated into narrow bins, so the kernel is evaluated
    per bin rather than per row. Groups with fewer than two distinct values are omitted.
    """
    values_df = df.select(*by, column).dropna(subset=column)
    stats_df = values_df.groupBy(*by).agg(
        (F.stddev(column) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        F.min(column).alias("_min"),
        F.max(column).alias("_max"),
    )
    bin_number = F.floor(
        F.try_divide(
            F.col(column) - F.col("_min"), F.col("bandwidth") * DENSITY_RESOLUTION
        )
    )
    binned_df = (
        join_lookup(
            values_df, broadcast_if_small(stats_df.filter("_max > _min")), by, "inner"
        )
        .groupBy(*stats_df.columns, bin_number.alias("_cell"))
        .agg(F.count("*").alias("_rows"), F.avg(column).alias("_centre"))
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn(
            "x",
            F.col("_min")
            + F.col("point") * (F.col("_max") - F.col("_min")) / (num_points - 1),
        )
    )
    distance = (F.col("x") - F.col("_centre")) / F.col("bandwidth")
    kernel = F.exp(-distance * distance / 2) / (
        F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    density = F.sum(F.col("_rows") * kernel) / F.sum("_rows")
    return binned_df.groupBy(*by, "point", "x", "bandwidth").agg(
        density.alias("density")
    )
