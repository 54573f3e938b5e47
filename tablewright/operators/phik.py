"""The phi-k correlation coefficient for numeric and categorical columns.

Based on Baak, Koopman, Snoek and Klous (2020): the chi-square statistic of two columns is interpreted as that
of a binned bivariate normal distribution, and phi-k is the correlation of that distribution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.functions.rules import histogram_bin
from tablewright.operators.correlation import STRONG_CORRELATION
from tablewright.operators.joins import join_lookup
from tablewright.session import checkpoint

NUMERIC_BINS = 10
# The normal distribution is binned over this many standard deviations on either side of the mean.
INTEGRATION_BOUND = 5.0
INTEGRATION_NODES = 2000
# Maximum ratio between the bin counts of the two axes. Finer binning no longer changes the result.
MAX_ASPECT = 256


def phik_pairs(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    by: Sequence[str] = (),
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Compute ``chi2`` and ``phik`` per group and column pair, over the ``n`` rows where both are non-null.

    Both statistics are null if either column is constant in those rows. ``strong`` flags a phi-k above ``threshold``.
    """
    names = sorted([*numeric, *categorical])
    keys = [*by, "_pair"]
    cells = checkpoint(_contingency_cells(df, names, numeric, by))
    observed = cells.dropna(subset=["_a", "_b"])
    for axis, other_axis in (("_a", "_b"), ("_b", "_a")):
        marginals = cells.dropna(subset=["_a", "_b"]).groupBy(*keys, axis)
        marginals = marginals.agg(
            F.sum("count").alias(f"{axis}_total"),
            F.min(other_axis).alias(f"{axis}_start"),
        )
        observed = join_lookup(observed, marginals, [*keys, axis])
    # Chi-square is n * (sum of count^2 / (row total * column total) - 1), so empty cells can be omitted.
    association = F.sum(
        (F.col("count") / F.col("_a_total")) * (F.col("count") / F.col("_b_total"))
    )
    stats = observed.groupBy(*keys).agg(
        F.sum("count").alias("n"),
        F.greatest(F.sum("count") * (association - 1), F.lit(0.0)).alias("chi2"),
        F.count_if(F.col("_b") == F.col("_a_start")).alias("_rows"),
        F.count_if(F.col("_a") == F.col("_b_start")).alias("_columns"),
    )
    stats = stats.withColumn(
        "chi2", F.when(F.least("_rows", "_columns") >= 2, F.col("chi2"))
    )
    stats = stats.withColumn(
        "phik",
        F.pandas_udf(_phik_from_chi2_batch, "double")("chi2", "n", "_rows", "_columns"),
    )
    features_a, features_b = zip(*combinations(names, 2), strict=True)
    return join_lookup(cells.select(*keys).distinct(), stats, keys).select(
        *by,
        F.get(F.lit(list(features_a)), "_pair").alias("feature_a"),
        F.get(F.lit(list(features_b)), "_pair").alias("feature_b"),
        fill_null("n", 0).alias("n"),
        "chi2",
        "phik",
        fill_null(F.col("phik") > threshold, False).alias("strong"),
    )


def _contingency_cells(
    df: DataFrame, names: Sequence[str], numeric: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count the observed value combinations of all column pairs in a single aggregation."""
    if numeric:
        ranges = [
            F.array(F.min(name), F.max(name)).cast("array<double>").alias(f"_{name}")
            for name in numeric
        ]
        bins = {
            n: histogram_bin(n, F.get(f"_{n}", 0), F.get(f"_{n}", 1), NUMERIC_BINS)
            for n in numeric
        }
        df = join_lookup(df, df.groupBy(*by).agg(*ranges), by).withColumns(bins)
    string_df = df.select(*by, *(F.col(name).cast("string") for name in names))
    pairs = [
        F.struct(
            F.lit(pair_index).alias("_pair"), F.col(a).alias("_a"), F.col(b).alias("_b")
        )
        for pair_index, (a, b) in enumerate(combinations(names, 2))
    ]
    return (
        string_df.select(*by, F.inline(F.array(*pairs)))
        .groupBy(*by, "_pair", "_a", "_b")
        .count()
    )


def _phik_from_chi2_batch(
    chi2: pd.Series, n: pd.Series, rows: pd.Series, columns: pd.Series
) -> pd.Series:
    batch = zip(chi2, n, rows, columns, strict=True)
    return pd.Series(
        [
            math.nan if math.isnan(stats[0]) else phik_from_chi2(*stats)
            for stats in batch
        ]
    )


def phik_from_chi2(chi2: float, n: int, rows: int, columns: int) -> float:
    """Use bisection to find the correlation whose binned bivariate normal matches the table's scaled chi-square."""
    noise_pedestal = (rows - 1) * (columns - 1)
    min_bins = min(rows, columns)
    max_bins = min(max(rows, columns), MAX_ASPECT * min_bins)
    if chi2 <= noise_pedestal:
        return 0.0
    scaled_chi2 = (chi2 - noise_pedestal) / (n * (min_bins - 1) - noise_pedestal)
    if scaled_chi2 >= 1 - 1e-12:
        return 1.0
    grid = np.linspace(-8, 8, 16001)
    cdf = grid, np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in grid])
    target_chi2 = scaled_chi2 * _binned_normal_chi2(1.0, max_bins, min_bins, cdf)
    low, high = 0.0, 1.0
    while high - low > 1e-5:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _binned_normal_chi2(mid, max_bins, min_bins, cdf) < target_chi2
            else (low, mid)
        )
    return (low + high) / 2


def _binned_normal_chi2(
    rho: float, rows: int, columns: int, cdf: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute a binned bivariate normal's chi-square distance from independence, integrating column by column."""
    row_edges, column_edges = (
        np.linspace(-INTEGRATION_BOUND, INTEGRATION_BOUND, n_bins + 1)
        for n_bins in (rows, columns)
    )
    # Include the bin edges of both axes so that no interval crosses one, which keeps the rho = 1 limit exact.
    nodes = np.unique(
        np.r_[
            row_edges,
            column_edges,
            np.linspace(-INTEGRATION_BOUND, INTEGRATION_BOUND, INTEGRATION_NODES),
        ]
    )
    midpoints = (nodes[:-1] + nodes[1:]) / 2
    masses = np.diff(np.interp(nodes, *cdf))
    row_indices = np.clip(np.searchsorted(row_edges, midpoints) - 1, 0, rows - 1)
    row_masses, column_masses = (
        np.diff(np.interp(edges, *cdf)) for edges in (row_edges, column_edges)
    )
    conditional_std = max(math.sqrt(1 - rho * rho), 1e-15)

    distance = 0.0
    lower_cdf = np.interp((column_edges[0] - rho * midpoints) / conditional_std, *cdf)
    for edge, column_mass in zip(column_edges[1:], column_masses, strict=True):
        upper_cdf = np.interp((edge - rho * midpoints) / conditional_std, *cdf)
        joint = np.bincount(row_indices, masses * (upper_cdf - lower_cdf), rows)
        expected = row_masses * column_mass
        distance += ((joint - expected) ** 2 / expected).sum()
        lower_cdf = upper_cdf
    return distance
