"""Means and centred cross products of many columns, computed in one scan.

These are sufficient statistics for correlation, variance inflation factors and least squares. Each task computes
them with matrix products, which for dozens of columns is far cheaper than one SQL aggregate per column pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PAIR_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, ss_a double, ss_b double, sp double"
# If centring reduces a sum of squares below this fraction, catastrophic cancellation makes it unreliable.
CANCELLATION_THRESHOLD = 1e-4


def co_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute co-moments for each group and pair of column indices ``a <= b``, over pairwise complete rows.

    ``n`` is the row count, ``ss_a`` and ``ss_b`` are the sums of squared deviations from ``mean_a`` and ``mean_b``,
    and ``sp`` is the sum of products of deviations. A constant column has a sum of squares of exactly 0. Pairs with
    no complete rows are omitted. ``by`` is intended for low-cardinality grouping keys.
    """
    numeric_df = df.select(
        *by,
        *(F.col(name).cast("double").alias(f"_x{i}") for i, name in enumerate(columns)),
    )
    schema = StructType(
        [*(df.schema[key] for key in by), *StructType.fromDDL(PAIR_SCHEMA)]
    )
    partial_moments = numeric_df.mapInArrow(
        lambda batches: _partition_moments(batches, list(by)), schema
    )

    window = Window.partitionBy(*by, "a", "b")
    n = F.col("n")
    # Shift by the minimum mean so that equal means have a delta of exactly 0.
    shifted = {
        f"_{side}": F.col(f"mean_{side}") - F.min(f"mean_{side}").over(window)
        for side in "ab"
    }
    centred = {
        name: F.col(name) - F.sum(n * F.col(name)).over(window) / F.sum(n).over(window)
        for name in shifted
    }
    delta_a, delta_b = F.col("_a"), F.col("_b")
    return (
        partial_moments.withColumns(shifted)
        .withColumns(centred)
        .groupBy(*by, "a", "b")
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * F.col("mean_a")) / F.sum(n)).alias("mean_a"),
            (F.sum(n * F.col("mean_b")) / F.sum(n)).alias("mean_b"),
            F.sum(F.col("ss_a") + n * delta_a * delta_a).alias("ss_a"),
            F.sum(F.col("ss_b") + n * delta_b * delta_b).alias("ss_b"),
            F.sum(F.col("sp") + n * delta_a * delta_b).alias("sp"),
        )
    )


def scatter_matrix(
    moments: pd.DataFrame, num_columns: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and scatter matrix from co-moments computed over complete rows."""
    a = moments["a"].to_numpy(int)
    b = moments["b"].to_numpy(int)
    means = np.zeros(num_columns)
    scatter = np.zeros((num_columns, num_columns))
    means[a] = moments["mean_a"]
    scatter[a, b] = scatter[b, a] = moments["sp"]
    return int(max(moments["n"], default=0)), means, scatter


def _partition_moments(
    batches: Iterator[pa.RecordBatch], by: list[str]
) -> Iterator[pa.RecordBatch]:
    group_moments: dict[tuple, np.ndarray] = {}
    for batch in batches:
        matrix = np.column_stack(
            [values.to_numpy(False) for values in batch.columns[len(by) :]]
        )
        for key, rows in _group_row_indices(batch, by):
            moments = _block_moments(matrix[rows])
            group_moments[key] = (
                _merge_moments(group_moments[key], moments)
                if key in group_moments
                else moments
            )
    for key, (n, mean, ss, sp) in group_moments.items():
        a, b = np.nonzero(np.triu(n))
        int_columns = [a.astype("int32"), b.astype("int32"), n[a, b].astype("int64")]
        moment_columns = [mean[a, b], mean[b, a], ss[a, b], ss[b, a], sp[a, b]]
        names = [*by, *(field.split()[0] for field in PAIR_SCHEMA.split(","))]
        yield pa.record_batch(
            [
                *(pa.repeat(value, len(a)) for value in key),
                *int_columns,
                *moment_columns,
            ],
            names=names,
        )


def _group_row_indices(
    batch: pa.RecordBatch, by: list[str]
) -> list[tuple[tuple, np.ndarray | slice]]:
    """Return the key and row indices of each group in a batch."""
    if not by:
        return [((), slice(None))]
    indexed = pa.table(batch.select(by)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    keys = zip(*(groups[name] for name in by), strict=True)
    return [
        (key, rows.values.to_numpy())
        for key, rows in zip(keys, groups["_row_list"], strict=True)
    ]


def _block_moments(x: np.ndarray) -> np.ndarray:
    """Compute the n, mean, ss and sp matrices. Entry [a, b] describes column a over rows where b is also present."""
    present = ~np.isnan(x)
    shift = np.nan_to_num(x[present.argmax(axis=0), np.arange(x.shape[1])])
    shifted = np.where(present, x - shift, 0.0)
    mask = present.astype(float)
    n = mask.T @ mask
    sums = shifted.T @ mask
    sum_squares = (shifted * shifted).T @ mask
    means = sums / np.maximum(n, 1)
    ss = sum_squares - sums * means
    moments = np.stack(
        [n, shift[:, None] + means, ss, shifted.T @ shifted - sums * means.T]
    )
    for a, b in zip(
        *np.nonzero(ss < CANCELLATION_THRESHOLD * sum_squares), strict=True
    ):
        pair_values = x[present[:, a] & present[:, b]][:, [a, b]]
        pair_means = pair_values[0] + (pair_values - pair_values[0]).mean(axis=0)
        scatter = (pair_values - pair_means).T @ (pair_values - pair_means)
        moments[1:, a, b] = pair_means[0], scatter[0, 0], scatter[0, 1]
        moments[1:, b, a] = pair_means[1], scatter[1, 1], scatter[0, 1]
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows using the pairwise update of Chan, Golub and LeVeque."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    delta = right[1] - left[1]
    mean = np.where(left[0] == 0, right[1], left[1] + right_weight * delta)
    weighted_delta = left[0] * right_weight * delta
    ss = left[2] + right[2] + weighted_delta * delta
    sp = left[3] + right[3] + weighted_delta * delta.T
    return np.stack([n, mean, ss, sp])
