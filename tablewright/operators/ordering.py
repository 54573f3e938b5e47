"""Row numbers and running totals for groups of any size.

A standard window processes each group in a single task. This module range-partitions the rows into slices
instead. Each slice is numbered or summed independently, and only one total per slice and group is needed
to compute the slice offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName
from tablewright.functions.chance import Seed, random_uniform
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.session import checkpoint, task_count

# For rank limits up to this threshold, Spark applies the per-group limit before the window's shuffle.
WINDOW_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"
SLICES_PER_PARTITION = 8


def _partition_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort ``df``. Range boundaries are sampled, so a checkpoint keeps them stable."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint(partitioned.withColumns(position_cols))


def _compute_slice_offsets(
    slice_totals: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Replace each slice's totals with the running totals before and after it, and add the group totals."""
    window, sums = Window.partitionBy(*by), {}
    for name in names:
        running_sum = F.sum(name).over(window.orderBy("_slice"))
        sums |= {
            f"_{name}_before": running_sum - F.col(name),
            f"_{name}_after": running_sum,
        }
        sums[f"{name}_total"] = F.sum(name).over(window)
    offsets = slice_totals.withColumns(sums).drop(*names)
    # Ungrouped offsets are safe to broadcast: one row per slice, and the slice count is set by configuration.
    return broadcast_if_small(offsets) if by else F.broadcast(offsets)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group as ``position`` and the group size as ``position_total``.

    Tied rows land in the same slice, so ``order_by`` should end with a unique column.
    """
    sliced = _partition_by_range(df, [*by, *order_by])
    sizes = sliced.groupBy(*by, "_slice").agg(
        F.count("*").alias("position"), F.min("_place").alias("_first")
    )
    with_offsets = join_lookup(
        sliced, _compute_slice_offsets(sizes, by, ["position"]), [*by, "_slice"]
    )
    position = F.col("_position_before") + F.col("_place") - F.col("_first") + 1
    return with_offsets.select(
        *df.columns, position.alias("position"), "position_total"
    )


def _with_offsets(
    sliced: DataFrame, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    totals = sliced.groupBy(*by, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    return join_lookup(
        sliced, _compute_slice_offsets(totals, by, list(measures)), [*by, "_slice"]
    )


def _add_running_sums(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col(f"_{name}_before") + F.sum(value).over(window)
        for name, value in measures.items()
    }
    offset_cols = [
        f"_{name}_{suffix}" for name in measures for suffix in ("before", "after")
    ]
    return df.withColumns(sums).drop("_slice", "_place", *offset_cols)


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each non-null measure's running total as ``<name>`` and its group total as ``<name>_total``."""
    return _add_running_sums(
        _with_offsets(_partition_by_range(df, [*by, *order_by]), measures, by),
        ["_place"],
        measures,
        by,
    )


def running_counts_near_quantiles(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    count_col: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`running_totals` of ``count_col`` as ``seen`` for rows within two ranks of a group's quantiles.

    Slices containing those rows are returned in full. All other slices are pruned before the next shuffle.
    """
    measures = {"seen": F.col(count_col)}
    with_offsets = _with_offsets(
        _partition_by_range(df, [*by, *order_by]), measures, by
    )
    start = F.col("_seen_before") - 2
    end = F.col("_seen_after") + 2
    conditions = [
        (F.col("seen_total") * probability).between(start, end)
        for probability in probabilities
    ]
    return _add_running_sums(
        with_offsets.filter(reduce(operator.or_, conditions)), ["_place"], measures, by
    )


def shuffle_rows(
    df: DataFrame, key: Sequence[str], seed: Seed, by: Sequence[str] = ()
) -> DataFrame:
    """Number rows like :func:`number_rows`, in a random order determined by the seed and the unique ``key``.

    The sort key is uniformly distributed, so slice boundaries are known in advance and no checkpoint is needed.
    """
    n_slices = SLICES_PER_PARTITION * task_count(df.sparkSession)
    sort_key = random_uniform(seed, *key)
    measures = {"position": F.lit(1)}
    sliced = df.withColumns(
        {"_place": sort_key, "_slice": F.floor(sort_key * n_slices)}
    )
    return _add_running_sums(
        _with_offsets(sliced, measures, by), ["_place", *key], measures, by
    )


def top_per_group(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``rank``.

    For a small ``k``, each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    if k >= int(df.sparkSession.conf.get(WINDOW_LIMIT_THRESHOLD)):
        top_k = number_rows(df, order_by, by).filter(F.col("position") <= k)
        return top_k.select(*df.columns, F.col("position").cast("int").alias("rank"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def report_rank(*order_by: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Return a 1-based rank for small report tables (features, regions, thresholds). Not for full datasets."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
