"""Bootstrap resampling to estimate the sampling uncertainty of a statistic."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName
from tablewright.functions.chance import random_int, random_bits
from tablewright.functions.numbers import total
from tablewright.operators.joins import join_lookup
from tablewright.operators.ordering import number_rows
from tablewright.session import checkpoint, task_count

BLOCK_VALUES = 2000
MAX_BLOCKS = 2**16


def percentile_interval(value: str) -> list[Column]:
    """Return ``low`` and ``high`` aggregates: the 2.5% and 97.5% quantiles over a fixed number of trials."""
    return [
        F.percentile(value, 0.025).alias("low"),
        F.percentile(value, 0.975).alias("high"),
    ]


def deterministic_sum(value: str) -> Column:
    """Return an aggregate that sums values in sorted order for bitwise reproducibility.

    The values are collected into an array, so use this only for a fixed number of trials, draws or blocks.
    """
    return F.aggregate(
        F.sort_array(F.collect_list(value)), F.lit(0.0), lambda acc, x: acc + x
    )


def bootstrap_top_k_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: str,
    *,
    trials: int,
    draws: int,
    keep: int,
    seed: int,
) -> DataFrame:
    """Sample with replacement per group and ``trial``, and sum ``value`` over the top ``keep`` sampled rows.

    Rows are ranked once by ``order_by``. Each trial then samples ranks and keeps the lowest, so only the
    retained draws are joined to their values. The result includes ``total`` and the group's ``size``.
    """
    ranked_df = number_rows(df, order_by, by).withColumnRenamed(
        "position_total", "size"
    )
    groups_df = ranked_df.where("position = 1").select(*by, "size")
    trials_df = groups_df.withColumn(
        "trial", F.explode(F.sequence(F.lit(1), F.lit(trials)))
    )
    ranks = F.transform(
        F.sequence(F.lit(1), F.lit(draws)),
        lambda draw: F.pmod(F.xxhash64("_luck", draw), F.col("size")) + 1,
    )
    top_draws_df = (
        trials_df.withColumn("_luck", random_bits(f"draw {seed}", *by, "trial"))
        .repartition(task_count(df.sparkSession), *by, "trial")
        .withColumn("position", F.explode(F.slice(F.sort_array(ranks), 1, keep)))
    )
    values_df = top_draws_df.join(
        ranked_df.select(*by, "position", value), [*by, "position"]
    )
    return values_df.groupBy(*by, "size", "trial").agg(
        deterministic_sum(value).alias("total")
    )


def bootstrap_means(
    counts_df: DataFrame, value: str, trials: int, seed: int
) -> DataFrame:
    """Return the ``mean`` of each ``trial``, sampling n of n rows with replacement.

    ``counts_df`` holds each distinct value and its ``count``. Values are hashed into blocks. Each block
    derives its number of draws per trial from the shared seed and samples locally. This is the exact
    bootstrap, not the Poisson approximation, and its cost does not grow with the number of duplicates.
    """
    num_blocks = min(counts_df.count() // BLOCK_VALUES + 1, MAX_BLOCKS)
    blocks_df = counts_df.select(
        value, "count", random_int(num_blocks, "block", value).alias("block")
    )
    block_sizes = dict(blocks_df.groupBy("block").sum("count").collect())
    offsets = np.cumsum(
        [0, *(block_sizes.get(block_id, 0) for block_id in range(num_blocks))]
    )

    def resample_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(value)
        rng = np.random.default_rng([seed, key[0]])
        values = pdf[value].to_numpy()
        probabilities = pdf["count"].to_numpy() / pdf["count"].sum()
        draw_counts = block_draw_counts(key[0], offsets, trials, seed)
        totals = [rng.multinomial(size, probabilities) @ values for size in draw_counts]
        return pd.DataFrame({"trial": np.arange(1, trials + 1), "total": totals})

    by_block = blocks_df.repartition(
        task_count(counts_df.sparkSession), "block"
    ).groupBy("block")
    totals_df = by_block.applyInPandas(resample_block, "trial int, total double")
    return totals_df.groupBy("trial").agg(
        (deterministic_sum("total") / int(offsets[-1])).alias("mean")
    )


def block_draw_counts(
    block_id: int, offsets: np.ndarray, trials: int, seed: int
) -> np.ndarray:
    """Return the number of draws allocated to a block in each trial.

    ``offsets`` holds each block's starting row offset, followed by the total row count. The block range is
    bisected repeatedly. Each split is binomial and seeded by its range, so all blocks compute the same
    splits without coordination.
    """
    counts = np.full(trials, offsets[-1])
    start = 0
    end = len(offsets) - 1
    while end - start > 1:
        mid = (start + end) // 2
        left_share = (offsets[mid] - offsets[start]) / (offsets[end] - offsets[start])
        left_counts = np.random.default_rng([seed, start, end]).binomial(
            counts, left_share
        )
        counts, start, end = (
            (left_counts, start, mid)
            if block_id < mid
            else (counts - left_counts, mid, end)
        )
    return counts


def rmse_interval(
    df: DataFrame, actual: str, predicted: str, trials: int = 500, seed: int = 0
) -> DataFrame:
    """Return one row with the RMSE over all ``n`` rows and its 95% bootstrap confidence interval."""
    errors_df = df.select(
        ((F.col(actual) - F.col(predicted)) ** 2).alias("squared")
    ).dropna()
    counts_df = checkpoint(errors_df.groupBy("squared").count())
    mse = F.sum(F.col("squared") * F.col("count")) / F.sum("count")
    estimate_df = counts_df.agg(total("count").alias("n"), F.sqrt(mse).alias("rmse"))
    resampled_df = bootstrap_means(counts_df, "squared", trials, seed).select(
        F.sqrt("mean").alias("rmse")
    )
    interval_df = join_lookup(
        estimate_df, resampled_df.agg(*percentile_interval("rmse"))
    )
    return interval_df.withColumn("half_width", (F.col("high") - F.col("low")) / 2)
