"""Model-agnostic permutation importance: the increase in loss when one feature is permuted."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.chance import Seed, random_int, random_bits
from tablewright.operators.joins import broadcast_if_small, join_lookup

BLOCK_ROWS = 1000


def permute_features(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    by: Sequence[str],
    repeats: int,
    seed: Seed,
) -> DataFrame:
    """Return ``repeats`` copies of the rows per ``feature``, with that feature permuted within each group.

    Rows are randomly assigned to blocks of about ``BLOCK_ROWS`` and randomly ordered, and each repeat rotates the
    values within a block. All copies thus need only one shuffle, and large groups are spread across tasks.
    """
    block_counts = broadcast_if_small(
        df.groupBy(*by).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_blocks"))
    )
    block_id = random_int(F.col("_blocks"), f"block {seed}", *key).alias("_block")
    row = F.struct(random_bits(f"order {seed}", *key).alias("_order"), *df.columns)
    blocks = (
        join_lookup(df, block_counts, by)
        .groupBy(*by, block_id)
        .agg(F.sort_array(F.collect_list(row)).alias("_own"))
    )

    size = F.size("_own")
    shift = (
        random_int(
            F.greatest(size - 1, F.lit(1)), f"shift {seed}", "_block", "_repeat"
        ).cast("int")
        + 1
    )
    rotated = F.slice(F.concat("_own", "_own"), shift + 1, size)
    pairs_df = (
        blocks.withColumn("_repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
        .withColumn("_other", rotated)
        .select(F.inline(F.arrays_zip("_own", "_other")))
        .withColumn("feature", F.explode(F.lit(list(features))))
    )
    original = F.col("_own")
    permuted = F.col("_other")
    values = (
        F.when(F.col("feature") == name, permuted[name]).otherwise(original[name])
        for name in df.columns
    )
    return pairs_df.select(*values, "feature").toDF(*df.columns, "feature")


def permutation_importance(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    with_loss: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = (),
    repeats: int = 10,
    seed: Seed = 0,
) -> DataFrame:
    """Compute the increase in mean loss per group and ``feature``. ``with_loss`` must add a per-row ``loss``."""
    permuted_df = permute_features(df, key, features, by, repeats, seed)
    scored_df = with_loss(permuted_df.unionByName(df, allowMissingColumns=True))
    loss_df = scored_df.groupBy(*by, "feature").agg(F.avg("loss").alias("loss"))
    baseline_loss = F.max(F.when(F.isnull("feature"), F.col("loss"))).over(
        Window.partitionBy(*by)
    )
    importance_df = loss_df.select(
        *by, "feature", (F.col("loss") - baseline_loss).alias("permutation_importance")
    )
    return importance_df.dropna(subset="feature")
