"""Reproducible sampling, dataset splits and class balancing.

Results depend only on the seed and the data, not on row order or partitioning.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.chance import Seed, random_int, random_uniform
from tablewright.functions.numbers import fill_null
from tablewright.functions.rules import first_match
from tablewright.operators.joins import join_lookup, union_all
from tablewright.operators.ordering import running_totals, shuffle_rows
from tablewright.sources.tables import literal_table

SAMPLE_BUCKETS = 2**14
MAX_SAMPLE_SIZE = 100_000
MAX_CLASSES = 1000


def sample_rows(df: DataFrame, size: int, seed: Seed) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    This avoids shuffling the full table. One scan counts the rows per hash bucket, which defines a global row
    index. Indices are sampled from it, and a second scan ranks only the buckets that contain them. Duplicate
    rows each have their own index, so they are separate candidates.
    """
    if size > MAX_SAMPLE_SIZE:
        raise ValueError(
            f"For more than {MAX_SAMPLE_SIZE} rows, filter the positions of shuffle_rows"
        )
    bucketed = df.withColumn("_bucket", random_int(SAMPLE_BUCKETS, seed, *df.columns))
    counts = bucketed.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    starts = np.concatenate([[0], np.cumsum(counts["count"].to_numpy())])
    indices = np.array(
        random.Random(seed).sample(range(starts[-1]), min(size, starts[-1])),
        dtype="int64",
    )
    bucket_idx = np.searchsorted(starts, indices, side="right") - 1
    buckets = counts["_bucket"].to_numpy()[bucket_idx].tolist()
    offsets = (indices - starts[bucket_idx]).tolist()
    sampled_offsets = literal_table(
        df.sparkSession,
        zip(buckets, offsets, strict=True),
        "_bucket long, _offset long",
    )

    candidates = bucketed.filter(F.col("_bucket").isin(buckets)).groupBy(
        *bucketed.columns
    )
    candidates = candidates.agg(F.count("*").alias("_copies"))
    ranked = running_totals(
        candidates, df.columns, {"_end": F.col("_copies")}, ["_bucket"]
    )
    is_sampled = F.col("_offset").between(
        F.col("_end") - F.col("_copies"), F.col("_end") - 1
    )
    return (
        ranked.join(sampled_offsets, "_bucket").filter(is_sampled).select(*df.columns)
    )


def held_out(key: Sequence[str], fraction: float, seed: Seed) -> Column:
    """Return a boolean column that is true for a random ``fraction`` of the keys.

    The split needs no shuffle and is not stratified, so per-class fractions are approximate. A row's
    assignment is stable when other rows are added or removed.
    """
    return random_uniform(f"hold-out {seed}", *key) < fraction


def random_split(
    key: Sequence[str], test: float, validation: float, seed: Seed
) -> Column:
    """Assign a random fraction of keys to 'test', a fraction of the rest to 'validation', and the others to 'train'."""
    rules = [
        (held_out(key, test, seed), "test"),
        (held_out(key, validation, f"{seed} again"), "validation"),
    ]
    return first_match(rules, "train")


def random_fold(key: Sequence[str], folds: int, seed: Seed) -> Column:
    """Assign each key a random fold from 1 to ``folds``."""
    return (random_int(folds, f"fold {seed}", *key) + 1).cast("int")


def _floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(count * fraction)`` with integer arithmetic to avoid floating-point error."""
    ratio = Fraction(str(fraction))
    return F.call_function("div", count * ratio.numerator, F.lit(ratio.denominator))


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    seed: Seed,
    test: float = 0,
    validation: float = 0,
    folds: int = 5,
) -> DataFrame:
    """Add ``split`` and, for training rows, ``fold``, with exact proportions in every class.

    ``test`` is a fraction of the class and ``validation`` a fraction of the remainder; both row counts are
    rounded down. Within a class, fold sizes differ by at most one.
    """
    class_size = F.col("position_total")
    position = F.col("position")
    n_test = _floor_fraction(class_size, test)
    n_holdout = n_test + _floor_fraction(class_size - n_test, validation)
    return shuffle_rows(df, key, f"strata {seed}", [label]).select(
        *df.columns,
        first_match(
            [(position <= n_test, "test"), (position <= n_holdout, "validation")],
            "train",
        ).alias("split"),
        F.when(position > n_holdout, (position - n_holdout - 1) % folds + 1)
        .cast("int")
        .alias("fold"),
    )


def stratified_folds(
    df: DataFrame, key: Sequence[str], label: str, folds: int, seed: Seed
) -> DataFrame:
    """Add ``fold``, from 1 to ``folds``, distributing each class evenly across folds."""
    return stratified_split(df, key, label, seed, folds=folds).drop("split")


def count_by_class(df: DataFrame, label: str) -> dict:
    """Return the row count of each class."""
    class_counts = df.dropna(subset=label).groupBy(label).count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"'{label}' has more than {MAX_CLASSES} values, too many for a class label"
        )
    return dict(sorted(class_counts))


def balanced_weight(train_df: DataFrame, label: str, n_classes: int = 2) -> Column:
    """Return a sample weight that gives every class in the training set the same total weight."""
    class_counts = count_by_class(train_df, label)
    n_rows = sum(class_counts.values())
    weights = (
        (F.col(label) == value, n_rows / (n_classes * count))
        for value, count in class_counts.items()
    )
    return first_match(weights).cast("double")


def add_resampling_counts(
    df: DataFrame, key: Sequence[str], label: str, seed: Seed
) -> DataFrame:
    """Add the number of times each row appears after undersampling and after oversampling.

    ``under_copies`` undersamples every class to the minority class size. ``over_copies`` keeps every row and
    samples extra copies with replacement until each class matches the majority class size.
    """
    class_counts = count_by_class(df, label)
    if not class_counts:
        return df.withColumns({"under_copies": F.lit(0), "over_copies": F.lit(1)})
    sampled_positions = union_all(
        df.sparkSession.range(max(class_counts.values()) - count).select(
            F.lit(value).alias(label),
            (random_int(count, f"extra {seed} {value}", "id") + 1).alias("position"),
        )
        for value, count in class_counts.items()
    )
    extra_counts = sampled_positions.groupBy(label, "position").agg(
        F.count("*").alias("_extra")
    )
    return join_lookup(
        shuffle_rows(df, key, f"balance {seed}", [label]),
        extra_counts,
        [label, "position"],
    ).select(
        *df.columns,
        (F.col("position") <= min(class_counts.values()))
        .cast("int")
        .alias("under_copies"),
        (fill_null("_extra", 0) + 1).cast("int").alias("over_copies"),
    )
