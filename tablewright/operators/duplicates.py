"""Repeated rows and repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import ratio_or_zero, total
from tablewright.operators.joins import join_lookup
from tablewright.operators.ordering import number_rows


def summarize_duplicates(distinct: DataFrame, copies: str) -> DataFrame:
    """One row that says how many rows were repeats, from the distinct rows with their ``copies``."""
    removed = total(copies) - F.count("*")
    return distinct.agg(
        total(copies).alias("n_rows"),
        removed.alias("removed"),
        ratio_or_zero(100 * removed, total(copies)).alias("removed_percent"),
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row of each key that is first by the unique column ``order``, and the key's number of ``copies``.

    This is an aggregate, not a window, so the copies of a hot key collapse before the shuffle.
    """
    values = [
        F.min_by(name, order).alias(name) for name in df.columns if name not in keys
    ]
    return (
        df.groupBy(*keys)
        .agg(*values, F.count("*").alias("copies"))
        .select(*df.columns, "copies")
    )


def find_duplicate_key_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """Every row whose ``key`` occurs more than once, with ``group_size``, ``position`` and ``is_copy``.

    A copy equals a row that is earlier by the unique column ``order`` in everything else; the other rows
    of a group are conflicts.
    """
    repeated = df.groupBy(key).count().filter("count > 1").select(key)
    members = number_rows(join_lookup(df, repeated, [key], "left_semi"), [order], [key])
    members = members.withColumn("_content", F.struct(*df.drop(order).columns))
    originals = members.groupBy("_content").agg(F.min(order).alias("_original"))
    return join_lookup(members, originals, ["_content"]).select(
        order,
        key,
        F.col("position_total").alias("group_size"),
        "position",
        (F.col(order) > F.col("_original")).alias("is_copy"),
    )
