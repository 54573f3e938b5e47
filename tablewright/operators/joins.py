"""Joins and unions.

A join side is broadcast only after its size has been measured. Otherwise both sides are shuffled, and adaptive
query execution (AQE) splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import total
from tablewright.operators.columns import common_columns
from tablewright.session import checkpoint

MAX_BROADCAST_BYTES = "spark.tablewright.maxBroadcastBytes"
ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it is within the size limit (64 MiB by default).

    Spark estimates an aggregate to be as large as its input, so without the hint it would shuffle the other
    side of the join before discovering that it could broadcast.
    """
    checkpointed = checkpoint(df)
    return F.broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast."""
    size_bytes = df.agg(
        total(F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES)
    ).first()[0]
    return size_bytes <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20))
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have one row per key, using null-safe equality.

    Null-safe join keys also force a separate shuffle on the lookup side. This matters for skew: Spark cannot
    split a skewed partition if the join reads directly from the aggregation that produced the lookup.

    Without join keys, ``lookup`` must have one row and is evaluated once as a scalar subquery.
    """
    if not keys:
        with_lookup = df.withColumn(
            "_lookup", lookup.select(F.struct(*lookup.columns)).scalar()
        )
        return with_lookup.select(*df.columns, "_lookup.*")
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = df.join(lookup.withColumnsRenamed(aliases), join_condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_all(
    tables: Iterable[DataFrame], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join tables on unique, non-null keys. Tables already grouped by the join keys need no extra shuffle."""
    return reduce(lambda left, right: left.join(right, list(keys), how), tables)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def tagged_union(tables: Mapping[str, DataFrame], tag: str = "dataset") -> DataFrame:
    """Union tables on their common columns, recording each row's source table in the ``tag`` column."""
    columns = common_columns(tables.values())
    return union_all(
        table.select(F.lit(name).alias(tag), *columns) for name, table in tables.items()
    )


class KeyCounts(NamedTuple):
    """A table's row count and distinct key count. Null counts as one key."""

    rows: int
    keys: int


def count_keys(df: DataFrame, key: str) -> KeyCounts:
    """Count rows and distinct keys in one pass over the key column."""
    return KeyCounts(
        *df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .agg(total("_rows"), F.count("*"))
        .first()
    )


def split_duplicate_keys(
    df: DataFrame, key: str, counts: KeyCounts | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with unique keys and rows with duplicate keys (``None`` if there are none).

    Only the key column is aggregated. The scan is skipped if ``counts`` shows that all keys are unique.
    """
    if counts is not None and counts.rows == counts.keys:
        return df, None
    duplicate_keys = broadcast_if_small(
        df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return df, None
    return join_lookup(df, duplicate_keys, [key], "anti"), join_lookup(
        df, duplicate_keys, [key], "semi"
    )
