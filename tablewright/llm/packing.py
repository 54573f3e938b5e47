"""Pack document chunks into fixed-length sequences with little padding.

Only the length histogram is collected to the driver. :mod:`tablewright.llm.recipes` uses it to plan slots for
each length bucket, and each chunk is assigned a slot by its rank within its bucket.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.recipes import PackingPattern, plan_packing_patterns
from tablewright.llm.texts import unique_column_name
from tablewright.llm.tokens import ID_BYTES
from tablewright.operators.ordering import number_rows
from tablewright.session import checkpoint
from tablewright.sources.tables import literal_table

SEQUENCE_LENGTH = 4096
LENGTH_CLASSES = 256
MAX_PATTERN_DEPTH = 4


def _pattern_slots(
    plan: Sequence[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield (length bucket, first rank, last rank, first sequence ID, slot index) for each slot of each pattern."""
    assigned, first_sequence = Counter(), 0
    for pattern, count in plan:
        for slot, bucket in enumerate(pattern):
            yield bucket, assigned[bucket] + 1, assigned[
                bucket
            ] + count, first_sequence, slot
            assigned[bucket] += count
        first_sequence += count


def pack_pieces(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    classes: int = LENGTH_CLASSES,
    depth: int = MAX_PATTERN_DEPTH,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Chunks need ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``.
    Lengths are rounded up into at most ``classes`` buckets, and the least-squares solver combines up to ``depth``
    chunks per sequence.

    Within a bucket, chunks are assigned in order of ``doc_id`` (nulls first) and ``start``. Duplicate rows each
    get their own slot. Empty input returns an empty result. All other columns are preserved.
    """
    id_col = unique_column_name(chunks, "piece")
    bucket_width = -(-capacity // classes)
    max_bucket = capacity // bucket_width
    indexed = checkpoint(
        chunks.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    bucket = F.when(
        F.col("length").between(1, capacity),
        F.least(F.ceil(F.col("length") / bucket_width), F.lit(max_bucket)),
    )
    bucketed = checkpoint(
        indexed.select(
            F.col(id_col).alias("piece"),
            "doc_id",
            "start",
            "length",
            bucket.alias("size"),
        )
    )

    histogram = np.zeros(max_bucket + 1, np.int64)
    for bucket_id, count in bucketed.groupBy("size").count().collect():
        if bucket_id is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[bucket_id] = count
    schema = "size long, first_rank long, last_rank long, first_sequence long, slot int"
    # Safe to broadcast: the number of buckets bounds the number of slots, regardless of corpus size.
    slots = F.broadcast(
        literal_table(
            chunks.sparkSession,
            _pattern_slots(plan_packing_patterns(histogram, depth)),
            schema,
        )
    )

    ranked = number_rows(bucketed, ["doc_id", "start", "length", "piece"], by=["size"])
    assigned = ranked.join(slots, "size").filter(
        F.col("position").between(F.col("first_rank"), F.col("last_rank"))
    )
    assigned = assigned.withColumn(
        "sequence_id", F.col("first_sequence") + F.col("position") - F.col("first_rank")
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("slot")
    ) - F.col("length")
    assignments = assigned.select(
        F.col("piece").alias(id_col), "sequence_id", offset.alias("offset")
    )
    return indexed.join(assignments, id_col).drop(id_col)


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, unpadded ``length`` and chunk ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    padded = F.rpad(
        ids, (padded_length * ID_BYTES).cast("int"), F.lit(struct.pack("<I", pad_id))
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )
