"""Exact k-nearest-neighbour search by cosine distance.

Nearby vectors are partitioned into large blocks. A search within each block gives an upper bound on each vector's
search radius, and those bounds are used to prune block pairs. Each remaining pair is compared once, with a single
matrix product for both directions, and emits at most ``k`` candidates per vector.

Pruning is effective on clustered data. On uniformly distributed high-dimensional vectors no exact method prunes
well, and the large block size is what keeps the shuffle small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.neighbours import (
    DISTANCE_TOLERANCE,
    SIMILARITY_TOLERANCE,
    CellIndex,
    rank_within_rows,
    normalize_rows,
)
from tablewright.operators.ordering import top_per_group
from tablewright.session import checkpoint, prepare_session, task_count

MAX_BLOCK_ROWS, MIN_BLOCK_ROWS = 32_768, 4096
CHUNK_ROWS = 1024
NEIGHBOUR_DTYPE = np.dtype([("id", "i8"), ("neighbour_id", "i8"), ("distance", "f8")])
NEIGHBOUR_SCHEMA = "id bigint, neighbour_id bigint, distance double"


@dataclass(frozen=True)
class _Vectors:
    """Unit vectors with a mask of ``eligible`` neighbours and a per-vector search radius (``reach``)."""

    ids: np.ndarray
    units: np.ndarray
    eligible: np.ndarray
    reach: np.ndarray

    @classmethod
    def unpack(cls, members: pa.StructArray, search_radii: np.ndarray) -> _Vectors:
        ids, vectors, eligible = members.flatten()
        return cls(
            ids.to_numpy(),
            normalize_rows(vectors),
            eligible.to_numpy(zero_copy_only=False),
            search_radii.copy(),
        )

    def chunks(self) -> list[_Vectors]:
        slices = (
            slice(start, start + CHUNK_ROWS)
            for start in range(0, len(self.ids), CHUNK_ROWS)
        )
        return [
            _Vectors(
                self.ids[rows], self.units[rows], self.eligible[rows], self.reach[rows]
            )
            for rows in slices
        ]

    def nearest(
        self, candidates: _Vectors, similarities: np.ndarray, k: int
    ) -> np.ndarray:
        """Return up to ``k`` candidates within each vector's search radius, tightening it when ``k`` are found."""
        in_range = (
            similarities >= (1 - self.reach - SIMILARITY_TOLERANCE)[:, None]
        ) & candidates.eligible
        if len(rows_to_prune := np.flatnonzero(in_range.sum(axis=1) > k + 1)):
            scores = np.where(
                in_range[rows_to_prune], similarities[rows_to_prune], -np.inf
            )
            in_range[rows_to_prune] = (
                scores
                >= np.partition(scores, -k - 1, axis=1)[:, [-k - 1]]
                - SIMILARITY_TOLERANCE
            )
        pairs = np.array(np.nonzero(in_range))
        rows, columns = pairs[:, self.ids[pairs[0]] != candidates.ids[pairs[1]]]
        # Recompute distances per pair so that equal vectors get bit-identical distances in every block.
        distances = np.clip(
            1 - (self.units[rows] * candidates.units[columns]).sum(axis=1), 0, 2
        )
        order, ranks = rank_within_rows(rows, candidates.ids[columns], distances)
        np.minimum.at(
            self.reach, rows[order[ranks == k - 1]], distances[order[ranks == k - 1]]
        )
        return np.rec.fromarrays(
            [self.ids[rows], candidates.ids[columns], distances], NEIGHBOUR_DTYPE
        )[order[ranks < k]]


def _search_block_pair(left: _Vectors, right: _Vectors, k: int) -> pa.RecordBatch:
    """Return each vector's top ``k`` candidates from the opposite block. Both sides may be the same block."""
    results = []
    for chunk_index, left_chunk in enumerate(left.chunks()):
        for offset, right_chunk in enumerate(
            right.chunks()[chunk_index if left is right else 0 :]
        ):
            similarities = left_chunk.units @ right_chunk.units.T
            results.append(left_chunk.nearest(right_chunk, similarities, k))
            if offset or left is not right:
                results.append(right_chunk.nearest(left_chunk, similarities.T, k))
        candidates = np.concatenate(results)
        order, ranks = rank_within_rows(
            candidates["id"], candidates["neighbour_id"], candidates["distance"]
        )
        results = [candidates[order[ranks < k]]]
    return pa.record_batch(
        {name: np.ascontiguousarray(results[0][name]) for name in NEIGHBOUR_DTYPE.names}
    )


def _pack_block(rows: pa.Table, k: int) -> pa.Table:
    """Pack a block into one row with its members, their within-block neighbours (``found``) and a bounding ball.

    ``radius`` covers the members, and ``extent`` also covers their search radii. Both are Euclidean distances.
    """
    members = (
        rows.select(["id", "vector", "eligible"]).to_struct_array().combine_chunks()
    )
    block = _Vectors.unpack(members, np.full(len(rows), 2.0))
    neighbours = _search_block_pair(block, block, k)
    id_order = np.argsort(block.ids)
    ids, offsets, counts = np.unique(
        neighbours["id"], return_index=True, return_counts=True
    )
    rows_with_k = id_order[
        np.searchsorted(block.ids, ids[counts == k], sorter=id_order)
    ]
    block.reach[rows_with_k] = neighbours["distance"].to_numpy()[
        offsets[counts == k] + k - 1
    ]
    centroid = block.units.mean(axis=0)
    distances = np.linalg.norm(block.units - centroid, axis=1)
    arrays = {
        "members": members,
        "reach": block.reach,
        "found": neighbours.to_struct_array(),
        "centre": centroid,
    }
    bounds = {
        "block": rows["block"][:1],
        "radius": [distances.max()],
        "extent": [(distances + np.sqrt(2 * block.reach)).max()],
    }
    return pa.table(
        bounds
        | {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in arrays.items()
        }
    )


def _candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the unordered pairs (``block``, ``other``) where one block may contain a neighbour for the other."""
    bounds = checkpoint(
        blocks.select("block", F.struct("centre", "radius", "extent").alias("own"))
    )
    pairs = bounds.filter("block > 0").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("block") - 1))
    )
    left, right = F.col("own"), F.col("far")
    squared_diffs = F.zip_with(
        left.centre, right.centre, lambda a, b: (a - b) * (a - b)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    overlaps = (
        distance
        <= F.greatest(left.extent + right.radius, right.extent + left.radius)
        + DISTANCE_TOLERANCE
    )
    return (
        pairs.join(bounds.toDF("other", "far"), "other")
        .filter(overlaps)
        .select("block", "other")
    )


def exact_neighbours(
    vectors: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each (``id``, ``vector``) row, excluding the row itself.

    Ranks start at 1, and ties go to the smaller id. ``block_rows`` affects only the execution plan. By default,
    blocks are as large as possible while still giving each task one.
    """
    prepare_session(vectors.sparkSession)
    num_tasks = task_count(vectors.sparkSession)
    block_rows = block_rows or min(
        max(vectors.count() // num_tasks, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    assigned = CellIndex.build(vectors, k, block_rows, min_cell_rows=block_rows).blocks(
        vectors
    )
    member_schema = assigned.select("id", "vector", "eligible").schema.simpleString()
    block_schema = (
        f"block int, radius double, extent double, members array<{member_schema}>, reach array<double>, "
        f"found array<struct<{NEIGHBOUR_SCHEMA}>>, centre array<double>"
    )
    packed = (
        assigned.repartition(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(lambda rows: _pack_block(rows, k), block_schema)
    )
    blocks = checkpoint(packed)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns, strict=True):
                yield _search_block_pair(
                    *(
                        _Vectors.unpack(
                            b["members"].values, b["reach"].values.to_numpy()
                        )
                        for b in pair
                    ),
                    k,
                )

    payloads = blocks.select("block", F.struct("members", "reach").alias("left"))
    pairs = (
        _candidate_block_pairs(blocks)
        .join(payloads, "block")
        .join(payloads.toDF("other", "right"), "other")
    )
    cross_block = pairs.select("left", "right").mapInArrow(
        search_partition, NEIGHBOUR_SCHEMA
    )
    top_k = top_per_group(
        blocks.select(F.inline("found")).union(cross_block),
        ["distance", "neighbour_id"],
        k,
        ["id"],
    )
    return top_k.select("id", "rank", "neighbour_id", "distance")
