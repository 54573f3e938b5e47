"""Approximate nearest neighbour search by cosine distance, with calibrated error and k-NN voting.

Vectors are assigned to cells around k-means centroids (an IVF index), and each query probes only nearby
cells. The search is split into tiles, each pairing one shard of a cell's queries with one shard of its members,
so task size stays bounded under skew. A tile is one matrix product and emits at most ``k`` candidates per query.

Input vector tables must have a unique ``id`` and a non-zero ``vector`` of finite numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.chance import random_int, random_bits
from tablewright.operators.ordering import top_per_group
from tablewright.session import checkpoint

MAX_CELLS = 8192
SAMPLE_PER_CELL = 24
KMEANS_ITERATIONS = 5
TILE_ROWS = 4096
CHUNK_ROWS = 256
CALIBRATION_VECTORS = 200
# Tolerances for floating-point error in a matrix product, in cosine similarity and in Euclidean distance.
SIMILARITY_TOLERANCE = 1e-12
DISTANCE_TOLERANCE = 1e-6
ZERO_DISTANCE_THRESHOLD = 1e-9

# Maps a batch's centroid similarities to a boolean mask of the cells each vector probes.
CellRouter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CellIndex:
    """IVF index of unit-length centroids and candidate vectors, each assigned to its nearest centroid's ``cell``."""

    centres: np.ndarray
    members: DataFrame
    sizes: np.ndarray
    k: int
    tile_rows: int

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, tile_rows: int, min_cell_rows: int = 1
    ) -> CellIndex:
        """Index n ``vectors`` for ``k``-nearest-neighbour search, using up to about sqrt(n) cells."""
        # Ties are broken by smallest id, so only the first k + 1 duplicates of a vector can be neighbours.
        candidates = checkpoint(
            top_per_group(vectors.select("id", "vector"), ["id"], k + 1, ["vector"])
        )
        count = candidates.count()
        n_cells = min(math.isqrt(count) + 1, count // min_cell_rows + 1, MAX_CELLS)
        sample = (
            candidates.orderBy(random_bits("centres", "id"))
            .limit(n_cells * SAMPLE_PER_CELL)
            .toArrow()
        )
        centroids = (
            _fit_centroids(normalize_rows(sample["vector"]), n_cells)
            if len(sample)
            else np.zeros((1, 1))
        )

        def route_to_nearest(similarities: np.ndarray) -> np.ndarray:
            return similarities.argmax(axis=1)[:, None] == np.arange(len(centroids))

        members = checkpoint(
            _assign_probe_cells(candidates, centroids, route_to_nearest)
        )
        counts = dict(members.groupBy("cell").count().collect())
        return cls(
            centroids,
            members,
            np.array([counts.get(c, 0) for c in range(len(centroids))]),
            k,
            tile_rows,
        )

    def nearest_cells(self, n_probes: int) -> CellRouter:
        """Return a router that probes the ``n_probes`` nearest cells, or more if needed for ``k`` other vectors."""
        sizes, k = self.sizes, self.k

        def route(similarities: np.ndarray) -> np.ndarray:
            order = np.argsort(-similarities, axis=1, kind="stable")
            members_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            mask = np.empty(order.shape, dtype=bool)
            np.put_along_axis(
                mask,
                order,
                (np.arange(len(sizes)) < n_probes) | (members_before <= k),
                axis=1,
            )
            return mask & (sizes > 0)

        return route

    def blocks(self, vectors: DataFrame) -> DataFrame:
        """Assign each vector a 0-based ``block`` (a shard of its cell) and flag index members as ``eligible``."""
        block_offsets = np.cumsum(
            [0, *np.maximum(-(-self.sizes // self.tile_rows), 1)]
        ).tolist()
        block = _lookup_by_cell(block_offsets) + random_int(
            self._shards(self.sizes), "shard", "id"
        )
        assigned = self.members.select(
            "id", "vector", block.alias("block"), F.lit(True).alias("eligible")
        )
        # Duplicates excluded from the index act only as queries, so they get separate blocks.
        if n_extra_blocks := math.ceil(
            (vectors.count() - self.sizes.sum()) / self.tile_rows
        ):
            unindexed = vectors.join(self.members, "id", "anti")
            block = block_offsets[-1] + random_int(n_extra_blocks, "shard", "id")
            assigned = assigned.union(
                unindexed.select("id", "vector", block, F.lit(False))
            )
        return assigned.withColumn("block", F.col("block").cast("int"))

    def candidates(self, queries: DataFrame, router: CellRouter) -> DataFrame:
        """Return each query's top ``k`` candidates from every shard of the cells it probes."""
        routed = checkpoint(_assign_probe_cells(queries, self.centres, router))
        query_counts = dict(routed.groupBy("cell").count().collect())
        query_shards = self._shards(
            [query_counts.get(cell, 0) for cell in range(len(self.sizes))]
        )
        member_shards = self._shards(self.sizes)
        tile_keys = ["cell", "visitor_shard", "member_shard"]
        k = self.k

        def group_by_tile(
            df: DataFrame,
            shard_col: str,
            n_shards: Column,
            replica_col: str,
            n_replicas: Column,
        ):
            df = df.withColumn(
                shard_col, random_int(n_shards, "shard", "id").cast("int")
            )
            return df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
            ).groupBy(*tile_keys)

        left = group_by_tile(
            routed, "visitor_shard", query_shards, "member_shard", member_shards
        )
        right = group_by_tile(
            self.members, "member_shard", member_shards, "visitor_shard", query_shards
        )
        schema = "id bigint, probe int, neighbour_id bigint, distance double"
        return left.cogroup(right).applyInArrow(
            lambda a, b: _search_tile(a, b, k), schema
        )

    def _shards(self, rows_per_cell) -> Column:
        return _lookup_by_cell(
            max(math.ceil(n_rows / self.tile_rows), 1) for n_rows in rows_per_cell
        )

    def search(self, queries: DataFrame, router: CellRouter) -> DataFrame:
        """Return each query's ``k`` nearest neighbours in the cells it probes, ranked from 1."""
        top_k = top_per_group(
            self.candidates(queries, router),
            ["distance", "neighbour_id"],
            self.k,
            ["id"],
        )
        return top_k.select("id", "rank", "neighbour_id", "distance")

    def probes_needed(self, vectors: DataFrame, tolerance: float) -> int:
        """Return the smallest power-of-two probe count with a relative error in mean distance within ``tolerance``.

        The error is measured against an exhaustive search for a fixed-size sample of vectors.
        """
        probe_counts = [
            2**power for power in range(math.ceil(math.log2(len(self.sizes))) + 1)
        ]
        sample = vectors.orderBy(random_bits("calibration", "id")).limit(
            CALIBRATION_VECTORS
        )
        candidates = self.candidates(sample, self.nearest_cells(probe_counts[-1]))
        candidates = candidates.withColumn(
            "probes", F.explode(F.lit(probe_counts))
        ).filter("probe < probes")
        top_k = top_per_group(candidates, ["distance"], self.k, ["id", "probes"])
        stats = top_k.groupBy("probes").agg(
            F.count("*").alias("found"), F.avg("distance").alias("mean")
        )
        stats = sorted(stats.collect())
        sufficient_counts = (
            row.probes
            for row in stats
            if row.found == stats[-1].found
            and row.mean <= (1 + tolerance) * stats[-1].mean
        )
        return next(sufficient_counts, probe_counts[-1])


def approximate_neighbours(
    vectors: DataFrame, k: int, tolerance: float = 0.05, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find ``k`` neighbours per vector, keeping the relative error in mean distance roughly within ``tolerance``."""
    index = CellIndex.build(vectors, k, tile_rows)
    return index.search(
        vectors, index.nearest_cells(index.probes_needed(vectors, tolerance))
    )


def weighted_vote(neighbours: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each id's ``predicted`` label from an inverse-distance-weighted vote of its neighbours.

    If any neighbours are at zero distance, only those vote, with equal weight. Ties go to the smaller label.
    """
    labelled = neighbours.join(
        labels.select(F.col("id").alias("neighbour_id"), "label"), "neighbour_id"
    )
    is_exact_match = F.col("distance") < ZERO_DISTANCE_THRESHOLD
    has_exact_match = F.bool_or(is_exact_match).over(Window.partitionBy("id"))
    weight = F.when(has_exact_match, is_exact_match.cast("double")).otherwise(
        F.try_divide(F.lit(1), "distance")
    )
    votes = labelled.withColumn("weight", weight).groupBy("id", "label")
    votes = votes.agg(
        F.sum("weight").alias("weight"), F.collect_list("neighbour_id").alias("voters")
    )
    return votes.groupBy("id").agg(
        F.sort_array(F.flatten(F.collect_list("voters"))).alias("neighbours"),
        F.min_by("label", F.struct(-F.col("weight"), "label")).alias("predicted"),
        (F.max("weight") / F.sum("weight")).alias("vote_share"),
    )


def _lookup_by_cell(values: Iterable[int]) -> Column:
    return F.get(F.expr(f"array({','.join(map(str, values))})"), "cell")


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with L2-normalized rows."""
    flat = pa.chunked_array(vectors).combine_chunks().flatten()
    matrix = flat.to_numpy().astype(float).reshape(len(vectors), -1)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _fit_centroids(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Run a few iterations of spherical k-means. Centroids are only used for routing, so a sample is enough."""
    centroids = sample[:n_cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in np.array_split(sample, math.ceil(len(sample) / TILE_ROWS)):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _assign_probe_cells(
    vectors: DataFrame, centroids: np.ndarray, router: CellRouter
) -> DataFrame:
    """Return one row per vector and probed ``cell``; ``probe`` ranks those cells by distance, from 0."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                chunk = batch.slice(start, CHUNK_ROWS)
                similarities = normalize_rows(chunk["vector"]) @ centroids.T
                rows, cells = np.nonzero(router(similarities))
                order, probes = rank_within_rows(
                    rows, cells, -similarities[rows, cells]
                )
                routed = chunk.take(rows[order]).append_column(
                    "cell", pa.array(cells[order], pa.int32())
                )
                yield routed.append_column("probe", pa.array(probes, pa.int32()))

    df = vectors.select(F.col("id").cast("bigint"), "vector")
    return df.mapInArrow(
        route_batches,
        StructType([*df.schema]).add("cell", "integer").add("probe", "integer"),
    )


def rank_within_rows(
    rows: np.ndarray, tiebreak: np.ndarray, value: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by row, value and tiebreak, and each sorted entry's 0-based rank in its row."""
    order = np.lexsort((tiebreak, value, rows))
    return order, np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])


def _search_tile(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    types = {
        "id": pa.int64(),
        "probe": pa.int32(),
        "neighbour_id": pa.int64(),
        "distance": pa.float64(),
    }
    results = [pa.schema(types).empty_table()]
    if len(queries) and len(members):
        member_vectors = normalize_rows(members["vector"])
        member_ids = members["id"].to_numpy()
        for chunk in queries.combine_chunks().to_batches(CHUNK_ROWS):
            query_vectors = normalize_rows(chunk["vector"])
            ids = chunk["id"].to_numpy()
            similarities = query_vectors @ member_vectors.T
            n_candidates = min(k + 1, len(member_vectors))
            cutoff = (
                np.partition(similarities, -n_candidates, axis=1)[:, [-n_candidates]]
                - SIMILARITY_TOLERANCE
            )
            rows, columns = np.nonzero(
                (similarities >= cutoff) & (ids[:, None] != member_ids)
            )
            # Recompute each pair separately so that equal vectors get bit-identical distances in every tile.
            distances = np.clip(
                1 - (query_vectors[rows] * member_vectors[columns]).sum(axis=1), 0, 2
            )
            order, ranks = rank_within_rows(rows, member_ids[columns], distances)
            top = order[ranks < k]
            probes = chunk["probe"].to_numpy()[rows[top]]
            results.append(
                pa.table(
                    [ids[rows[top]], probes, member_ids[columns[top]], distances[top]],
                    list(types),
                )
            )
    return pa.concat_tables(results)
