"""Link 64-bit fingerprints within a Hamming distance threshold using a binary trie self-join.

The search traverses pairs of nodes, accumulates the distance between their prefixes, and prunes pairs that
exceed the distance budget. The full budget would prune almost nothing near the root, so two tries are used, one
starting at each half of the fingerprint: a matching pair uses at most half the budget in one of the halves.

Spark joins traverse the upper levels one byte at a time until both nodes of a pair are small. A task then
searches the remaining levels bit by bit. Dense regions are split further before being assigned to tasks, which
bounds the work per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tasks import map_batches
from tablewright.operators.joins import union_all
from tablewright.session import checkpoint
from tablewright.sources.tables import literal_table

BITS, HALF, STRIDE = 64, 32, 8
NODE_SIZE = 2048
FRONTIER_PAIRS = 50_000


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= HALF else max_distance


def find_close_leaves(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse node pairs from ``depth`` and yield two-row index arrays of key pairs within ``max_distance``.

    A node is a sorted range of ``keys``. The rows of ``pairs`` are left start, left end, right start, right end
    and accumulated Hamming distance. Traversal is depth-first to keep the frontier small.
    """
    prefix_sums_by_depth: dict[int, np.ndarray] = {}
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = pairs[[0, 2]][:, is_leaf_pair]
        yield leaves[
            :, np.bitwise_count(keys[leaves[0]] ^ keys[leaves[1]]) <= max_distance
        ]
        if is_leaf_pair.all():
            continue
        if depth not in prefix_sums_by_depth:
            prefix_sums_by_depth[depth] = np.cumulative_sum(
                (keys >> (BITS - 1 - depth)) & 1, dtype="i4", include_initial=True
            )
        prefix_sums = prefix_sums_by_depth[depth]
        left, left_end, right, right_end, distances = pairs[:, ~is_leaf_pair]
        left_split = left_end - (prefix_sums[left_end] - prefix_sums[left])
        right_split = right_end - (prefix_sums[right_end] - prefix_sums[right])
        children = np.hstack(
            [
                [left, left_split, right, right_split, distances],
                [left_split, left_end, right_split, right_end, distances],
                [left, left_split, right_split, right_end, distances + 1],
                np.array([left_split, left_end, right, right_split, distances + 1])[
                    :, left != right
                ],
            ]
        )
        non_empty = (children[0] < children[1]) & (children[2] < children[3])
        children = children[
            :, non_empty & (children[4] <= _distance_budget(depth + 1, max_distance))
        ]
        for offset in range(0, children.shape[1], FRONTIER_PAIRS):
            stack.append((depth + 1, children[:, offset : offset + FRONTIER_PAIRS]))


def _union_roots(roots: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Merge ``links`` using union-find and return each element's root, the smallest index in its component."""
    while (unmerged := roots[links[0]] != roots[links[1]]).any():
        links = roots[links[:, unmerged]]
        np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _spanning_links(
    depth: int,
    max_distance: int,
    left_nodes: Sequence[list],
    right_nodes: Sequence[list | None],
    distances: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Connect matching keys in the node pairs with at most one link per key. A null right node means a self-join."""
    nodes = [
        np.sort(np.array(node or [], np.int64).view(np.uint64))
        for node in (*left_nodes, *right_nodes)
    ]
    keys = np.concatenate(nodes)
    bounds = np.cumsum([0, *map(len, nodes)])
    left, right = np.hsplit(np.array([bounds[:-1], bounds[1:]]), 2)
    pairs = np.vstack(
        [left, np.where(right[0] < right[1], right, left), distances]
    ).astype(np.int32)
    roots = np.arange(len(keys))
    for links in find_close_leaves(keys, pairs, depth, max_distance):
        roots = _union_roots(roots, links)
    non_root_indices = np.flatnonzero(roots != np.arange(len(keys)))
    return keys[non_root_indices].view(np.int64), keys[roots[non_root_indices]].view(
        np.int64
    )


def _swap_halves(key: str) -> Column:
    return F.shiftleft(key, HALF).bitwiseOR(F.shiftrightunsigned(key, HALF))


def _expand_pairs(pairs: DataFrame, sizes: DataFrame, budget: int) -> DataFrame:
    """Expand node pairs into existing child pairs within the distance budget, with the larger child's ``size``."""
    node, child = F.col("node"), F.col("child")
    children = sizes.select(
        "trie",
        F.shiftrightunsigned(node, STRIDE).alias("left"),
        node.alias("child"),
        "size",
    )
    xor_masks = [mask for mask in range(2**STRIDE) if mask.bit_count() <= budget]
    expanded = pairs.join(children, ["trie", "left"]).withColumn(
        "flip", F.explode(F.lit(xor_masks))
    )
    right_child = F.shiftleft("right", STRIDE).bitwiseOR(
        child.bitwiseAND(2**STRIDE - 1).bitwiseXOR(F.col("flip"))
    )
    distance = F.col("errors") + F.bit_count("flip")
    within_budget = expanded.filter(
        (distance <= budget)
        & ((F.col("left") != F.col("right")) | (child <= right_child))
    )
    candidates = within_budget.select(
        "trie",
        child.alias("left"),
        right_child.alias("right"),
        distance.alias("errors"),
        "size",
    )
    matched = candidates.join(
        sizes.toDF("trie", "right", "right_size"), ["trie", "right"]
    )
    return matched.select(
        "trie",
        "left",
        "right",
        "errors",
        F.greatest("size", "right_size").alias("size"),
    )


def _filter_keys_by_nodes(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep only the keys whose node appears in ``pairs``."""
    return keys.join(
        pairs.select("trie", F.explode(F.array("left", "right")).alias("node")),
        ["trie", "node"],
        "semi",
    )


def _search_subtrees_batch(
    depth: int, max_distance: int, tries: Sequence[int], *columns: Sequence
) -> list[np.ndarray]:
    results = []
    for trie in set(tries):
        trie_columns = (
            [value for value, row_trie in zip(column, tries) if row_trie == trie]
            for column in columns
        )
        src, dst = _spanning_links(depth, max_distance, *trie_columns)
        results.append([np.full(len(src), trie), src, dst])
    return list(np.hstack(results))


def _search_subtrees(
    keys: DataFrame, pairs: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Join each pair to the keys of both its nodes and search the remaining trie levels within a task."""
    nodes = (
        _filter_keys_by_nodes(keys, pairs)
        .groupBy("trie", "node")
        .agg(F.collect_list("key"))
    )
    with_keys = pairs.join(nodes.toDF("trie", "left", "lefts"), ["trie", "left"])
    with_keys = with_keys.join(nodes.toDF("trie", "right", "rights"), ["trie", "right"])
    search_input = with_keys.select(
        "trie",
        "lefts",
        F.when(F.col("left") != F.col("right"), F.col("rights")),
        "errors",
    )
    links = map_batches(
        search_input,
        partial(_search_subtrees_batch, depth, max_distance),
        "trie long, a long, b long",
    )
    return links.select(
        *(
            F.when(links.trie == 1, _swap_halves(name))
            .otherwise(links[name])
            .alias(name)
            for name in "ab"
        )
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_node_size: int = NODE_SIZE
) -> DataFrame:
    """Return links (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must be distinct and non-null. Each task returns a spanning forest of its matches,
    which avoids quadratic output for dense clusters. ``max_node_size`` only affects the execution plan.
    """
    keys = fingerprints.select(
        F.posexplode(F.array("fingerprint", _swap_halves("fingerprint"))).alias(
            "trie", "key"
        )
    )
    root_pairs = [(0, 0, 0, 0), (1, 0, 0, 0)]
    pairs = literal_table(
        fingerprints.sparkSession,
        root_pairs,
        "trie int, left long, right long, errors int",
    )
    links = []
    for depth in range(STRIDE, BITS + 1, STRIDE):
        keys = keys.withColumn("node", F.shiftrightunsigned("key", BITS - depth))
        sizes = keys.groupBy("trie", "node").agg(F.count("*").alias("size"))
        children = checkpoint(
            _expand_pairs(pairs, sizes, _distance_budget(depth, max_distance))
        )
        links.append(
            _search_subtrees(
                keys,
                children.filter(F.col("size") <= max_node_size),
                depth,
                max_distance,
            )
        )
        pairs = children.filter(F.col("size") > max_node_size).drop("size")
        if pairs.isEmpty():
            break
        keys = checkpoint(_filter_keys_by_nodes(keys, pairs))
    return union_all(links)
