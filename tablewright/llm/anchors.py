"""Find corpus positions with duplicate anchor hashes. Shared by both repeated-passage searches.

Anchors are first compared within each batch. Occurrences resolved locally (``settled``) get a salted key, and
the rest are shuffled by hash alone. This limits skew: even a passage found in a third of all documents sends
only one row per batch to the task for its hash.

An occurrence's target partition therefore depends on its batch, so batches must be deterministic across task
retries. Otherwise a row could be routed to a task that has already finished and be lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.llm.tasks import (
    checkpoint_and_clean_shuffle,
    ensure_deterministic_order,
    map_batches,
)
from tablewright.llm.texts import content_key, utf8

# Returns the hashes and positions of a text's anchors.
Sampler = Callable[[bytes], tuple[np.ndarray, np.ndarray]]


def with_text_key(docs: DataFrame) -> DataFrame:
    """Select ``text_key``, ``text`` as bytes and ``doc_id``. Identical texts share a key and are searched once."""
    return docs.select(
        content_key(utf8()).alias("text_key"), utf8().alias("text"), "doc_id"
    )


def repeat_keys(keys: Sequence[bytes], counts: Sequence[int]) -> pa.Array:
    """Build an Arrow array with ``keys[i]`` repeated ``counts[i]`` times."""
    return pa.array(keys, pa.binary()).take(np.repeat(np.arange(len(keys)), counts))


def hash_window(*hash_cols: str) -> WindowSpec:
    """Return a window partitioned by the hash columns, salting each ``settled`` occurrence into its own partition."""
    return Window.partitionBy(
        *hash_cols, F.when(F.col("settled"), F.xxhash64("text_key", "position"))
    )


def anchor_occurrences(texts: DataFrame, sampler: Sampler) -> DataFrame:
    """Return one row per anchor. Duplicates in a batch are flagged ``repeated``, and all but the first ``settled``."""

    def extract_anchors(keys: Sequence[bytes], contents: Sequence[bytes]) -> tuple:
        hashes, positions = zip(*map(sampler, contents))
        anchors = np.concatenate(hashes)
        _, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        settled, repeated = np.ones((2, len(anchors)), bool)
        settled[first_indices], repeated[first_indices] = False, counts > 1
        text_keys = repeat_keys(keys, list(map(len, hashes)))
        return (
            anchors.view(np.int64),
            text_keys,
            np.concatenate(positions),
            settled,
            repeated,
        )

    schema = (
        "anchor long, text_key binary, position int, settled boolean, repeated boolean"
    )
    return map_batches(
        ensure_deterministic_order(texts.select("text_key", "text"), "text_key"),
        extract_anchors,
        schema,
    )


def find_shared_anchors(texts: DataFrame, sampler: Sampler) -> DataFrame:
    """Return, per ``text_key``, the ``positions`` of anchors duplicated within that text or across texts."""
    occurrences = anchor_occurrences(texts, sampler).withColumn(
        "batches", F.count("*").over(hash_window("anchor"))
    )
    shared = occurrences.filter(F.col("repeated") | (F.col("batches") > 1))
    return checkpoint_and_clean_shuffle(
        shared.groupBy("text_key").agg(F.collect_set("position").alias("positions"))
    )


def coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of positions covered by any ``[start, end)`` range, clipped to ``[0, length)``."""
    start_counts, end_counts = (
        np.bincount(np.clip(bounds, 0, length), minlength=length + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:length] > 0
