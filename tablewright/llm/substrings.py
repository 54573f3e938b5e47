"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every residue. Two
copies of a passage therefore reach a cover position at the same word offset, less than the period, wherever they
start. Hashing short windows only at cover positions (about a fifth of all positions) still finds every long match.

Each shared anchor is then extended to the full windows around it. The extensions are matched by hash rather
than pairwise, so the cost is linear rather than quadratic in the number of copies.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.llm.anchors import (
    coverage_mask,
    with_text_key,
    repeat_keys,
    hash_window,
    find_shared_anchors,
)
from tablewright.llm.tasks import (
    Columns,
    make_batch_udf,
    checkpoint_and_clean_shuffle,
    ensure_deterministic_order,
    map_batches,
)

WINDOW_WORDS = 50
# Perfect difference sets by period: each difference occurs exactly once, so these covers are minimal.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}
MAX_ID = 2**63 - 1
HASH_CHUNK = 2**14
WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Hash each window as the dot product of its word hashes with each column of ``factors``, modulo 2**64."""
    hashes = np.empty((len(starts), factors.shape[1]), np.uint64)
    offsets = np.arange(len(factors))
    for chunk_start in range(0, len(starts), HASH_CHUNK):
        chunk = slice(chunk_start, chunk_start + HASH_CHUNK)
        hashes[chunk] = word_hashes[starts[chunk, None] + offsets] @ factors
    return hashes


@dataclass(frozen=True)
class DifferenceCoverSearch:
    """Per-text operations for finding and removing duplicate windows of a fixed length."""

    window: int
    period: int
    factors: np.ndarray

    @classmethod
    def for_window(cls, window: int) -> DifferenceCoverSearch:
        """Choose the sparsest cover whose anchors span at least a third of the window, to limit false positives."""
        if window < 1:
            raise ValueError("A window needs at least one word")
        period = max(
            period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window // 3)
        )
        return cls(
            window,
            period,
            np.random.default_rng(window).integers(
                2**64, size=(window, 2), dtype=np.uint64
            )
            | 1,
        )

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors' hashes and word positions. An anchor fits in a window at any offset within a period."""
        word_hashes = _word_hashes(text)
        anchor_length = self.window - self.period + 1
        last_start = (
            len(word_hashes) - anchor_length if len(word_hashes) >= self.window else -1
        )
        starts = np.add.outer(
            np.arange(0, last_start + 1, self.period), DIFFERENCE_COVERS[self.period]
        ).ravel()
        starts = starts[starts <= last_start]
        return (
            _window_hashes(word_hashes, starts, self.factors[:anchor_length, :1])[:, 0],
            starts,
        )

    def extend(
        self, text: bytes, anchors: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 128-bit hashes and word positions of the distinct full windows that contain an anchor."""
        word_hashes = _word_hashes(text)
        ends = np.array(anchors) + 1
        starts = np.flatnonzero(
            coverage_mask(len(word_hashes) - self.window + 1, ends - self.period, ends)
        )
        hashes = _window_hashes(word_hashes, starts, self.factors)
        first_indices = np.sort(np.unique(hashes[:, 0], return_index=True)[1])
        return hashes[first_indices], starts[first_indices]

    def extend_batch(
        self, keys: Sequence, texts: Sequence, doc_ids: Sequence, anchors: Sequence
    ) -> Columns:
        """Extend a batch's anchors, flagging a window as ``settled`` if it occurs in the batch with a smaller id."""
        hashes, starts = zip(*map(self.extend, texts, anchors))
        counts = list(map(len, starts))
        hashes = np.concatenate(hashes).view(np.int64)
        window_doc_ids = np.repeat(doc_ids, counts)
        order = np.lexsort(hashes.T)
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = np.cumsum(
            np.diff(hashes[order], axis=0, prepend=hashes[order[:1]]).any(axis=1)
        )
        min_doc_ids = np.full(len(order), MAX_ID)
        np.minimum.at(min_doc_ids, group_ids, window_doc_ids)
        return (
            *hashes.T,
            repeat_keys(keys, counts),
            window_doc_ids,
            np.concatenate(starts),
            min_doc_ids[group_ids] < window_doc_ids,
        )

    def cut(
        self, text: bytes, starts: Sequence[int] | None, is_duplicate: bool | None
    ) -> tuple[bytes, int, int]:
        """Remove all windows matching one at ``starts``. Return the remaining text and total and removed word counts."""
        if is_duplicate or not starts:
            n_words = len(text.split())
            return (b"", n_words, n_words) if is_duplicate else (text, n_words, 0)
        words = WORD_AND_WHITESPACE.findall(text)
        hashes = _window_hashes(
            _word_hashes(text),
            np.arange(len(words) - self.window + 1),
            self.factors[:, :1],
        )
        match_starts = np.flatnonzero(np.isin(hashes, hashes[starts]))
        is_removed = coverage_mask(len(words), match_starts, match_starts + self.window)
        return (
            b"".join(compress(words, (~is_removed).tolist())),
            len(words),
            int(is_removed.sum()),
        )


def _find_repeated_windows(
    texts: DataFrame, search: DifferenceCoverSearch
) -> DataFrame:
    """For each text with a shared anchor, return its smallest id (``first_id``) and duplicate window ``starts``."""
    distinct_texts = texts.groupBy("text_key").agg(
        F.first("text").alias("text"), F.min("rank").alias("first_id")
    )
    candidates = distinct_texts.join(
        find_shared_anchors(texts, search.anchors), "text_key"
    )
    schema = "high long, low long, text_key binary, first_id long, position int, settled boolean"
    windows = map_batches(
        ensure_deterministic_order(candidates, "text_key"), search.extend_batch, schema
    )
    occurs_earlier = F.col("settled") | (
        F.min("first_id").over(hash_window("high", "low")) < F.col("first_id")
    )
    # Always keep the window at position 0, so that exact duplicates of the text get its first_id from the join.
    matches = windows.withColumn("earlier", occurs_earlier).filter(
        F.col("earlier") | (F.col("position") == 0)
    )
    starts = F.collect_list(F.when(F.col("earlier"), F.col("position")))
    return checkpoint_and_clean_shuffle(
        matches.groupBy("text_key", "first_id").agg(starts.alias("starts"))
    )


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, remaining ``text``, ``n_words`` and ``n_removed``. Sequences are matched against
    the original input, ignoring whitespace differences. Remaining words keep their trailing whitespace.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against
    each other, and null ids sort last. Empty input returns an empty result. Other columns are ignored.
    """
    search = DifferenceCoverSearch.for_window(window)
    texts = with_text_key(docs).withColumn(
        "rank", fill_null(F.col("doc_id").cast("long"), MAX_ID)
    )
    annotated = texts.join(_find_repeated_windows(texts, search), "text_key", "left")
    dedup_udf = make_batch_udf(
        lambda *columns: list(zip(*map(search.cut, *columns))),
        "text binary, total long, gone long",
    )
    result = dedup_udf("text", "starts", F.col("rank") > F.col("first_id"))
    columns = result.text.cast("string"), result.total, result.gone
    return annotated.select("doc_id", *columns).toDF(
        "doc_id", "text", "n_words", "n_removed"
    )
