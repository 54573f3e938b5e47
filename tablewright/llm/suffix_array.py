"""Find maximal repeats in a task's text segments with an enhanced suffix array (Abouelhoda et al., 2004).

The array stores the sorted suffixes, each suffix's longest common prefix (LCP) with the next, and its preceding
byte. A stack-based scan traverses the LCP interval tree, where each interval's suffixes share a right-maximal
prefix. If their preceding bytes are not all equal, the prefix is also left-maximal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm.arrays import ragged_range

# Approximate number of suffixes sorted per batch.
ARRAY_SIZE = 40_000
NO_BYTE = -1


def sort_suffixes(
    suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of zero-padded byte rows and each sorted row's LCP with the next (0 for the last)."""
    order = np.lexsort([lengths, suffixes.view(f"S{suffixes.shape[1]}")[:, 0]])
    suffixes = suffixes[order]
    lengths = lengths[order]
    mismatches = suffixes[:-1] != suffixes[1:]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[:-1], lengths[1:])] = True
    return order, np.append(mismatches.argmax(axis=1), 0)


def prefix_intervals(lcp: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start and end of every LCP interval, children before parents."""
    stack = [(0, 0)]
    for index, length in enumerate(lcp):
        start = index
        while stack[-1][0] > length:
            prefix_length, start = stack.pop()
            yield prefix_length, start, index + 1
        if stack[-1][0] < length:
            stack.append((length, start))


def maximal_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array index and length of every occurrence of a maximal repeat of at least ``min_length``."""
    matches_next = lcp >= min_length
    is_left_diverse = matches_next & (
        (prev_bytes != np.roll(prev_bytes, -1)) | (prev_bytes == NO_BYTE)
    )
    # Skip subtrees whose suffixes all have the same preceding byte, as they contain no maximal repeat.
    subtree_ids = np.cumsum(~matches_next) - ~matches_next
    indices = np.flatnonzero(np.bincount(subtree_ids, is_left_diverse)[subtree_ids])
    intervals = np.array(
        list(prefix_intervals((lcp * matches_next)[indices].tolist())), np.int64
    ).reshape(-1, 3)
    change_counts = np.cumulative_sum(is_left_diverse[indices], include_initial=True)
    length, start, end = intervals[
        change_counts[intervals[:, 2] - 1] > change_counts[intervals[:, 1]]
    ].T
    return indices[ragged_range(start, end - start)], np.repeat(length, end - start)


def repeat_occurrences(
    segments: Sequence[bytes],
    anchors: Sequence[int],
    anchor_offsets: Sequence[int],
    copy_counts: Sequence[int],
    min_length: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (segment index, offset, length) batches for all occurrences of maximal repeats of at least ``min_length``.

    ``anchor_offsets`` gives the anchor's position in each segment. Suffixes can share ``min_length`` bytes only if
    they start the same distance before the same anchor, so they can be partitioned and sorted as smaller arrays.
    """
    sizes = np.array(list(map(len, segments)))
    width = int(sizes.max()) + 1
    suffix_counts = sizes - min_length + 1
    stride = 2 * width
    padded = np.frombuffer(
        b"".join(segment.ljust(stride, b"\0") for segment in segments), np.uint8
    )
    # Add a second full-length entry for segments duplicated in the corpus, so they are detected as repeats.
    duplicate_ids = np.flatnonzero(np.array(copy_counts) > 1)
    segment_ids = np.append(
        np.repeat(np.arange(len(segments)), suffix_counts), duplicate_ids
    )
    offsets = np.append(
        ragged_range(np.zeros_like(suffix_counts), suffix_counts),
        np.zeros_like(duplicate_ids),
    )
    buckets = (np.unique(anchors, return_inverse=True)[1] * width + anchor_offsets)[
        segment_ids
    ] - offsets
    candidates = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
    batch_ids = buckets[candidates] % (len(candidates) // ARRAY_SIZE + 1)
    for batch_id in np.unique(batch_ids):
        segment_id, offset = (
            column[candidates[batch_ids == batch_id]]
            for column in (segment_ids, offsets)
        )
        starts = segment_id * stride + offset
        order, lcp = sort_suffixes(
            sliding_window_view(padded, width)[starts], sizes[segment_id] - offset
        )
        prev_bytes = np.where(offset > 0, padded[starts - 1].astype(np.int16), NO_BYTE)
        indices, lengths = maximal_intervals(lcp, prev_bytes[order], min_length)
        yield segment_id[order[indices]], offset[order[indices]], lengths
