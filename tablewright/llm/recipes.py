"""Plan sequence packing from a length histogram (based on Krell et al., 2021).

A packing pattern is a combination of lengths that share a sequence. Starting from the patterns that fill a
sequence exactly, non-negative least squares (NNLS) finds the pattern counts that best fit the histogram. The
counts are rounded, and the remaining chunks are packed greedily. The cost depends on the number of length
buckets, not the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

PackingPattern = tuple[int, ...]
TOLERANCE = 1e-10


def enumerate_exact_patterns(
    capacity: int, depth: int, max_length: int | None = None
) -> Iterator[PackingPattern]:
    """Yield every non-increasing tuple of ``depth`` lengths that sums to ``capacity``. Zero marks an unused slot."""
    if depth == 1:
        yield (capacity,)
        return
    for first in range(
        -(-capacity // depth),
        min(capacity, capacity if max_length is None else max_length) + 1,
    ):
        for rest in enumerate_exact_patterns(capacity - first, depth - 1, first):
            yield first, *rest


def solve_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected patterns and their counts, using the Lawson-Hanson active-set method for NNLS.

    The solution has no more patterns than there are lengths, so rounding the counts introduces little error.
    """
    selected = np.empty(0, np.int64)
    counts = np.empty(0)
    columns = np.empty((0, len(histogram)))
    residual = histogram.astype(float)
    slot_lengths = np.ascontiguousarray(patterns.T)
    while (
        gains := residual[slot_lengths].sum(axis=0)
    ).max() > TOLERANCE * histogram.sum():
        best = gains.argmax()
        column = np.bincount(patterns[best], patterns[best] > 0, len(histogram))
        selected = np.append(selected, best)
        counts = np.append(counts, 0.0)
        columns = np.vstack([columns, column])
        while (
            (solution := np.linalg.solve(columns @ columns.T, columns @ histogram)) < 0
        ).any():
            steps = np.divide(
                counts,
                counts - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            mask = np.arange(len(steps)) != steps.argmin()
            selected = selected[mask]
            counts = (counts + steps.min() * (solution - counts))[mask]
            columns = columns[mask]
        counts = solution
        prev_residual = residual
        residual = histogram - solution @ columns
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return patterns[selected], counts


def _greedy_pattern(remaining: np.ndarray) -> PackingPattern:
    """Fill one sequence with the longest remaining lengths that fit."""
    pattern, free_space = [], len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = min(free_space // length, int(remaining[length]))
        pattern += [length] * count
        free_space -= length * count
    return tuple(pattern)


def plan_packing_patterns(
    histogram: np.ndarray, depth: int
) -> list[tuple[PackingPattern, int]]:
    """Return (pattern, count) pairs that pack each chunk exactly once. The capacity is the histogram's last index."""
    remaining, plan = histogram.copy(), []

    def add_pattern(pattern: PackingPattern, max_count: int) -> None:
        count = min(
            max_count,
            *(
                int(remaining[length]) // n_slots
                for length, n_slots in Counter(pattern).items()
            ),
        )
        if count:
            np.subtract.at(remaining, list(pattern), count)
            plan.append((pattern, count))

    patterns, counts = solve_pattern_counts(
        np.array(list(enumerate_exact_patterns(len(histogram) - 1, depth))), histogram
    )
    for count, pattern in sorted(zip(counts.tolist(), patterns.tolist()), reverse=True):
        add_pattern(tuple(filter(None, pattern)), round(count))
    while remaining.any():
        add_pattern(_greedy_pattern(remaining), int(remaining.sum()))
    return plan
