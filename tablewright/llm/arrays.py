"""NumPy helpers shared by several kernels."""

from __future__ import annotations

import numpy as np

# Fibonacci hashing multiplier (2**64 / golden ratio). Spreads nearby values evenly over the high bits.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def sliding_uint64(content: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(content), "<u8", content + bytes(7), strides=1)
