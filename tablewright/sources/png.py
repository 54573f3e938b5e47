"""Decode PNG bytes. Spark's built-in image data source reads only files, not binary columns."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PALETTE_COLOUR_TYPE = 3
MAX_FILTER_TYPE = 4
# A batch is decoded once it reaches BATCH_SAMPLES samples, with images bucketed by size in SIDE_STEP-pixel steps.
BATCH_SAMPLES, SIDE_STEP = 2_000_000, 8


class FilteredImage(NamedTuple):
    """A decompressed PNG before unfiltering: the filter type of each scanline and the residual of each sample."""

    filters: np.ndarray
    changes: np.ndarray
    palette: np.ndarray | None


def _parse_chunks(content: bytes) -> dict[bytes, bytes]:
    """Return the concatenated data for each chunk type. Raise on a truncated file or a CRC mismatch."""
    chunks, start = defaultdict(list), len(SIGNATURE)
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + size
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("A chunk is damaged")
        chunks[chunk_type].append(content[start + 8 : end])
        start = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in chunks.items()}


def _decompress_png(content: bytes | None) -> FilteredImage | None:
    if not content or not content.startswith(SIGNATURE):
        return None
    try:
        chunks = _parse_chunks(content)
        width, height, bit_depth, colour_type, interlaced = struct.unpack(
            ">IIBB2xB", chunks[b"IHDR"]
        )
        if bit_depth != 8 or interlaced or not width * height:
            return None
        stride = 1 + width * SAMPLES_PER_PIXEL[colour_type]
        inflated = zlib.decompressobj().decompress(chunks[b"IDAT"], height * stride)
        scanlines = np.frombuffer(inflated, np.uint8).reshape(height, stride)
        palette = (
            np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
            if colour_type == PALETTE_COLOUR_TYPE
            else None
        )
    except (LookupError, OverflowError, ValueError, struct.error, zlib.error):
        return None
    filters = scanlines[:, 0]
    residuals = scanlines[:, 1:].reshape(height, width, -1)
    return (
        FilteredImage(filters, residuals, palette)
        if filters.max() <= MAX_FILTER_TYPE
        else None
    )


def _unfilter_scanlines(images: Sequence[FilteredImage]) -> list[np.ndarray]:
    """Reverse the scanline filters, vectorised by anti-diagonal since a pixel depends only on those left and above.

    The images are stacked along the channel axis so that they are all processed in one pass.
    """
    shapes = np.array([image.changes.shape for image in images])
    (height, width, _), channel_ends = shapes.max(axis=0), shapes[:, 2].cumsum()
    slices = [
        np.s_[:h, :w, end - n : end]
        for (h, w, n), end in zip(shapes.tolist(), channel_ends.tolist(), strict=True)
    ]
    pixels = np.zeros((height + 1, width + 1, channel_ends[-1]), np.int16)
    filters = np.zeros((height, 1, channel_ends[-1]), np.uint8)
    for image_slice, image in zip(slices, images, strict=True):
        pixels[1:, 1:][image_slice], filters[image_slice] = (
            image.changes,
            image.filters[:, None, None],
        )
    for diagonal in range(height + width - 1):
        rows = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        columns, filter_types = diagonal - rows, filters[rows, 0]
        left, above, upper_left = neighbours = (
            pixels[rows + 1, columns],
            pixels[rows, columns + 1],
            pixels[rows, columns],
        )
        dist_left, dist_above, dist_upper_left = np.abs(
            left + above - upper_left - neighbours
        )
        paeth = np.where(dist_above <= dist_upper_left, above, upper_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_above, dist_upper_left), left, paeth
        )
        predictors = enumerate([left, above, (left + above) >> 1, paeth], start=1)
        prediction = sum(
            (filter_types == filter_type) * value for filter_type, value in predictors
        )
        pixels[rows + 1, columns + 1] = (
            pixels[rows + 1, columns + 1] + prediction
        ) & 255
    return [pixels[1:, 1:][image_slice].astype(np.uint8) for image_slice in slices]


def _convert_to_rgb(
    pixels: np.ndarray, palette: np.ndarray | None
) -> np.ndarray | None:
    if palette is not None:
        return palette[pixels[..., 0]] if pixels.max() < len(palette) else None
    return pixels[..., :3] if pixels.shape[2] >= 3 else pixels[..., [0, 0, 0]]


def _decode_batch(batch: Sequence[FilteredImage | None]) -> list[np.ndarray | None]:
    size_buckets = defaultdict(list)
    decoded = [None] * len(batch)
    for index, image in enumerate(batch):
        if image:
            size_buckets[
                tuple(dim // SIDE_STEP for dim in image.changes.shape[:2])
            ].append(index)
    for indices in size_buckets.values():
        for index, pixels in zip(
            indices,
            _unfilter_scanlines([batch[index] for index in indices]),
            strict=True,
        ):
            decoded[index] = _convert_to_rgb(pixels, batch[index].palette)
    return decoded


def decode_pngs(contents: Iterable[bytes | None]) -> Iterator[np.ndarray | None]:
    """Decode PNGs in batches, which for small images is much faster than calling :func:`decode_png` on each."""
    batch, sample_count = [], 0
    for image in map(_decompress_png, contents):
        batch.append(image)
        sample_count += image.changes.size if image else 0
        if sample_count >= BATCH_SAMPLES:
            yield from _decode_batch(batch)
            batch, sample_count = [], 0
    yield from _decode_batch(batch)


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode to a uint8 RGB array, dropping alpha. Return None unless it is a valid 8-bit, non-interlaced PNG."""
    return next(decode_pngs([content]))
