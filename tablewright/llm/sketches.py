"""Document fingerprints for set reconciliation: invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each paragraph is inserted into one cell in each of three rows. A cell stores a count, a sum of digests and a sum
of checksums. Subtracting the tables of two versions cancels their shared paragraphs. A pure cell (one with a
single paragraph left) yields its digest, and removing that digest from its other cells can make them pure too.
If this peeling fails, the difference exceeds the table's capacity and the comparison is retried with larger tables.

A paragraph is a non-empty line. Lines are also split after any sentence of 100 bytes or more; otherwise the
smallest edit to a text without line breaks would leave the two versions with no paragraphs in common.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName
from tablewright.llm.tasks import Columns, make_batch_udf
from tablewright.llm.texts import utf8

LONG_SENTENCE_END = re.compile(rb"[.!?] (?<=[^.!?\n]{100}..)")
ROWS = 3
WIDTH = 8
GROWTH = 2
CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
DIFFERENCE_SCHEMA = (
    "likeness double, removed array<bigint>, added array<bigint>, cells int"
)
# The increment and the multipliers of the SplitMix64 generator.
SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _rehash(digests: np.ndarray, seed: int) -> np.ndarray:
    mixed = digests + np.uint64((seed + 1) * SPLITMIX[0] % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(SPLITMIX[1])
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(SPLITMIX[2])
    return mixed ^ (mixed >> 31)


def _cell(digests: np.ndarray, row: int, width: int) -> np.ndarray:
    return (_rehash(digests, row) % width).astype(np.int64)


def _checksum(digests: np.ndarray) -> np.ndarray:
    return _rehash(digests, ROWS).astype(np.uint32)


def _digests(text: bytes) -> list[int]:
    """Hash each paragraph, seeded with its occurrence index because duplicate digests cannot be peeled."""
    occurrences: dict[bytes, int] = {}
    digests = []
    for paragraph in filter(
        None, LONG_SENTENCE_END.sub(b"\\g<0>\n", text).split(b"\n")
    ):
        occurrences[paragraph] = occurrences.get(paragraph, -1) + 1
        digests.append(xxhash.xxh3_64_intdigest(paragraph, occurrences[paragraph]))
    return digests


def _insert(
    tables: np.ndarray,
    table_indices: np.ndarray,
    digests: np.ndarray,
    signs: np.ndarray,
) -> None:
    width, cells = tables.shape[2], tables.reshape(-1)
    for row in range(ROWS):
        cell_indices = (table_indices * ROWS + row) * width + _cell(digests, row, width)
        for field, increments in zip(CELL.names, (1, digests, _checksum(digests))):
            np.add.at(
                cells[field], cell_indices, signs.astype(CELL[field]) * increments
            )


def _build_tables(doc_digests: Sequence[Sequence[int]], width: int) -> np.ndarray:
    """Build one IBLT per list of digests."""
    tables = np.zeros((len(doc_digests), ROWS, width), CELL)
    table_indices = np.repeat(np.arange(len(doc_digests)), list(map(len, doc_digests)))
    _insert(
        tables,
        table_indices,
        np.fromiter(chain.from_iterable(doc_digests), np.uint64),
        np.ones_like(table_indices),
    )
    return tables


def _peel(tables: np.ndarray) -> list[tuple[list[int], list[int]]]:
    """Peel each table in place, returning its decoded digests with count 1 and those with count -1."""
    decoded: list[tuple[list[int], list[int]]] = [([], []) for _ in tables]
    row = stalled_rows = 0
    while stalled_rows < ROWS:
        table_indices, cell_indices = np.nonzero(np.abs(tables["count"][:, row]) == 1)
        cells = tables[table_indices, row, cell_indices]
        signs = cells["count"]
        digests = cells["digests"] * signs.astype(np.uint64)
        is_pure = _checksum(digests) == cells["checks"] * signs.astype(np.uint32)
        is_pure &= _cell(digests, row, tables.shape[2]) == cell_indices
        table_indices = table_indices[is_pure]
        digests = digests[is_pure]
        signs = signs[is_pure]
        _insert(tables, table_indices, digests, -signs)
        for table_index, digest, is_negative in zip(
            table_indices.tolist(),
            digests.view(np.int64).tolist(),
            (signs < 0).tolist(),
        ):
            decoded[table_index][is_negative].append(digest)
        row = (row + 1) % ROWS
        stalled_rows = 0 if is_pure.any() else stalled_rows + 1
    return decoded


def _subtract(old: np.ndarray, new: np.ndarray) -> list[tuple | None]:
    """Return a ``DIFFERENCE_SCHEMA`` row for each pair of tables, or None where decoding fails."""
    difference = np.empty_like(old)
    for field in CELL.names:
        difference[field] = old[field] - new[field]
    decoded = _peel(difference)
    old_sizes = old["count"][:, 0].sum(axis=1).tolist()
    decode_failed = difference.view(np.uint8).any(axis=(1, 2))
    results = []
    for (removed, added), old_size, failed in zip(decoded, old_sizes, decode_failed):
        union_size = old_size + len(added)
        similarity = (old_size - len(removed)) / union_size if union_size else 1.0
        results.append(
            None
            if failed
            else (similarity, sorted(removed), sorted(added), old[0].size)
        )
    return results


def paragraph_digests(text: ColumnOrName = "text") -> Column:
    """Return a text's paragraph digests in order, for mapping comparison results back to paragraphs."""

    def kernel(texts: Sequence[bytes]) -> Columns:
        return [
            [np.array(_digests(content), np.uint64).view(np.int64) for content in texts]
        ]

    return make_batch_udf(kernel, "digests array<bigint>")(utf8(text)).digests


def fingerprint(text: ColumnOrName = "text", width: int = WIDTH) -> Column:
    """Return a text's paragraph IBLT in Base64. Its size depends only on ``width``. Null text is treated as empty."""

    def kernel(texts: Sequence[bytes]) -> Columns:
        return [
            [
                base64.b64encode(table.tobytes())
                for table in _build_tables(list(map(_digests, texts)), width)
            ]
        ]

    return make_batch_udf(kernel, "fingerprint string")(utf8(text)).fingerprint


def compare_fingerprints(
    old: ColumnOrName, new: ColumnOrName, width: int = WIDTH
) -> Column:
    """Compare stored fingerprints like :func:`compare_texts`. All fields are null if they differ too much to decode.

    A null fingerprint is treated as the fingerprint of an empty text.
    """

    def kernel(*columns: Sequence[bytes | None]) -> Columns:
        empty_table = bytes(ROWS * width * CELL.itemsize)
        tables = (
            np.frombuffer(b"".join(table or empty_table for table in column), CELL)
            for column in columns
        )
        results = _subtract(
            *(table.reshape(len(columns[0]), ROWS, width) for table in tables)
        )
        return list(zip(*(result or (None,) * 4 for result in results)))

    return make_batch_udf(kernel, DIFFERENCE_SCHEMA)(F.unbase64(old), F.unbase64(new))


def compare_texts(old: ColumnOrName, new: ColumnOrName, width: int = WIDTH) -> Column:
    """Subtract the fingerprints of two texts, retrying with larger tables until the difference can be decoded.

    Returns a struct of the digests ``removed`` from ``old`` and ``added`` in ``new``, the table size in ``cells``,
    and ``likeness``, the Jaccard similarity of the paragraphs. Paragraph order is ignored, but duplicates count.
    Null text is treated as empty, and two empty texts have similarity 1. Rows are compared independently.
    """

    def kernel(*columns: Sequence[bytes]) -> Columns:
        versions = [list(map(_digests, texts)) for texts in columns]
        results: list[tuple | None] = [None] * len(columns[0])
        current_width = width
        while pending := [row for row, result in enumerate(results) if result is None]:
            tables = (
                _build_tables([digests[row] for row in pending], current_width)
                for digests in versions
            )
            for row, result in zip(pending, _subtract(*tables)):
                results[row] = result
            current_width *= GROWTH
        return list(zip(*results))

    return make_batch_udf(kernel, DIFFERENCE_SCHEMA)(utf8(old), utf8(new))
