"""Tests that sequence packing assigns each token to exactly one chunk and needs little padding."""

from __future__ import annotations

import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm import tokens
from tablewright.llm.packing import assemble_sequences, pack_pieces
from tablewright.llm.recipes import (
    enumerate_exact_patterns,
    plan_packing_patterns,
    solve_pattern_counts,
)
from tablewright.llm.reports import VOCABULARY, packed_pieces
from tablewright.llm.tokens import Encoder, tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_pandas

CHUNKS_SCHEMA = "doc_id long, start long, length long"


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_chunks(
    rows: list[tuple], vocabulary: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            chunks.append((doc_id, start, len(chunk), pack_token_ids(chunk), len(ids)))
    return chunks


def sequence_lengths(packed_chunks: list, capacity: int) -> list[int]:
    lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_least_squares_converges_to_optimum():
    patterns = np.array(list(enumerate_exact_patterns(24, 3)))
    assert len(patterns) == 61 and set(patterns.sum(axis=1)) == {24}
    histogram = np.append(0, np.random.default_rng(1).integers(0, 10**9, 24))
    active_patterns, counts = solve_pattern_counts(patterns, histogram)
    residual = histogram - np.bincount(
        active_patterns.ravel(), np.repeat(counts, 3), 25
    )
    residual[0] = 0
    assert (counts >= 0).all() and np.allclose(
        residual[active_patterns].sum(axis=1), 0, atol=1e-2
    )
    assert residual[patterns].sum(axis=1).max() < 2


@pytest.mark.parametrize(
    "lengths",
    [{}, {1: 1000}, {17: 5}, {32: 3}, {20: 700, 12: 700}, {1: 7, 9: 90, 31: 4}],
)
def test_plan_uses_each_chunk_once(lengths):
    plan = plan_packing_patterns(
        np.array([lengths.get(length, 0) for length in range(33)]), 3
    )
    assert (
        Counter(length for pattern, count in plan for length in pattern * count)
        == lengths
    )
    assert all(sum(pattern) <= 32 for pattern, _ in plan)


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_packing_round_trips_edge_cases(spark, vocabulary):
    rows = [
        *make_edge_case_documents(),
        (9, "It's <|endoftext|>x J̌ ́e ΟΔΟΣ 12 b\x1cc"),
    ]
    chunks_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(vocabulary), 2, 300
    )
    packed_df = pack_pieces(add_conflicting_columns(chunks_df), 300, classes=64)
    assert packed_df.columns == [
        *add_conflicting_columns(chunks_df).columns,
        "sequence_id",
        "offset",
    ]
    packed_chunks = packed_df.collect()
    sequence_lengths(packed_chunks, 300)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 0, 300).collect()
    }
    actual = [
        (
            *chunk[:3],
            bytes(
                sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length]
            ),
            chunk.doc_tokens,
        )
        for chunk in packed_chunks
    ]
    assert sort_rows(actual) == sort_rows(reference_chunks(rows, vocabulary, 300))
    assert all(
        len(row.ids) == 4 * (row.length if row.length.bit_count() == 1 else 300)
        for row in sequences.values()
    )


def test_word_cache_evicts_entries_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 40)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    text = generate_text(1, 500, vocabulary=30)
    encoder = Encoder(tokenizer.to_str())
    for _ in range(2):
        assert encoder.encode([text.encode()]) == [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        ]
        assert 0 < len(encoder.known) <= 40


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark, table):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), resolve_tokenizer_path(VOCABULARY), 2, 64
            ),
            64,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table([(1, 0, 65), (2, 0, None), (3, 0, 64)], CHUNKS_SCHEMA), 64)


def test_report_matches_reference_with_low_padding(spark, data):
    packed_chunks = packed_pieces(spark, data).collect()
    chunks = reference_chunks(
        read_pandas(data, "documents")[["doc_id", "text"]].values, VOCABULARY, 4096
    )
    expected = [(*chunk[:3], zlib.crc32(chunk[3]), chunk[4]) for chunk in chunks]
    assert sort_rows(chunk[:5] for chunk in packed_chunks) == sort_rows(expected)
    assert np.mean(sequence_lengths(packed_chunks, 4096)) > 0.98 * 4096
