"""Tests that anchor-based substring deduplication matches a brute-force lookup of every window."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tablewright.llm.reports import repeated_windows
from tablewright.llm.substrings import DIFFERENCE_COVERS, remove_repeated_windows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_pandas


def reference_deduplicate_substrings(rows: list[tuple], window: int) -> list[tuple]:
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen: dict = {}
    for rank, words in sorted(texts):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(b" ".join(words[start : start + window]), rank)
    results = []
    for (doc_id, _), (rank, words) in zip(rows, texts):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if first_seen[b" ".join(words[i : i + window])] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                b" ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], window: int) -> None:
    results = remove_repeated_windows(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, b" ".join(row.text.encode().split()))
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        reference_deduplicate_substrings(rows, window)
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_finds_window_length_duplicates_at_every_alignment(spark):
    rows = []
    for first_offset in range(31):
        for length in (49, 50):
            passage = generate_text(1000 * first_offset + length, length)
            for offset in (first_offset, *range(31)):
                rows.append(
                    (len(rows), f"{f'x{len(rows)} ' * offset}{passage} y{len(rows)}")
                )
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("window", [1, 6, 11])
def test_handles_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(70)]
    assert_matches_reference(spark, list(enumerate(texts + texts[:9])), window)


def test_handles_edge_cases(spark):
    assert_matches_reference(
        spark,
        [*make_edge_case_documents(), (30, "la " * 300), (31, "la\n" * 70 + "end")],
        50,
    )


def test_preserves_whitespace_of_remaining_words(spark):
    deduplicated_df = remove_repeated_windows(
        documents(spark, [(1, "a b c"), (2, "x\ty\n a  b\nc z\n")]), 3
    )
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: "x\ty\n z\n",
    }


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 50)


def test_report_matches_reference(spark, data):
    reference_rows = reference_deduplicate_substrings(
        read_pandas(data, "documents")[["doc_id", "text"]].values.tolist(), 50
    )
    expected = [
        (*row, hashlib.sha256(cleaned).hexdigest()) for *row, cleaned in reference_rows
    ]
    assert sort_rows(repeated_windows(spark, data).collect()) == sort_rows(expected)
