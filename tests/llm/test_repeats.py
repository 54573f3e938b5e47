"""Tests that suffix array repeat detection matches a brute-force substring count."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tablewright.llm.repeats import (
    find_maximal_repeats,
    remove_repeats,
    with_repeats_removed,
)
from tablewright.llm.reports import repeated_bytes
from tablewright.llm.suffix_array import prefix_intervals
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_pandas


def reference_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        cleaned = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            (
                doc_id,
                cleaned,
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], length: int, **options) -> None:
    results = (
        with_repeats_removed(documents(spark, rows), min_length=length, **options)
        .select("doc_id", "cut.*")
        .collect()
    )
    actual = [
        (doc_id, bytes(cleaned), list(map(tuple, spans)))
        for doc_id, cleaned, spans in results
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, length))


def test_lcp_intervals_for_banana():
    assert list(prefix_intervals([1, 3, 0, 0, 2, 0])) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 4, 6),
    ]


@pytest.mark.parametrize(
    "length, letters", [(1, "abcdefgh"), (12, "a\0"), (26, "aaaaaaaé")]
)
def test_handles_small_alphabets(spark, length, letters):
    rng = random.Random(length)
    texts = ["".join(rng.choices(letters, k=rng.randrange(90))) for _ in range(50)]
    assert_matches_reference(spark, list(enumerate(texts + texts[:5])), length)


@pytest.mark.parametrize("group_segments", [4096, 2])
def test_handles_shared_passages_and_near_duplicates(spark, group_segments):
    rng = random.Random(3)
    passage = generate_text(1, 40)
    original = generate_text(2, 150)
    with_passage = [
        f"{generate_text(n % 7, n % 5 + 1)} {passage} {generate_text(n, 9)}"
        for n in range(100, 140)
    ]
    near_duplicates = [
        f"{original[:pos]}#{original[pos + 1 :]}"
        for pos in rng.sample(range(len(original)), 40)
    ]
    boundary_cases = [
        f"{n}{generate_text(size, 50).replace('é', 'e')[:size]}{n}"
        for size in (199, 200, 201)
        for n in range(2)
    ]
    assert_matches_reference(
        spark,
        list(enumerate(with_passage + near_duplicates + boundary_cases)),
        200,
        group_segments=group_segments,
    )


def test_handles_edge_cases_and_self_overlapping_repeats(spark):
    split_passage_rows = [
        (40, generate_text(9, 50)[:150]),
        (41, generate_text(9, 50)[150:300]),
        (42, generate_text(9, 50)),
    ]
    assert_matches_reference(
        spark,
        [
            *make_edge_case_documents(),
            (30, "x" * 200),
            (31, "y" * 201),
            (32, "zq" * 30_000),
            *split_passage_rows,
        ],
        200,
    )


def test_finds_all_occurrences_of_left_maximal_repeats_only(spark):
    rows = [
        (1, "1abcdefghijkl2"),
        (2, "34abcdefghijkl5"),
        (3, "6abcdefghijkl78abcdefghijkl9"),
        (4, "abcdefghijk"),
    ]
    groups = defaultdict(set)
    for digest, length, doc_id, start in find_maximal_repeats(
        documents(spark, rows), 12
    ).collect():
        groups[bytes(digest), length].add((doc_id, start))
    assert [(length, occurrences) for (_, length), occurrences in groups.items()] == [
        (12, {(1, 1), (2, 2), (3, 1), (3, 15)})
    ]


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    shared = "0123456789" + "abcdefghij"
    docs = documents(
        spark,
        [
            (1, f"xé{shared}èx"),
            (2, f"yĩ{shared}êy"),
            (3, shared),
            (4, None),
            (5, ""),
            (None, "ok"),
        ],
    )
    cleaned_df = remove_repeats(docs, 20)
    assert cleaned_df.columns == docs.columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: "xx",
        2: "yy",
        4: None,
        5: "",
        None: "ok",
    }


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 200)


def test_report_matches_reference(spark, small_data):
    expected = []
    for doc_id, cleaned, spans in reference_remove_repeats(
        read_pandas(small_data, "documents")[["doc_id", "text"]].values, 200
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(cleaned) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(cleaned).hexdigest(),
            )
        )
    assert sort_rows(repeated_bytes(spark, small_data).collect()) == sort_rows(expected)
