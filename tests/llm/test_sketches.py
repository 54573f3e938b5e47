"""Tests that the sketch peeling decoder recovers the exact paragraph diff between two versions of a text."""

from __future__ import annotations

from collections import Counter

from tablewright.llm.sketches import (
    compare_fingerprints,
    compare_texts,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = "old string, new string"


def reference_jaccard_similarity(old: str | None, new: str | None) -> float:
    old_counts, new_counts = (
        Counter(filter(None, (text or "").split("\n"))) for text in (old, new)
    )
    return (
        (old_counts & new_counts).total() / (old_counts | new_counts).total()
        if old_counts or new_counts
        else 1.0
    )


def test_recovers_diffs_of_any_size(table):
    texts = [text for _, text in make_edge_case_documents()] + [
        "a\na\na\nb",
        "b\n\na",
        generate_text(5, 96) + "\nmore",
    ]
    pairs_df = add_conflicting_columns(
        table([(old, new) for old in texts for new in texts], SCHEMA)
    )
    digest_columns = paragraph_digests("old"), paragraph_digests("new")
    rows = pairs_df.select(
        "old", "new", compare_texts("old", "new"), *digest_columns
    ).collect()
    for old, new, diff, old_digests, new_digests in rows:
        assert diff.likeness == reference_jaccard_similarity(old, new)
        assert diff.removed == sorted(set(old_digests) - set(new_digests))
        assert diff.added == sorted(set(new_digests) - set(old_digests))
    assert (
        min(row[2].cells for row in rows) == 24
        and max(row[2].cells for row in rows) > 2500
    )


def test_stored_fingerprints_detect_small_edit_in_long_text(table):
    long_text = generate_text(1, 50_000)
    rows = [
        (long_text, f"{long_text}\nAn afterword."),
        (long_text, long_text),
        (long_text, generate_text(2, 5000)),
        (None, ""),
    ]
    stored_df = table(rows, SCHEMA).select(
        fingerprint("old").alias("old"), fingerprint("new").alias("new")
    )
    edited, same, unrelated, empty = stored_df.select(
        "*", compare_fingerprints("old", "new").alias("change")
    ).collect()
    assert len(edited.old) == len(empty.old) == 512
    assert (edited.change.removed, len(edited.change.added)) == ([], 1)
    assert edited.change.likeness == reference_jaccard_similarity(*rows[0])
    assert (
        same.old == same.new != edited.new
        and same.change.likeness == empty.change.likeness == 1
    )
    assert unrelated.change.likeness is None


def test_edit_in_long_line_affects_only_one_chunk(table):
    sentences = [f"{word * 30}end. " for word in ("one ", "two ", "six ", "ten ")]
    versions_df = table(
        [("".join(sentences), "".join(sentences).replace("two end", "two changed"))],
        SCHEMA,
    )
    assert versions_df.select(compare_texts("old", "new").likeness).first()[0] == 3 / 5


def test_handles_null_fingerprints_and_empty_input(table):
    assert (
        table([(None, None)], SCHEMA)
        .select(compare_fingerprints("old", "new").likeness)
        .first()[0]
        == 1
    )
    assert (
        table([], SCHEMA)
        .select(fingerprint("old"), compare_texts("old", "new"))
        .collect()
        == []
    )
