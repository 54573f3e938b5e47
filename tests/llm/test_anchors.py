"""Tests that anchors are shuffled deterministically across task retries and frequent anchors do not cause skew."""

from __future__ import annotations

from tablewright.llm.anchors import anchor_occurrences, with_text_key
from tablewright.llm.substrings import DifferenceCoverSearch
from tablewright.llm.tasks import ensure_deterministic_order
from tests.llm.corpora import documents, sort_rows, generate_text
from tests.support import settings

BATCH_ROWS = 10
SHARED_PREFIX_DOCS = [
    (doc_id, f"{generate_text(0, 60)} {generate_text(doc_id, 30)}")
    for doc_id in range(1, 41)
]


def get_anchor_positions_after_shuffle(spark, rows) -> list:
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}
    ):
        texts = with_text_key(documents(spark, rows).repartition(1))
        return anchor_occurrences(
            texts, DifferenceCoverSearch.for_window(50).anchors
        ).collect()


def test_anchor_occurrences_are_independent_of_input_order(spark):
    forward, backward = (
        get_anchor_positions_after_shuffle(spark, rows)
        for rows in (SHARED_PREFIX_DOCS, SHARED_PREFIX_DOCS[::-1])
    )
    assert sort_rows(forward) == sort_rows(backward)


def test_frequent_anchor_has_one_unresolved_occurrence_per_batch(spark):
    occurrences = [
        row
        for row in get_anchor_positions_after_shuffle(spark, SHARED_PREFIX_DOCS)
        if row.position == 0
    ]
    assert len(occurrences) == len(SHARED_PREFIX_DOCS) and all(
        row.repeated for row in occurrences
    )
    assert (
        sum(not row.settled for row in occurrences)
        == len(SHARED_PREFIX_DOCS) // BATCH_ROWS
    )


def test_ensure_deterministic_order_skips_sort_for_file_scans(spark, small_data):
    parquet_df = with_text_key(spark.read.parquet(f"{small_data}/documents.parquet"))
    assert ensure_deterministic_order(parquet_df, "text_key") is parquet_df
