"""Taxi demand fixtures and tests for the comment text jobs."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from tablewright.plans.comments import texts

ORDER_COLUMNS = "stand_id ts num_orders"


def at(hours: float) -> datetime:
    return datetime(2023, 3, 6) + timedelta(hours=hours)


@pytest.fixture
def stands(given) -> str:
    """Write taxi orders: stand 1 has hourly totals 4, 0, 2 starting Sunday 23:00, and stand 2 has one null count."""
    return given(
        "taxi_orders",
        ORDER_COLUMNS,
        [(1, at(-1), 2), (1, at(-0.5), 2), (1, at(1.5), 2), (2, at(0), None)],
    )


def test_clean_text_returns_both_cleaned_variants(spark, given, expect):
    data_dir = given(
        "documents",
        "doc_id text",
        [(1, " I ♥ seeHTTP://x.y  @Ann_1 #Тег www.z Café! "), (2, None)],
    )
    expect(
        texts.comments_clean_text(spark, data_dir),
        (1, "see ann caf", "i see www.z café!"),
        (2, "", ""),
    )


def test_tfidf_document_frequency_bounds_are_inclusive(spark, given, expect):
    comments = [
        "all nine red the red",
        "all nine red",
        "all nine RED",
        *["all nine two"] * 2,
        *["all nine"] * 4,
        "all",
    ]
    weights = texts.comments_tfidf(
        spark, given("documents", "doc_id text", list(enumerate(comments)))
    )
    common_idf = math.log(11 / 10) + 1
    rare_idf = math.log(11 / 4) + 1
    repeated_term_weight = (1 + math.log(2)) * rare_idf
    l2_norm = math.hypot(common_idf, common_idf, rare_idf, repeated_term_weight)
    assert {row.term for row in weights.collect()} == {
        "nine",
        "all nine",
        "red",
        "nine red",
    }
    expect(
        weights.filter("doc_id = 0").drop("doc_id"),
        ("nine", 1, 9, common_idf / l2_norm),
        ("all nine", 1, 9, common_idf / l2_norm),
        ("nine red", 1, 3, rare_idf / l2_norm),
        ("red", 2, 3, repeated_term_weight / l2_norm),
    )


def test_top_words_breaks_ties_alphabetically(spark, given, expect):
    given("labels", "doc_id toxic", [(1, 0), (2, 1), (3, None)])
    data_dir = given(
        "documents",
        "doc_id text",
        [(1, "zz the zz bb aa"), (2, "cc"), (3, "dd"), (4, "ee")],
    )
    expect(
        texts.comments_top_words(spark, data_dir, top=2),
        (0, "zz", 2, 1),
        (0, "aa", 1, 2),
        (1, "cc", 1, 1),
    )


def test_outlier_filters_are_applied_sequentially(spark, given, expect):
    given("labels", "doc_id toxic", [(doc_id, 0) for doc_id in range(4)])
    data_dir = given(
        "documents",
        "doc_id text",
        list(enumerate([None, "ab  cd", "lengthy", "interminable " * 9])),
    )
    stats = 2, 1, 2**0.5, 0, 0.5, 1, 1.5, 2
    expect(
        texts.comments_trimmed_profile(spark, data_dir),
        (0, "word_count", *stats),
        (0, "avg_word_len", *stats),
    )
