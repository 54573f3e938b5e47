"""Tests for delimited-file ingestion jobs, using small files that cover each kind of data quality issue."""

from __future__ import annotations

from datetime import date, datetime

import pandas as pd
import pytest
from tablewright.plans.credit.borrowers import clean_borrower_files
from tablewright.plans.films.register import clean_film_files
from tablewright.plans.listings.cleaning import clean_listing_files
from tablewright.plans.marketing.mailings import ingest_messages
from tablewright.sources.schemas import BORROWERS, FILMS, LISTINGS
from tests.support import collect_sorted_rows


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to a file and returns a nonexistent path followed by the real one."""

    def write(rows, columns, separator=",", index=False):
        pd.DataFrame(rows, columns=list(columns), dtype=object).to_csv(
            tmp_path / "in.csv", sep=separator, index=index
        )
        return [str(tmp_path / "absent"), str(tmp_path / "in.csv")]

    return write


def test_message_ingestion_cleans_rows_and_is_idempotent(spark, deliver, store):
    headers = [
        "ClientId",
        "BulkCampaignId",
        "MessageId",
        "Event",
        "Channel",
        "EventDate",
        "CreatedAt",
    ]
    rows = [
        (1, 9, "m", " hard  bounce ", "email", "2023-01-02", "2023-01-02 10:00:00"),
        (1, None, "m", "hard bounce", "email", "2023-01-02", "2023-01-02 11:00:00"),
        (2, 9, "m", "open", "  ", "soon", "never"),
    ]
    paths = deliver(rows, headers, index=True)
    ingest_messages(spark, paths, store.root)
    assert set(collect_sorted_rows(ingest_messages(spark, paths, store.root))) == {
        (
            date(2023, 1, 2),
            "email",
            "hard bounce",
            2,
            1,
            1,
            datetime(2023, 1, 2, 10),
            datetime(2023, 1, 2, 11),
        ),
        (None, None, "open", 1, 1, 0, None, None),
    }
    assert store.read_table("messages").count() == 3


def test_borrower_imputation_steps_run_in_order(spark, deliver, store):
    rows = [
        (20, -900.0, "x", 0, "clerk", 0, 20_001.5, "свадьба"),
        (1, -100.0, "HIGH", 0, "clerk", 1, 40_000.0, "автомобиль и жилье"),
        (1, 100.0, "high", 0, "clerk", 1, 40_000.0, "автомобиль и жилье"),
        (0, None, "low", 1, "clerk", 0, None, None),
        (0, None, "low", 1, None, 0, None, "отпуск"),
    ]
    assert set(
        collect_sorted_rows(
            clean_borrower_files(spark, deliver(rows, BORROWERS), store.root)
        )
    ) == {
        (1, 100.0, "high", 0, "clerk", 1, 40_000, "автомобиль и жилье", "D", "car"),
        (0, 100.0, "low", 1, "clerk", 0, 40_000, None, "D", "uncategorised"),
        (0, None, "low", 1, None, 0, None, "отпуск", None, None),
    }
    assert store.read_report("borrowers_repeats") == [
        {"n_rows": 4, "removed": 1, "removed_percent": 25}
    ]
    missing_counts = {
        row["column_name"]: row["n_missing"]
        for row in store.read_report("borrowers_missing")
    }
    assert missing_counts == {
        "days_employed": 2,
        "income_type": 1,
        "total_income": 2,
        "purpose": 1,
    }


def test_listing_nulls_are_imputed_with_per_column_rules(spark, deliver, store):
    rows = [
        {
            "row_no": 1,
            "locality_name": "посёлок Бугры",
            "ceiling_height": 2.5,
            "parks_nearest": 300.0,
        },
        {"row_no": 2, "locality_name": "поселок Бугры"},
        {
            "row_no": 3,
            "locality_name": "деревня Кудрово",
            "parks_nearest": 900.0,
            "balcony": 2.0,
        },
        {"row_no": 4},
    ]
    cleaned = clean_listing_files(spark, deliver(rows, LISTINGS, "\t"), store.root)
    actual = cleaned.select(
        "row_no",
        "locality",
        "locality_type",
        "ceiling_height",
        "parks_nearest",
        "balcony",
    )
    assert collect_sorted_rows(actual) == [
        (1, "Бугры", "поселок", 2.5, 300.0, 1.0),
        (2, "Бугры", "поселок", 2.5, 300.0, 1.0),
        (3, "Кудрово", "деревня", None, 900.0, 2.0),
        (4, "неизвестно", "неизвестно", None, 900.0, 0.0),
    ]
    assert "parks_nearest" in str(store.read_report("listings_missing_before"))
    assert "parks_nearest" not in str(store.read_report("listings_missing_after"))


def test_film_register_is_parsed_into_typed_columns(spark, deliver, store):
    base_row = {
        "title": "t",
        "show_start_date": "2016-05-01 12:00:00",
        "financing_source": "fund",
    }
    rows = [
        {
            **base_row,
            "row_no": 1,
            "pu_number": " 12 ",
            "ratings": "62%",
            "director": "A  B, C",
            "budget": 0.0,
        },
        {
            **base_row,
            "row_no": 2,
            "pu_number": "нет",
            "ratings": "7,5",
            "budget": 8.0,
            "refundable_support": 2.0,
        },
        {
            **base_row,
            "row_no": 3,
            "pu_number": "13",
            "budget": 1.0,
            "nonrefundable_support": 2.0,
        },
    ]
    films = clean_film_files(spark, deliver(rows, FILMS), store.root)
    assert collect_sorted_rows(
        films.select(
            "row_no", "licence", "year", "rating", "main_director", "support_share"
        )
    ) == [
        (1, 12, 2016, 6.2, "A B", 0.0),
        (2, -1, 2016, None, "Неизвестно", 0.25),
    ]
    assert collect_sorted_rows(
        store.read_table("films_non_numeric").select("value")
    ) == [("62%",), ("7,5",), ("нет",)]
    assert collect_sorted_rows(store.read_table("films_dropped").select("row_no")) == [
        (3,)
    ]
