"""Tests for the film register and property listing jobs."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from tablewright.plans.films import register, takings
from tablewright.plans.listings import cleaning, prices


@pytest.fixture
def films(given) -> str:
    columns = "show_start_date age_restriction box_office financing_source budget refundable_support ratings director"
    rows = [
        (datetime(2015, 1, 1), "16+", 10.0, "fund", 10e6, 2e6, "8", "Ann  Lee, Bo"),
        (datetime(2015, 12, 31), "over 16", 0.0, "fund", 4e6, 2e6, " 82% ", "Ann Lee"),
        (datetime(2015, 6, 1), "0+", math.nan, "fund", 25e6, 4.9e6, "8.0", "Cy"),
        (datetime(2017, 1, 1), "16+", 30.0, "fund", 1e6, 2e6, "7,5", None),
        (datetime(2020, 1, 1), "16+", None, "fund", 1e6, None, "9", "Di"),
    ]
    return given("films", columns, rows)


def test_box_office_by_year_and_age_rating(spark, films, expect):
    expect(
        takings.films_yearly_box_office(spark, films),
        (2015, 3, 1, 1 / 3, 10, 5, 5, 0, 10),
        (2017, 1, 0, 0, 30, 30, 30, 30, 30),
        (2020, 1, 1, 1, 0, None, None, None, None),
    )
    expect(
        takings.films_age_rating_trend(spark, films),
        (16, 10, None, 30, None, None, 10.0, -20_140.0),
    )


def test_support_level_upper_bound_is_inclusive(spark, films, expect):
    expect(
        takings.films_state_support(spark, films),
        ("minimal", 2, 6.9e6, 35e6, 6.9 / 35, 10),
        ("medium", 1, 2e6, 4e6, 0.5, 0),
        ("outside", 1, 0, 1e6, 0, None),
        ("all", 4, 8.9e6, 40e6, 8.9 / 40, 5),
    )
    by_year = takings.films_support_by_year(spark, films)
    expect(
        by_year,
        (2015, 3, 2, 3.45e6, 6, None, 2, None),
        (2020, 1, 1, 0, None, None, None, None),
    )


def test_high_rating_threshold_is_exclusive(spark, films, expect):
    expect(
        takings.films_top_makers(spark, films),
        ("director", "Ann Lee", 2, 8.1, 5, True, False),
    )


def test_reports_non_numeric_values(spark, films, expect):
    expect(
        register.non_numeric_values(spark, films),
        ("ratings", "82%", 1, 1),
        ("ratings", "7,5", 1, 3),
    )


def test_hierarchical_fill_uses_imputed_values_at_coarser_levels(
    spark, given, expect, any_size
):
    rows = [
        ("a", "x", 10.0, "6"),
        ("a", " x", None, None),
        ("a", None, 40.0, "80%"),
        ("a", "y", math.nan, "bad"),
        ("b", None, 100.0, None),
        ("b", None, 200.0, "9"),
        (None, None, None, None),
    ]
    imputed = register.films_hierarchical_fill(
        spark, given("films", "film_type genres budget ratings", rows)
    )
    expect(
        imputed,
        (0, 10, 6),
        (1, 10, 6),
        (2, 40, 8),
        (3, 10, 6),
        (4, 100, 6),
        (5, 200, 9),
        (6, 25, 6),
    )


def test_reports_duplicate_and_conflicting_licence_rows(spark, given, expect):
    data_dir = given(
        "films", "pu_number title", [("7", "A"), (" 7", "A"), ("7", "A"), ("8", "A")]
    )
    duplicates = register.duplicate_key_rows(spark, data_dir)
    expect(
        duplicates, (0, "7", 3, 1, False), (1, "7", 3, 2, False), (2, "7", 3, 3, True)
    )


def test_repairs_invalid_listing_values(spark, given, expect):
    columns = (
        "locality_name ceiling_height rooms living_area kitchen_area total_area airports_nearest last_price "
        "floor floors_total first_day_exposition"
    )
    monday = datetime(2019, 4, 1)
    rows = [
        ("town Aa", 1.0, 0, 30.0, 20.0, 40.0, 0.0, 80.0, 1, 1.0, monday),
        ("Aa", 3.0, 2, 30.0, 10.0, 40.0, 600.0, 40.0, 5, 5.0, monday),
        ("Aa", 100.0, 1, None, 9.0, 0.0, 900.0, 40.0, 2, None, monday),
        (None, 25.0, 1, None, None, 10.0, 0.0, 5.0, 2, 3.0, monday),
    ]
    expect(
        cleaning.listings_repair_and_enrich(spark, given("listings", columns, rows)),
        (0, 3, 1, 10, 600, 2, 0, 4, 2019, "first"),
        (1, 3, 2, 10, 600, 1, 0, 4, 2019, "last"),
        (2, 3, 1, 9, 900, None, 0, 4, 2019, "other"),
        (3, 2.5, 1, None, 600, 0.5, 0, 4, 2019, "other"),
    )


def test_prices_by_distance_and_locality(spark, given, expect):
    flats = [
        ("Aa", 0.0, 10.0, 5.0),
        ("Aa", 1005.0, 30.0, 10.0),
        ("Aa", 1006.0, 10.0, 0.0),
        ("Aa", 4000.0, 15.0, 1.0),
    ]
    rows = [*flats, *[("village Bb", 1.0, 1.0, 0.0)] * 4]
    data_dir = given(
        "listings", "locality_name citycenters_nearest last_price total_area", rows
    )
    expect(
        prices.listings_price_by_distance(spark, data_dir),
        (1, 2, 20, None),
        (2, 1, 10, -50),
        (4, 1, 15, 50),
    )
    expect(
        prices.listings_top_locality_prices(spark, data_dir),
        ("Aa", 1, 4, 3),
        ("Bb", 2, 4, None),
    )
