"""Tests for data profiling, distributions, correlations, feature scaling and encoding."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tablewright.plans.accidents import counts, encoding, risk
from tablewright.plans.films.takings import binned_aggregates
from tablewright.plans.heart import measures
from tablewright.plans.listings import features, prices
from tablewright.plans.overview import tables_overview
from tablewright.plans.screening import univariate_feature_scores


@pytest.fixture
def flats(given) -> str:
    columns = "last_price total_area living_area kitchen_area rooms days_exposition locality_name first_day_exposition"
    train_ts = datetime(2018, 12, 31, 23)
    test_ts = datetime(2019, 1, 1)
    rows = [
        (10.0, 1.0, 2.0, 1.0, 1, 0.0, "a", train_ts),
        (20.0, 2.0, 1.0, 1.0, 2, 2.0, "a", train_ts),
        (30.0, 3.0, 4.0, 1.0, 3, 3.0, "b", train_ts),
        (40.0, 4.0, 3.0, math.nan, 4, 4.0, "", test_ts),
        (50.0, 5.0, 5.0, None, 5, 99.0, None, test_ts),
    ]
    return given("listings", columns, rows)


def test_column_profiles_and_missing_values(spark, flats, expect):
    profile = features.profile_columns(spark, flats).filter(
        "column_name IN ('kitchen_area', 'locality_name', 'studio')"
    )
    expect(
        profile,
        ("kitchen_area", 5, 2, 0.4, 1, "discrete", False),
        ("locality_name", 5, 2, 0.4, 2, "binary", False),
        ("studio", 5, 5, 1, 0, "boolean", True),
    )
    expect(
        features.missing_by_group(spark, flats),
        ("a", 2, 12, 0, 2),
        ("b", 1, 6, 0, 1),
        ("", 1, 6, 0, 1),
    )


def test_scaling_is_fitted_on_training_period(spark, flats, expect):
    scaled = features.scale_features(spark, flats).filter("row_no IN (0, 4)")
    expect(
        scaled.select(scaled.columns[:5]),
        (0, True, -(1.5**0.5), -1, 0),
        (4, False, 3 * 1.5**0.5, 3, 1),
    )


def test_only_skewed_columns_are_log_transformed(spark, flats, expect):
    expect(
        features.skewed_log_transform(spark, flats).filter("row_no = 4"),
        (4, *[None] * 5, math.log(100)),
    )


def test_price_drivers_and_collinear_features(spark, flats, expect):
    drivers = prices.listings_price_drivers(spark, flats).filter(
        "feature IN ('living_area', 'kitchen_area')"
    )
    expect(
        drivers.select("feature", "n", "r", "kept"),
        ("living_area", 5, 0.8, True),
        ("kitchen_area", 3, None, False),
    )
    expect(
        features.collinear_feature_drop(spark, flats).filter("matches <> ''"),
        ("total_area", "rooms,log_total_area", False),
        ("rooms", "total_area,log_total_area", True),
        ("log_total_area", "total_area,rooms", True),
    )


def test_density_grid_sale_speed_and_price_by_factor(spark, flats, expect):
    expect(
        prices.density_grid(spark, flats),
        (1, 1, 1, 1, 10),
        (16, 16, 1, 2, 20),
        (30, 30, 1, 3, 30),
    )
    expected_speeds = (
        ("fast", 1, 0, 0, 10, 0.2),
        ("usual", 3, 2, 4, 10, 0.6),
        ("abnormal", 1, 99, 99, 10, 0.2),
    )
    expect(prices.listings_sale_speed(spark, flats), *expected_speeds)
    by_year = prices.listings_price_by_factor(spark, flats).filter("factor = 'year'")
    expect(by_year, ("year", "2018", 3, 20, 2, 10), ("year", "2019", 2, 45, 4.5, 10))


def test_patient_correlations_histograms_and_feature_scores(
    spark, flats, given, expect
):
    rows = [
        (0.0, 1.0, 0),
        (0.25, 0.5, 0),
        (0.5, 0.0, 1),
        (0.75, None, 1),
        (1.0, None, None),
    ]
    data_dir = given("patients", "age bmi heart_attack_risk", rows)
    expect(
        measures.correlation_matrix(spark, data_dir).filter("n > 0"),
        ("age", "bmi", 3, -1.0, True),
    )
    non_empty_bins = (
        measures.histograms_by_dataset(spark, data_dir)
        .filter("n > 0")
        .select("dataset", "bin", "share")
    )
    labelled_bins = (
        ("negative", 1, 0.5),
        ("negative", 6, 0.5),
        ("positive", 11, 0.5),
        ("positive", 16, 0.5),
    )
    expect(non_empty_bins, *labelled_bins, ("unlabelled", 20, 1))
    scores = univariate_feature_scores(spark, data_dir).filter(
        "feature IN ('age', 'bmi', 'living_area', 'total_area')"
    )
    expected_scores = (
        ("age", 8.0, True),
        ("bmi", 3.0, True),
        ("living_area", 16 / 3, True),
    )
    expect(
        scores.select("feature", "f_score", "selected"),
        *expected_scores,
        ("total_area", None, False),
    )


def test_duplicate_bin_edges_are_dropped(spark, given, expect):
    rows = [
        (10.0, 1.0),
        (10.0, 2.0),
        (10.0, None),
        (20.0, 6.0),
        (20.0, None),
        (110.0, None),
        (0.0, 9.0),
    ]
    expect(
        binned_aggregates(spark, given("films", "budget box_office", rows)).filter(
            "method = 'quantile' OR bin <= 2"
        ),
        *((method, 1, 10, 20, 5, 0, 3, 2) for method in ("width", "quantile")),
        ("width", 2, 20, 30, 0, 0, None, None),
        ("quantile", 2, 20, 110, 1, 0, None, None),
    )


def test_accident_categorical_features_and_fault_rates(spark, given, expect):
    cases = [
        ("1", date(2011, 12, 31), "dent", " Clear ", "b", "06:00:00"),
        ("2", date(2011, 1, 1), "scratch", None, None, None),
        ("3", date(2012, 1, 1), "dent", "fog", "a", "25:00:00"),
    ]
    given(
        "collisions",
        "case_id collision_date collision_damage weather_1 county_location collision_time",
        cases,
    )
    cars = [(1, "1", 1, 10), (2, "1", 0, 11), (3, "2", 0, 1), (4, "3", 1, 0)]
    rows = [(*party, "car", {"vehicle_age": age}) for *party, age in cars]
    data_dir = given("parties", "party_id case_id at_fault party_type vehicle", rows)
    expected_encodings = (
        ("1", True, 0, 0, [0], []),
        ("2", True, 0, 1, [1], []),
        ("3", False, 0, -1, [0], []),
    )
    expect(encoding.encode_categories(spark, data_dir), *expected_encodings)
    counties = counts.top_categories_by_target(spark, data_dir, top=2).filter(
        "column_name = 'county_location'"
    )
    expect(
        counties.drop("column_name"),
        ("b", 1, 1, 0.5),
        ("a", 0, 1, 0.25),
        ("other", 1, 0, 0.25),
    )
    motorists = risk.accidents_base_table(spark, data_dir).select(
        "party_id", "weather_1", "lighting", "hour", "hour_sin"
    )
    expect(
        motorists,
        (1, "clear", "unknown", 6, 1.0),
        (4, "fog", "unknown", -1, -math.sin(math.pi / 12)),
    )
    expect(
        risk.accidents_factor_fault_rates(spark, data_dir).filter(
            "factor = 'weather_1'"
        ),
        ("weather_1", "fog", 1, 1),
    )
