"""Tests for star catalogue cleaning, Stefan-Boltzmann estimation errors and the temperature neural network."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablewright.plans.stars.catalogue import NUMERIC_FEATURES, stars_clean_catalogue
from tablewright.plans.stars.temperature import (
    stars_error_summary,
    stars_temperature_network,
)
from tablewright.sources.schemas import STARS
from tests.support import root_mean_square, collect_sorted_rows, write_tables


def write_stars_table(data_dir, stars) -> str:
    return write_tables(
        data_dir,
        stars=[
            dict(zip(STARS, (n, *star), strict=True)) for n, star in enumerate(stars)
        ],
    )


def test_colours_are_normalised_before_deduplication(spark, store, tmp_path):
    colours = [
        " Blue\twhite ",
        "BLUE-WHITE",
        "Pale yellow  orange",
        "reddish",
        "Green",
        " ",
        None,
    ]
    stars = [(5000, 1.0, 2.0, 3.0, 1, colour) for colour in colours] + [
        (5000, math.nan, 2.0, 3.0, 1, "red")
    ]
    assert collect_sorted_rows(
        stars_clean_catalogue(spark, write_stars_table(tmp_path, stars), store.root)
    ) == [
        (row_no, 5000, 1.0, 2.0, 3.0, 1, colour, False, 0.0, 0.0, 0.0, 0, one_hot)
        for row_no, colour, one_hot in [
            (0, "blue_white", [0, 0, 0]),
            (2, "orange", [0, 1, 0]),
            (3, "red", [0, 0, 1]),
            (4, "green", [1, 0, 0]),
        ]
    ]
    assert store.read_report("star_repeats")[0]["removed"] == 1


def test_scaler_is_fitted_on_training_split(spark, odd_data):
    stars = stars_clean_catalogue(spark, odd_data).toPandas()
    train = stars[~stars.is_test]
    assert all(
        is_test.sum() == len(is_test) // 4
        for _, is_test in stars.groupby("star_color").is_test
    )
    for name in NUMERIC_FEATURES:
        assert np.allclose(
            stars[f"{name}_scaled"],
            (stars[name] - train[name].mean()) / train[name].std(ddof=0),
        )


def test_error_summary_matches_hand_computed_values(spark, tmp_path):
    valid_stars = [
        (5800, 1.0, 1.0, None, 3, None),
        (11_444, 64.0, 2.0, None, None, None),
    ]
    invalid_stars = [
        (None, 1.0, 1.0, None, 3, None),
        (1, math.inf, 1.0, None, 3, None),
        (1, 1.0, 0.0, None, 3, None),
    ]
    summary_df = stars_error_summary(
        spark, write_stars_table(tmp_path, valid_stars + invalid_stars)
    )
    assert collect_sorted_rows(
        summary_df.where("measure = 'absolute_error'").drop("measure")
    ) == [
        ("3", 1, 28, None, 28, 28, 28, 28, 28),
        ("all", 2, 64, pytest.approx(36 * math.sqrt(2)), 28, 46, 64, 82, 100),
        ("unknown", 1, 100, None, 100, 100, 100, 100, 100),
    ]


def test_temperature_network_meets_rmse_target(spark, data):
    test_predictions = (
        stars_temperature_network(spark, data).where("is_test").toPandas()
    )
    assert (
        root_mean_square(test_predictions.temperature - test_predictions.predicted)
        <= 4500
    )
