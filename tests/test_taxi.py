"""Tests and reference helpers for hourly taxi time series and the Dickey-Fuller stationarity test."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.stationarity import dickey_fuller, p_value
from tests.support import read_pandas

START = datetime(2023, 3, 6)


def read_hourly_series(data_dir: str, min_hours: int) -> dict[int, pd.Series]:
    orders_by_stand = (
        read_pandas(data_dir, "taxi_orders")
        .set_index("ts")
        .groupby("stand_id")
        .num_orders
    )
    hourly_series = {
        stand_id: orders.resample("1h").sum() for stand_id, orders in orders_by_stand
    }
    return {
        stand_id: values
        for stand_id, values in hourly_series.items()
        if len(values) >= min_hours
    }


def reference_adf_regression(
    values: np.ndarray, lags: int, start_index: int
) -> tuple[float, float]:
    """Fit an ADF regression with `lags` lagged differences and return the AIC and the lagged level's t-statistic."""
    diffs = np.diff(values)
    indices = range(start_index, len(diffs))
    x = np.array([[values[t], 1, *diffs[t - lags : t]] for t in indices])
    coefficients, (rss,), *_ = np.linalg.lstsq(x, diffs[start_index:], rcond=None)
    std_error = math.sqrt(rss / (len(x) - x.shape[1]) * np.linalg.inv(x.T @ x)[0, 0])
    return len(x) * math.log(rss) + 2 * lags, coefficients[0] / std_error


@pytest.mark.parametrize(
    ("statistic", "chance"),
    [(-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.1), (-0.44, 0.9), (-30, 0)],
)
def test_p_values_match_published_critical_values(statistic, chance):
    assert p_value(statistic) == pytest.approx(chance, abs=0.005)


@pytest.mark.parametrize(
    "values", [np.full(200, 3.0), np.arange(200.0), np.tile([1.0, 5.0, 2.0, 0.0], 50)]
)
def test_dickey_fuller_is_undefined_for_deterministic_series(values):
    assert dickey_fuller(values) == (None, None, None)
