"""The augmented Dickey-Fuller (ADF) test with a constant, applied to each time series in a table."""

from __future__ import annotations

import math
from collections.abc import Mapping
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from tablewright.functions.rules import cut
from tablewright.operators.timeseries import Series

# MacKinnon's (1994) asymptotic response surface for one series with a constant: the valid range of the test
# statistic, the breakpoint between the two polynomials, and their coefficients in ascending order of degree.
STATISTIC_RANGE = (-18.83, 2.74)
SURFACE_SPLIT = -1.61
LOWER_SURFACE = (2.1659, 1.4412, 0.038269)
UPPER_SURFACE = (1.7339, 0.93202, -0.12745, -0.010368)

MIN_PERIODS = 100
# A regressor is collinear if at most this fraction of its norm remains after projecting out the preceding ones.
COLLINEARITY_TOLERANCE = 1e-9


def stationarity_tests(df: DataFrame, series: Series) -> DataFrame:
    """Run the ADF test on the 'level' and first 'difference' of each series with at least 100 periods.

    The lag is chosen by AIC. Lag, statistic, p-value and verdict are null if the fit is singular or perfect.
    """

    def run_adf_tests(columns: Mapping[str, np.ndarray]) -> list[tuple]:
        values = columns[series.value].astype(float)
        variants = (
            {"level": values, "difference": np.diff(values)}
            if len(values) >= MIN_PERIODS
            else {}
        )
        return [
            (name, len(variant), *dickey_fuller(variant))
            for name, variant in variants.items()
        ]

    result_schema = (
        "series string, n bigint, used_lag int, statistic double, p_value double"
    )
    verdict_labels = ("stationary", "borderline", "not stationary")
    verdict = cut("p_value", (0, 0.01, 0.05, 1), verdict_labels, include_lowest=True)
    return series.apply(df, run_adf_tests, result_schema).withColumn("verdict", verdict)


def dickey_fuller(
    values: np.ndarray,
) -> tuple[int, float, float] | tuple[None, None, None]:
    """Return the selected lag order, the t-statistic of the lagged level, and its p-value."""
    max_lag = math.ceil(12 * (len(values) / 100) ** 0.25)
    lagged_level, lagged_diffs, diff = _build_regressors(values, max_lag)
    augmented_matrix = np.column_stack([lagged_level, lagged_diffs, diff])
    r_factor = np.linalg.qr(augmented_matrix, mode="r")
    if (
        np.abs(np.diag(r_factor))
        <= COLLINEARITY_TOLERANCE * np.linalg.norm(augmented_matrix, axis=0)
    ).any():
        return None, None, None
    # The models are nested, so one QR factorisation gives the residual sum of squares for every lag order.
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][1:]
    lag = int(np.argmin(len(diff) * np.log(rss) + 2 * np.arange(max_lag + 1)))

    lagged_level, lagged_diffs, diff = _build_regressors(values, lag)
    r_factor = np.linalg.qr(
        np.column_stack([lagged_diffs, lagged_level, diff]), mode="r"
    )
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(len(diff) - lag - 2)
    statistic = float(np.sign(r_factor[-2, -2]) * r_factor[-2, -1] / residual_std)
    return lag, statistic, p_value(statistic)


def _build_regressors(values: np.ndarray, lags: int) -> list[np.ndarray]:
    """Return the lagged level, lagged differences and current difference, mean-centred to absorb the intercept."""
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return [
        term - term.mean(axis=0)
        for term in (values[lags:-1], diffs[:, 1:], diffs[:, 0])
    ]


def p_value(statistic: float) -> float:
    """Return MacKinnon's approximate p-value for an ADF statistic under the unit-root null hypothesis."""
    min_statistic, max_statistic = STATISTIC_RANGE
    if not min_statistic <= statistic <= max_statistic:
        return float(statistic > max_statistic)
    coefficients = LOWER_SURFACE if statistic <= SURFACE_SPLIT else UPPER_SURFACE
    return NormalDist().cdf(
        float(np.polynomial.polynomial.polyval(statistic, coefficients))
    )
