"""Expanding-window forecast backtesting with a separate model per series.

Series start and end at different times, so a shared model would leak future data from one series into
the forecasts for another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tablewright.operators.timeseries import Series

# Regularises the early folds, which have barely more rows than features.
RIDGE_PENALTY = 10.0
FOLD_SCHEMA = (
    "fold int, first_period timestamp, last_period timestamp, train_periods bigint, "
    "previous_rmse double, model_rmse double"
)


def ridge_backtest(df: DataFrame, series: Series, features: Sequence[str]) -> DataFrame:
    """Compute the RMSE of a naive last-value forecast and of ridge regression per series and ``fold`` above 0.

    Each ridge model is trained on earlier folds only.
    """

    def score_folds(columns: Mapping[str, np.ndarray]) -> list[tuple]:
        x = np.column_stack([columns[name] for name in features])
        y = columns[series.value].astype(float)
        folds, starts, sizes = np.unique(
            columns["fold"], return_index=True, return_counts=True
        )
        results = []
        for fold, start, end in zip(
            folds[1:], starts[1:], (starts + sizes)[1:], strict=True
        ):
            forecasts = y[start - 1 : end - 1], _ridge_forecast(
                x[:start], y[:start], x[start:end]
            )
            rmses = (
                np.sqrt(np.mean((forecast - y[start:end]) ** 2))
                for forecast in forecasts
            )
            results.append(
                (fold, *columns[series.time][[start, end - 1]].tolist(), start, *rmses)
            )
        return results

    return series.apply(
        df.select(*series.keys, series.time, series.value, "fold", *features),
        score_folds,
        FOLD_SCHEMA,
    )


def _ridge_forecast(x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    mean = x.mean(axis=0)
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    scaled = (x - mean) / std
    weights = np.linalg.solve(
        scaled.T @ scaled + RIDGE_PENALTY * np.eye(x.shape[1]),
        scaled.T @ (y - y.mean()),
    )
    return y.mean() + (x_test - mean) / std @ weights
