"""Per-group linear regression, with all groups fitted in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.numbers import sum_columns
from tablewright.operators.moments import co_moments, scatter_matrix

FIT_SCHEMA = "n bigint, target_mean double, means array<double>, coefficients array<double>, is_unique boolean"
# Features are treated as collinear if the smallest eigenvalue of their correlation matrix is below this.
SINGULARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept for each group, ignoring rows with missing values.

    Each group's task receives only its cross products, never its rows. The result has ``n``, ``target_mean``, the
    feature ``means`` and the ``coefficients``. If ``is_unique`` is false, they are the minimum-norm solution.
    """
    columns = [*features, target]

    def fit_group(key: tuple, moments: pd.DataFrame) -> pd.DataFrame:
        n, means, scatter = scatter_matrix(moments, len(columns))
        return pd.DataFrame(
            [(*key, n, means[-1], means[:-1], *_solve_coefficients(scatter))]
        )

    schema = StructType(
        [*(df.schema[key] for key in by), *StructType.fromDDL(FIT_SCHEMA)]
    )
    return (
        co_moments(df.dropna(subset=columns), columns, by)
        .groupBy(*by)
        .applyInPandas(fit_group, schema)
    )


def _solve_coefficients(scatter: np.ndarray) -> tuple[np.ndarray, bool]:
    if not np.isfinite(scatter).all():
        return np.zeros(len(scatter) - 1), False
    sum_squares = np.diag(scatter)[:-1]
    scale = np.sqrt(np.where(sum_squares > 0, sum_squares, 1.0))
    correlations = scatter[:-1, :-1] / np.outer(scale, scale)
    weights, _, rank, _ = np.linalg.lstsq(
        correlations, scatter[:-1, -1] / scale, rcond=SINGULARITY_TOLERANCE
    )
    return weights / scale, bool(rank == len(scale))


def feature_attributions(features: Sequence[str]) -> dict[str, Column]:
    """Return each feature's contribution to the prediction relative to the mean, for rows joined to their fit.

    For a linear model, assuming independent features, these are the exact Shapley values.
    """
    return {
        name: F.get("coefficients", index) * (F.col(name) - F.get("means", index))
        for index, name in enumerate(features)
    }


def linear_prediction(features: Sequence[str]) -> Column:
    """Return the predicted value for rows joined to their fit."""
    return F.col("target_mean") + sum_columns(feature_attributions(features).values())
