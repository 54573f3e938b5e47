"""Detect and remove collinear features.

Each function scans the data only to compute cross products. Feature selection then runs on a matrix with
one row per feature, so repeated iterations need no further scans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tablewright.operators.correlation import STRONG_CORRELATION, pair_correlations
from tablewright.operators.moments import co_moments, scatter_matrix
from tablewright.operators.quantiles import column_quantiles
from tablewright.sources.tables import literal_table

MAX_VIF = 10.0
# A feature is treated as perfectly collinear if its fraction of unexplained variance is below this.
COLLINEARITY_TOLERANCE = 1e-12


def find_redundant_features(
    df: DataFrame, features: Sequence[str], threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """List each feature's strongly correlated ``matches``, flagging all but the first match as ``dropped``."""
    strong_df = (
        pair_correlations(df, features, threshold)
        .where("strong")
        .select("feature_a", "feature_b")
    )
    pairs = {frozenset(pair) for pair in strong_df.collect()}
    matches = {
        name: [other for other in features if {name, other} in pairs]
        for name in features
    }
    dropped = {name for correlated in matches.values() for name in correlated[1:]}
    rows = [
        (name, ",".join(correlated), name in dropped)
        for name, correlated in matches.items()
    ]
    return literal_table(
        df.sparkSession, rows, "feature string, matches string, dropped boolean"
    )


def variance_inflation_factors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute variance inflation factors (VIFs) over complete rows, returning null where infinite.

    ``vif`` uses regressions with an intercept. ``vif_uncentred`` uses regressions without one, on
    median-centred features such as a robust scaler produces.
    """
    complete_df = df.select(*features).dropna()
    n, means, scatter = scatter_matrix(
        co_moments(complete_df, features).toPandas(), len(features)
    )
    medians = [
        median or 0.0
        for median in column_quantiles(complete_df, features, 0.5).values()
    ]
    offsets = np.where(np.diag(scatter) > 0, means - medians, 0.0)
    centred = _compute_vif(scatter)
    uncentred = _compute_vif(scatter + n * np.outer(offsets, offsets))
    rows = [
        (name, n, _finite_or_none(centred[i]), _finite_or_none(uncentred[i]))
        for i, name in enumerate(features)
    ]
    return literal_table(
        df.sparkSession,
        rows,
        "feature string, n bigint, vif double, vif_uncentred double",
    )


def remove_high_vif_features(
    df: DataFrame, features: Sequence[str], threshold: float = MAX_VIF
) -> DataFrame:
    """Repeatedly remove the feature with the highest VIF (the first on a tie) until none exceeds ``threshold``.

    ``removed_in`` is the step at which a feature was removed. ``vif`` is its VIF at that step, or its final
    VIF if it was retained.
    """
    complete_df = df.select(*features).dropna()
    _, _, scatter = scatter_matrix(
        co_moments(complete_df, features).toPandas(), len(features)
    )
    remaining, rows = list(range(len(features))), []
    while remaining:
        vifs = _compute_vif(scatter[np.ix_(remaining, remaining)])
        if vifs.max() <= threshold:
            rows += [
                (features[i], None, float(vif))
                for i, vif in zip(remaining, vifs, strict=True)
            ]
            break
        max_idx = int(np.isclose(vifs, vifs.max(), rtol=1e-9, atol=0).argmax())
        rows.append(
            (
                features[remaining.pop(max_idx)],
                len(rows) + 1,
                _finite_or_none(vifs[max_idx]),
            )
        )
    return literal_table(
        df.sparkSession, rows, "feature string, removed_in int, vif double"
    )


def _compute_vif(cross_products: np.ndarray) -> np.ndarray:
    """Compute each feature's VIF: the ratio of total to residual sum of squares when regressed on the others."""
    vifs = np.full(len(cross_products), math.inf)
    nonconstant = np.flatnonzero(np.diag(cross_products) > 0)
    scale = np.sqrt(np.diag(cross_products)[nonconstant])
    corr = cross_products[np.ix_(nonconstant, nonconstant)] / np.outer(scale, scale)
    for i, feature_idx in enumerate(nonconstant):
        others = np.arange(len(nonconstant)) != i
        coefficients = np.linalg.lstsq(
            corr[np.ix_(others, others)], corr[others, i], rcond=1e-14
        )[0]
        unexplained = 1 - coefficients @ corr[others, i]
        if unexplained > COLLINEARITY_TOLERANCE:
            vifs[feature_idx] = max(1 / unexplained, 1.0)
    return vifs


def _finite_or_none(value: float) -> float | None:
    return float(value) if math.isfinite(value) else None
