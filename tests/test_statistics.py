"""Tests for correlation, collinearity, phi-k, densities and resampling against NumPy references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.operators.bootstrap import block_draw_counts
from tablewright.operators.collinearity import variance_inflation_factors
from tablewright.operators.correlation import pair_correlations, target_correlations
from tablewright.operators.phik import phik_from_chi2, phik_pairs
from tablewright.plans.listings.features import (
    AREA_COLUMNS,
    LAYOUT_COLUMNS,
    variance_inflation,
    vif_stepwise_selection,
)
from tests.support import read_pandas, collect_sorted_rows


def variance_inflation_factor(pdf: pd.DataFrame, feature: str) -> float:
    """Regress a feature on the other columns and return the ratio of its total to residual sum of squares."""
    predictors = pdf.drop(columns=feature) / pdf.drop(columns=feature).std()
    residuals = (
        pdf[feature]
        - predictors.to_numpy()
        @ np.linalg.lstsq(predictors, pdf[feature], rcond=None)[0]
    )
    return (pdf[feature] ** 2).sum() / (residuals**2).sum()


def test_correlation_is_stable_for_large_offsets_and_null_for_constants(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"a": rng.normal(size=200), "constant": 0.1, "nothing": np.nan})
    pdf["far"] = 1e9 + pdf.a + rng.normal(size=200)
    df = spark.createDataFrame(
        pdf, "a double, constant double, nothing double, far double"
    ).repartition(5)
    pairs = {
        (a, b): (n, r) for a, b, n, r, _ in pair_correlations(df, pdf.columns).collect()
    }
    assert pairs["a", "far"] == (
        200,
        pytest.approx(pdf.a.corr(pdf.far - 1e9), abs=1e-7),
    )
    assert (pairs["a", "constant"], pairs["a", "nothing"]) == ((200, None), (0, None))
    assert collect_sorted_rows(target_correlations(df, ["constant"], "a")) == [
        ("constant", 200, None)
    ]


def test_vif_matches_reference(spark, odd_data):
    pdf = read_pandas(odd_data, "listings")[
        [*LAYOUT_COLUMNS, "ceiling_height"]
    ].dropna()
    for feature, n, centred, uncentred in variance_inflation(spark, odd_data).collect():
        assert n == len(pdf)
        assert centred == pytest.approx(
            variance_inflation_factor(pdf - pdf.mean(), feature)
        )
        assert uncentred == pytest.approx(
            variance_inflation_factor(pdf - pdf.median(), feature)
        )


def test_vif_is_null_for_perfectly_collinear_and_constant_features(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(2).normal(size=(50, 3)), columns=["a", "b", "free"]
    )
    pdf = pdf.assign(both=pdf.a + pdf.b, constant=2.7)
    vifs = dict(
        variance_inflation_factors(spark.createDataFrame(pdf), list(pdf))
        .select("feature", "vif")
        .collect()
    )
    expected_vif = variance_inflation_factor(
        pdf[["a", "b", "free"]] - pdf[["a", "b", "free"]].mean(), "free"
    )
    assert vifs == {
        "a": None,
        "b": None,
        "both": None,
        "constant": None,
        "free": pytest.approx(expected_vif),
    }


def test_vif_stepwise_selection_matches_reference(spark, data):
    pdf = read_pandas(data, "listings")[[*LAYOUT_COLUMNS, "last_price"]].dropna()
    pdf = pdf.assign(
        **{f"log_{name}": np.log1p(pdf[name]) for name in (*AREA_COLUMNS, "last_price")}
    )
    pdf, expected = pdf - pdf.mean(), {}
    while (
        vifs := pd.Series({name: variance_inflation_factor(pdf, name) for name in pdf})
    ).max() > 10:
        expected[vifs.idxmax()] = (len(expected) + 1, pytest.approx(vifs.max()))
        pdf = pdf.drop(columns=vifs.idxmax())
    assert expected
    expected |= {name: (None, pytest.approx(vif)) for name, vif in vifs.items()}
    assert {
        name: (step, vif)
        for name, step, vif in vif_stepwise_selection(spark, data).collect()
    } == expected


@pytest.mark.parametrize(
    ("rho", "rows", "columns"), [(0.3, 10, 10), (0.7, 2, 8), (0.95, 40, 5), (0.6, 3, 2)]
)
def test_phik_recovers_correlation_of_binned_bivariate_normal(rho, rows, columns):
    points = (np.arange(1200) + 0.5) / 120 - 5
    density = np.exp(-(points**2) / 2)

    def chi2_divergence(joint: np.ndarray) -> float:
        observed = (
            (joint / joint.sum())
            .reshape(rows, 1200 // rows, columns, -1)
            .sum(axis=(1, 3))
        )
        expected = np.outer(
            *(
                (density / density.sum()).reshape(n, -1).sum(axis=1)
                for n in (rows, columns)
            )
        )
        return ((observed - expected) ** 2 / expected).sum()

    joint = density * np.exp(
        -((points[:, None] - rho * points) ** 2) / (2 * (1 - rho**2))
    )
    n, dof = 10_000, (rows - 1) * (columns - 1)
    chi2 = dof + chi2_divergence(joint) / chi2_divergence(np.diag(density)) * (
        n * (min(rows, columns) - 1) - dof
    )
    assert phik_from_chi2(chi2, n, rows, columns) == pytest.approx(rho, abs=0.002)


def test_phik_of_perfectly_associated_and_constant_columns(table):
    df = table(
        [(letter, letter.upper(), "same") for letter in "abc" * 9],
        "a string, b string, c string",
    )
    actual = collect_sorted_rows(phik_pairs(df, [], ["a", "b", "c"]).drop("chi2"))
    assert actual == [
        ("a", "b", 27, 1.0, True),
        ("a", "c", 27, None, False),
        ("b", "c", 27, None, False),
    ]


@given(st.lists(st.integers(0, 50), min_size=1, max_size=12).filter(any))
def test_block_draw_counts_sum_to_sample_size(sizes):
    offsets = np.cumsum([0, *sizes])
    draw_counts = [
        block_draw_counts(block, offsets, trials=5, seed=1)
        for block, size in enumerate(sizes)
        if size
    ]
    assert list(np.sum(draw_counts, axis=0)) == [sum(sizes)] * 5
