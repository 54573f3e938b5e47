"""Test the reserve models and profit estimates against NumPy reference implementations."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.wells.exploration import (
    kernel_density,
    wells_phik_by_region,
    wells_residual_histogram,
)
from tablewright.plans.wells.profit import wells_bootstrap_profit, wells_region_choice
from tablewright.plans.wells.reserves import (
    MEASURES,
    feature_importance,
    neural_regression_tuning,
    wells_reserve_model,
)
from tests.support import (
    assert_sample_fraction,
    read_pandas,
    root_mean_square,
    collect_sorted_rows,
    write_tables,
)


def read_valid_wells(data_dir: str) -> pd.DataFrame:
    return (
        read_pandas(data_dir, "wells")
        .sort_values("row_no")
        .drop_duplicates(["region_no", "well_id"])
        .dropna()
    )


@pytest.fixture
def awkward_regions(tmp_path) -> str:
    """Region 1 is region 0 scaled and shifted, 2 has a constant feature, 3 has two wells and 4 has one."""
    features = np.random.default_rng(6).normal(size=(60, 3))
    regions = [
        features,
        features * [1e-3, 1e3, 1] + [5, 0, 1e6],
        features * [1, 0, 1] + 0.1,
    ]
    regions += [features[:2], features[:1]]
    rows = [
        {
            "region_no": region_no,
            "well_id": str(i),
            **dict(zip(MEASURES, well, strict=True)),
        }
        | {
            "row_no": region_no * 100 + i,
            "product": 100 + 9 * features[i, 0] * features[i, 2] + features[i, 2] ** 2,
        }
        for region_no, wells in enumerate(regions)
        for i, well in enumerate(wells)
    ]
    return write_tables(tmp_path, wells=rows)


def test_reserve_model_matches_quadratic_fit_on_training_set(spark, odd_data, store):
    predictions = wells_reserve_model(spark, odd_data, store.root).toPandas()
    wells = read_valid_wells(odd_data).merge(predictions)
    assert len(wells) == len(predictions) == len(read_valid_wells(odd_data))
    for _, region in wells.groupby("region_no"):
        assert_sample_fraction(region.is_test, 0.25)
        feature_pairs = combinations_with_replacement(
            [np.ones(len(region)), *(region[name] for name in MEASURES)], 2
        )
        design_matrix = np.column_stack([a * b for a, b in feature_pairs])
        weights = np.linalg.lstsq(
            design_matrix[~region.is_test],
            region["product"][~region.is_test],
            rcond=None,
        )[0]
        assert np.allclose(region.predicted, design_matrix @ weights, atol=1e-4)
    assert np.allclose(wells.residual, wells["product"] - wells.predicted)
    assert (
        sum(row["n"] for row in store.read_report("wells_reserve_quality"))
        == wells.is_test.sum()
    )


def test_reserve_model_is_scale_invariant_and_predicts_null_when_rank_deficient(
    spark, awkward_regions
):
    predictions = wells_reserve_model(spark, awkward_regions).toPandas()
    assert np.allclose(predictions.residual[predictions.region_no <= 1], 0, atol=1e-6)
    assert predictions.predicted[predictions.region_no >= 2].isna().sum() == 63
    regions_df = wells_region_choice(spark, awkward_regions)
    assert collect_sorted_rows(regions_df.select("region_no", "wells")) == [
        (0, 60),
        (1, 60),
        (2, 60),
    ]


def test_bootstrap_profit(spark, data):
    rng = np.random.default_rng(7)
    wells_by_region = read_valid_wells(data).groupby("region_no")
    for actual in wells_bootstrap_profit(spark, data).collect():
        ranked = wells_by_region.get_group(actual.region_no).sort_values(
            ["f2", "row_no"], ascending=[False, True]
        )
        top_indices = np.sort(rng.integers(len(ranked), size=(5000, 500)), axis=1)[
            :, :200
        ]
        profits = 450_000 * ranked["product"].to_numpy()[top_indices].sum(axis=1) - 1e10
        assert actual.wells == len(ranked)
        assert actual.mean_profit == pytest.approx(
            profits.mean(), abs=0.2 * profits.std()
        )
        assert [actual.low, actual.high] == pytest.approx(
            np.quantile(profits, [0.025, 0.975]), abs=0.5 * profits.std()
        )
        assert actual.loss_risk == pytest.approx((profits < 0).mean(), abs=0.07)


def test_selects_most_profitable_region_below_risk_threshold(spark, data):
    regions = wells_region_choice(spark, data).collect()
    for region in regions:
        profits = np.array(region.profits)
        assert len(profits) == 1000 and region.loss_risk == (profits < 0).mean()
        expected_stats = [profits.mean(), *np.quantile(profits, [0.025, 0.975])]
        assert [region.mean_profit, region.low, region.high] == pytest.approx(
            expected_stats
        )
    low_risk = sorted(
        (region for region in regions if region.loss_risk < 0.025),
        key=lambda row: -row.mean_profit,
    )
    assert [region for region in regions if region.chosen] == low_risk[:1]
    assert sorted(wells_region_choice(spark, data).collect()) == sorted(regions)


def test_feature_importance(spark, data):
    importances = (
        feature_importance(spark, data)
        .toPandas()
        .set_index(["region_no", "feature"])
        .sort_index()
    )
    for region_no, wells in read_pandas(data, "wells").dropna().groupby("region_no"):
        centred = wells[list(MEASURES)] - wells[list(MEASURES)].mean()
        reserves = wells["product"]
        coefs = np.linalg.lstsq(centred, reserves, rcond=None)[0]
        attributions = (centred * coefs).abs().mean()
        actual = importances.loc[region_no]
        assert np.allclose(actual.coefficient, coefs) and np.allclose(
            actual.mean_abs_attribution, attributions
        )
        assert list(actual["rank"]) == list(attributions.rank(ascending=False)) and set(
            actual.n
        ) == {len(wells)}
        mse_delta = 2 * coefs**2 * centred.var(ddof=0)
        mse = (reserves - centred @ coefs).var(ddof=0)
        assert (
            (actual.permutation_importance - mse_delta).abs()
            <= 2 * (mse_delta + mse) / math.sqrt(len(wells))
        ).all()


def test_tuned_network_outperforms_mean_baseline(spark, data, store):
    wells = neural_regression_tuning(spark, data, store.root).toPandas()
    test_wells = wells[wells.is_test]
    train_mean = wells["product"][~wells.is_test].mean()
    assert (
        len(wells) == len(read_pandas(data, "wells").dropna())
        and np.isfinite(wells.baseline_predicted).all()
    )
    assert root_mean_square(test_wells.absolute_error) <= 0.85 * root_mean_square(
        test_wells["product"] - train_mean
    )
    assert spark.read.csv(store.path("network_trials"), header=True).count() == 21
    assert spark.read.csv(
        store.path("network_test_predictions"), header=True
    ).count() == len(test_wells)


def test_density_curves(spark, odd_data):
    curves = (
        kernel_density(spark, odd_data)
        .toPandas()
        .sort_values("point")
        .groupby("region_no")
    )
    for region_no, wells in read_pandas(odd_data, "wells").groupby("region_no"):
        values = wells["product"].dropna().to_numpy()
        curve = curves.get_group(region_no)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        points = np.linspace(values.min(), values.max(), 200)
        kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        assert np.allclose(curve.x, points) and np.allclose(curve.bandwidth, bandwidth)
        assert np.allclose(
            curve.density,
            kernels.mean(axis=1),
            rtol=0,
            atol=1e-4 * kernels.mean(axis=1).max(),
        )


def test_phik_identifies_feature_most_correlated_with_reserves(spark, data):
    corr = (
        wells_phik_by_region(spark, data)
        .toPandas()
        .pivot(index="region_no", columns="feature", values="phik")
    )
    assert corr.shape == (3, 3) and set(corr.idxmax(axis=1)) == {"f2"}


def test_residual_histogram_counts_test_wells(spark, small_data):
    test_wells = wells_reserve_model(spark, small_data).where("is_test").toPandas()
    edges = np.linspace(test_wells.residual.min(), test_wells.residual.max(), 21)
    bins = (
        wells_residual_histogram(spark, small_data)
        .toPandas()
        .sort_values("bin")
        .groupby("region_no")
    )
    for region_no, region in test_wells.groupby("region_no"):
        assert list(bins.get_group(region_no).n) == list(
            np.histogram(region.residual, edges)[0]
        )
