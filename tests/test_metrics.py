"""Tests for evaluation metrics, using cases small enough to verify by hand."""

from __future__ import annotations

import pytest

from tablewright.operators import metrics
from tests.support import collect_sorted_rows


def test_regression_metrics(table):
    df = table(
        [("varied", 0, 0.0), ("varied", 4, 2.0), ("constant", 3, 1.0)],
        "g string, y int, guess double",
    )
    scores = metrics.evaluate_regression(df, "y", "guess", ["g"]).select(
        "g", "mae", "mse", "r2", "smape"
    )
    assert collect_sorted_rows(scores) == [
        ("constant", 2, 4, None, 100),
        ("varied", 1, 2, 0.5, pytest.approx(100 / 3)),
    ]


def test_roc_auc_gives_half_credit_for_ties(table, any_size):
    scored = [
        ("tied", 1, 0.9),
        ("tied", 1, 0.5),
        ("tied", 0, 0.5),
        ("tied", 0, 0.1),
        ("one class", 1, 0.3),
    ]
    df = table(scored, "g string, label int, score double")
    ranking = metrics.evaluate_ranking(df, "label", "score", ["g"]).select(
        "g", "roc_auc", "average_precision"
    )
    assert collect_sorted_rows(ranking) == [
        ("one class", None, 1),
        ("tied", 3.5 / 4, pytest.approx((1 + 2 / 3) / 2)),
    ]


def test_threshold_is_selected_per_group(table):
    separable = [
        ("clear", 1, 0.8),
        ("clear", 1, 0.7),
        ("clear", 1, 0.05),
        ("clear", 0, 0.29),
        ("clear", 0, -3.0),
    ]
    non_separable = [("mixed", 1, 0.6), ("mixed", 1, 0.6), ("mixed", 0, 7.0)]
    df = table(separable + non_separable, "g string, label int, score double")
    sweep = metrics.sweep_thresholds(
        df, "label", "score", max_missed=1, min_precision=0.9, by=["g"]
    )
    selected = sweep.filter("chosen").select("g", "threshold_percent", "eligible")
    assert collect_sorted_rows(selected) == [("clear", 30, True), ("mixed", 50, False)]


def test_model_is_compared_with_expected_baseline_scores(table):
    df = table([(1, 1), (0, 1), (0, 0), (0, 0)], "label int, prediction int")
    comparison = metrics.compare_with_baselines(df, "label", "prediction")
    accuracy = comparison.filter("metric = 'accuracy'").select(
        "baseline", "baseline_value", "verdict"
    )
    expected = [
        ("most_frequent", 0.75, "same"),
        ("stratified", 0.625, "better"),
        ("uniform", 0.5, "better"),
    ]
    assert collect_sorted_rows(accuracy) == expected
    assert comparison.filter("improvement_percent IS NULL").count() == 3
