"""Tests for client models, approximate profiling and purchase window boundaries."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.marketing.attribution import purchases_after_message
from tablewright.plans.marketing.inspection import profile_approximate
from tablewright.plans.marketing.propensity import (
    declining_customer_segment,
    purchase_propensity_backtest,
    purchase_propensity_importance,
    purchase_propensity_model,
)
from tests.support import (
    assert_sample_fraction,
    read_pandas,
    roc_auc,
    collect_sorted_rows,
    write_tables,
)


def read_purchases_with_age(data_dir: str) -> pd.DataFrame:
    """Read purchases and add ``cost`` and ``age`` (days before the cutoff)."""
    purchases = read_pandas(data_dir, "purchases")
    dates = pd.to_datetime(purchases.purchase_date)
    return purchases.assign(
        cost=purchases.quantity * purchases.price,
        age=(dates.max() - dates).dt.days - 90,
    )


def test_attribution_window_includes_day_30(spark, tmp_path):
    days = [date(1969, 12, 1) + timedelta(n) for n in range(100)]
    sends = [
        {"client_id": 1, "message_id": str(day), "event": "send", "event_date": day}
        for day in days[:69]
    ]
    purchases = [
        {"client_id": 1, "quantity": 2, "price": 0.5, "purchase_date": day}
        for day in days
    ]
    responses = purchases_after_message(
        spark, write_tables(tmp_path, messages=sends * 2, purchases=purchases)
    )
    assert (
        collect_sorted_rows(responses.drop("message_id", "send_date"))
        == [(1, 31, 62, 31.0, 0)] * 69
    )


def test_purchase_propensity(spark, large_data, store):
    purchases = read_purchases_with_age(large_data)
    clients = purchase_propensity_model(spark, large_data, store.root).toPandas()
    assert sorted(clients.client_id) == sorted(
        set(purchases.client_id[purchases.age >= 0])
    )
    assert (
        clients.target == clients.client_id.isin(purchases.client_id[purchases.age < 0])
    ).all()
    assert_sample_fraction(clients.split == "test", 0.05)
    assert_sample_fraction(clients.split[clients.split != "test"] == "validation", 0.15)
    assert (
        clients.prediction == (clients.probability >= 0.5)
    ).all() and clients.probability.between(0, 1).all()
    holdout = clients[clients.split != "train"]
    assert 0.65 <= roc_auc(holdout.target, holdout.probability) < 0.95
    reported = {
        row["split"]: row["roc_auc"] for row in store.read_report("propensity_quality")
    }
    assert reported == pytest.approx(
        {name: roc_auc(g.target, g.probability) for name, g in clients.groupby("split")}
    )
    assert len(store.read_report("propensity_features")) == 20


def test_declining_customers(spark, large_data, store):
    purchases = read_purchases_with_age(large_data)
    clients = (
        declining_customer_segment(spark, large_data, store.root)
        .toPandas()
        .set_index("client_id")
        .sort_index()
    )
    recent_revenue = (
        purchases[purchases.age.between(0, 89)].groupby("client_id").cost.sum()
    )
    future_revenue = (
        purchases[purchases.age < 0]
        .groupby("client_id")
        .cost.sum()
        .reindex(recent_revenue.index, fill_value=0)
    )
    assert list(clients.index) == list(recent_revenue.index) and np.allclose(
        clients.revenue_90d, recent_revenue
    )
    assert (clients.declined == (recent_revenue - future_revenue > 0.001)).all()
    assert (
        clients.high_value
        == (clients.revenue_90d >= clients.revenue_90d.quantile(0.75))
    ).all()
    at_risk = clients.decline_probability >= clients.decline_probability.median()
    assert ((clients.segment == "retain") == (clients.high_value & at_risk)).all()
    assert roc_auc(clients.declined, clients.decline_probability) >= 0.58
    assert sum(row["clients"] for row in store.read_report("decline_segments")) == len(
        clients
    )


def test_approximate_profile_is_within_tolerance(spark, data):
    messages = read_pandas(data, "messages")
    profile = profile_approximate(spark, data).toPandas().set_index("column_name")
    assert dict(profile.n_filled) == dict(messages.count())
    assert dict(profile.approx_distinct) == pytest.approx(
        dict(messages.nunique()), rel=0.05
    )
    seconds = (messages.created_at - pd.Timestamp(0)).dt.total_seconds()
    for percent in (25, 50, 75):
        assert (
            seconds <= profile.loc["created_at", f"p{percent}"]
        ).mean() == pytest.approx(percent / 100, abs=0.01)
    assert list(profile.p50.dropna().index) == [
        "bulk_campaign_id",
        "event_date",
        "created_at",
    ]


def test_backtest_uses_90_day_horizon_after_each_cutoff(spark, large_data, store):
    scored = purchase_propensity_backtest(spark, large_data, store.root).toPandas()
    purchases = read_purchases_with_age(large_data)
    for fold in (1, 2, 3):
        clients = scored[scored.fold == fold]
        age = purchases.age - 90 * (fold - 1)
        existing_ids, buyer_ids = set(purchases.client_id[age >= 0]), set(
            purchases.client_id[age.between(-90, -1)]
        )
        assert dict(zip(clients.client_id, clients.target)) == {
            client: client in buyer_ids for client in existing_ids
        }
        assert roc_auc(clients.target, clients.probability) >= 0.65
    assert len(store.read_report("propensity_backtest_folds")) == 3


def test_single_class_target_yields_constant_scores_and_no_importances(spark, tmp_path):
    days = [date(2024, 1, 1) - timedelta(age) for age in (0, 200)]
    purchases = [
        {"client_id": n, "quantity": 1, "price": 1.0, "purchase_date": day}
        for n, day in enumerate(days)
    ]
    data_dir = write_tables(tmp_path, purchases=purchases, messages=[])
    assert collect_sorted_rows(
        purchase_propensity_backtest(spark, data_dir).drop("cutoff")
    ) == [(1, 1, 0, 0.5), (2, 1, 0, 0.5)]
    assert purchase_propensity_importance(spark, data_dir).isEmpty()


def test_permutation_importance_matches_expected_accuracy_drop(spark, data):
    purchases = read_purchases_with_age(data)
    messages = read_pandas(data, "messages")
    history_by_client = purchases[purchases.age >= 0].groupby("client_id")
    clients = history_by_client.agg(
        days_from_last_purchase=("age", "min"),
        purchases_all=("message_id", "nunique"),
        items_all=("quantity", "sum"),
        cost_all=("cost", "sum"),
    )
    messages = messages[
        messages.event_date <= purchases.purchase_date.max() - timedelta(90)
    ]
    for event in ("send", "open", "click"):
        clients[f"{event}s"] = messages.client_id[
            messages.event == event
        ].value_counts()
    clients = clients.fillna(0)
    x = np.column_stack(
        [(clients - clients.mean()) / clients.std(ddof=0), np.ones(len(clients))]
    )
    y = clients.index.isin(purchases.client_id[purchases.age < 0])
    weights = 0.5 / np.where(y, y.mean(), 1 - y.mean())
    coefs = np.zeros(8)
    penalty = np.diag([1.0] * 7 + [0.0])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ coefs))
        gradient = x.T @ (weights * (probabilities - y)) + penalty @ coefs
        coefs -= np.linalg.solve(
            x.T * (weights * probabilities * (1 - probabilities)) @ x + penalty,
            gradient,
        )

    accuracy = np.mean((x @ coefs >= 0) == y)
    importances = purchase_propensity_importance(spark, data).collect()
    assert sorted(row.rank for row in importances) == list(range(1, 8))
    for row in importances:
        contribution = (x * coefs)[:, clients.columns.get_loc(row.feature)]
        permuted_accuracy = np.mean(
            (x @ coefs - contribution + contribution[:, None] >= 0) == y
        )
        assert (row.n, row.accuracy) == (len(y), pytest.approx(accuracy))
        assert row.importance == pytest.approx(
            accuracy - permuted_accuracy, abs=0.7 / len(y) ** 0.5
        )
