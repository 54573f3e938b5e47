"""Tests for feature encoding, hyperparameter search, model promotion, explainability and neural network math."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import functions as F

from tablewright.models.candidates import (
    MAX_ITERATIONS,
    Candidate,
    Interval,
    build_param_grid,
    count_iterations,
    sample_params,
    with_score,
)
from tablewright.models.explain import permute_features
from tablewright.models.features import (
    FEATURES,
    TREE_FEATURES,
    FeatureEncoder,
    build_training_table,
)
from tablewright.models.network import NetworkConfig, Network
from tablewright.models.neural import _evaluate, train_networks
from tablewright.models.registry import ModelRegistry
from tests.support import collect_sorted_rows, spark_work


def test_encoder_handles_missing_extreme_and_unseen_values(table):
    train_df = table(
        [(1.0, "common")] * 5 + [(3.0, None)] * 5 + [(None, "rare")],
        "x double, c string",
    )
    encoder = FeatureEncoder.fit(train_df, ["x"], ["c"])
    test_df = table(
        [(3.0, "common"), (math.inf, "rare"), (None, "new"), (12.0, None)],
        "x double, c string",
    )
    encoded = {
        row.c: list(row[FEATURES].toArray())
        for row in encoder.transform(test_df).collect()
    }
    assert encoder.names(FEATURES, range(encoder.width)) == [
        "x",
        "c=common",
        "c=missing",
        "c=rare",
    ]
    assert encoded == {
        "common": [1, 1, 0, 0],
        "rare": [0, 0, 0, 1],
        "new": [0, 0, 0, 0],
        None: [10, 0, 1, 0],
    }


def test_target_encoding_does_not_leak_labels(table):
    train_df = table(
        [("a", 12.0, 1), ("a", 6.0, 2), ("b", -18.0, 1)],
        "c string, label double, fold int",
    )
    encoder = FeatureEncoder.fit(train_df, ["fold"], ["c"], [TREE_FEATURES])
    encoded = {
        (row.c, row.fold): row[TREE_FEATURES][1]
        for row in encoder.transform(train_df).collect()
    }
    assert encoded == {("a", 1): 1, ("a", 2): 2, ("b", 1): 0}


@pytest.mark.parametrize("learner", [LinearRegression, DecisionTreeRegressor])
def test_rare_category_in_high_cardinality_feature_affects_prediction(
    spark, table, learner
):
    category = F.when(F.col("id") < 3, "rare").otherwise(
        (F.col("id") % 601).cast("string")
    )
    df = spark.range(6000).withColumns(
        {"c": category, "x": F.lit(1.0), "fold": (F.col("id") % 3 + 1).cast("int")}
    )
    train_df = build_training_table(
        df.withColumn("label", F.when(category == "rare", 100.0).otherwise(0.0)), ["id"]
    )
    encoder = FeatureEncoder.fit(train_df, ["x"], ["c"], [FEATURES, TREE_FEATURES])
    model = Candidate("any", learner).fit(encoder.transform(train_df))
    test_df = encoder.transform(
        table([("rare", 1.0), ("7", 1.0), ("new", 1.0)], "c string, x double")
    )
    scores = dict(with_score(model, test_df, "score").select("c", "score").collect())
    assert encoder.sizes == {"c": 602} and scores == pytest.approx(
        {"rare": 100, "7": 0, "new": 0}, abs=1
    )


@pytest.fixture(scope="module")
def noisy(spark):
    """Return an encoded dataset whose binary label is a noisy function of one feature."""
    x = F.col("id") / 1000
    noise = F.pmod(F.xxhash64("id"), 100) / 100
    df = spark.range(1000).withColumns({"x": x, "label": (x > noise).cast("double")})
    return FeatureEncoder.fit(df, ["x"]).transform(df)


@pytest.mark.parametrize("learner", [LogisticRegression, GBTRegressor])
def test_training_stops_before_max_iterations(noisy, learner):
    params = {"maxDepth": 1} if learner is GBTRegressor else {}
    assert (
        1
        < count_iterations(
            Candidate("any", learner, params).fit(build_training_table(noisy, ["id"]))
        )
        < MAX_ITERATIONS / 50
    )


def test_model_is_independent_of_core_count(spark, noisy, monkeypatch):
    def fit_and_score_forest(cores: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        df = build_training_table(noisy.repartition(cores), ["id"], min_task_rows=200)
        return collect_sorted_rows(
            with_score(
                Candidate("forest", RandomForestRegressor).fit(df), df, "s"
            ).select("id", "s")
        )

    assert fit_and_score_forest(2) == fit_and_score_forest(4)


def test_params_are_sampled_reproducibly_from_search_space():
    space = {
        "rate": Interval(0.001, 1, log=True),
        "depth": range(2, 9, 2),
        "kind": ("a", "b"),
    }
    samples = sample_params(space, 200, seed=1)
    assert (
        samples
        == sample_params(space, 200, seed=1)
        != sample_params(space, 200, seed=2)
    )
    assert {params["depth"] for params in samples} == {2, 4, 6, 8}
    assert 0.01 < np.median([params["rate"] for params in samples]) < 0.1
    assert build_param_grid(a=(1, 2), b=[3]) == [{"a": 1, "b": 3}, {"a": 2, "b": 3}]


@pytest.fixture(scope="module")
def folded(spark):
    """Return a four-fold training table whose label is ten times the fold number."""
    df = (
        spark.range(80)
        .withColumn("fold", F.col("id") % 4)
        .withColumn("label", F.col("fold") * 10.0)
    )
    return build_training_table(FeatureEncoder.fit(df, ["fold"]).transform(df), ["id"])


@pytest.mark.parametrize(("rows", "tasks"), [(30_000, 2), (400_000, 4), (1_300_000, 6)])
def test_training_partition_count_grows_sublinearly(spark, rows, tasks):
    train_df = build_training_table(spark.range(rows), ["id"])
    assert train_df.rdd.getNumPartitions() == tasks and train_df.count() == rows


def test_empty_training_data_is_rejected(spark):
    with pytest.raises(ValueError, match="no rows"):
        build_training_table(spark.range(0), ["id"])


def test_promotion_requires_minimum_improvement(store):
    registry = ModelRegistry(store, "model", "f2")
    saved = []
    promoted = [
        registry.challenge({"f2": score}, saved.append)
        for score in (0.3, 0.301, 0.30104, 0.2, 0.3011)
    ]
    assert promoted == [True, False, False, False, True]
    assert registry.champion() == {"f2": 0.3011} and len(saved) == 2
    assert store.report_history("model_runs").count() == 5


def test_permutes_one_feature_within_each_group(spark):
    df = spark.range(2500).select(
        "id",
        (F.col("id") % 2).alias("g"),
        F.col("id").alias("a"),
        F.col("id").alias("b"),
    )
    permuted = (
        permute_features(df, ["id"], ["a", "b"], ["g"], repeats=2, seed=1)
        .where("feature = 'a'")
        .toPandas()
    )
    assert sorted(permuted.a) == sorted(permuted.id) == sorted([*range(2500)] * 2)
    assert (permuted.b == permuted.id).all() and (permuted.a % 2 == permuted.g).all()
    assert abs(permuted.a.corr(permuted.id)) < 0.06


@pytest.mark.parametrize(
    "network",
    [
        Network(NetworkConfig(hidden=(5, 4)), (6,)),
        Network(NetworkConfig(hidden=(5,)), (6,), classes=3),
        Network(NetworkConfig(hidden=(5,), filters=3), (7, 6, 2), classes=3),
    ],
)
def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(5)
    weights = network.initial_weights(seed=1) + rng.normal(
        0, 0.05, network.initial_weights(seed=1).size
    )
    x = rng.normal(size=(9, math.prod(network.shape)))
    y = rng.integers(3, size=9).astype(float)
    numerical_gradient = [
        (
            network.losses(weights + delta, x, y).mean()
            - network.losses(weights - delta, x, y).mean()
        )
        / 2e-6
        for delta in np.eye(len(weights)) * 1e-6
    ]
    assert np.allclose(
        network.gradient(weights, x, y, rng), numerical_gradient, atol=1e-5
    )


def test_network_fits_quadratic_across_partitions_and_stops_early(spark):
    x = F.col("id") / 4000 - 1
    df = spark.range(8000).select(
        "id", F.array(x).alias("inputs"), (100 * x * x + F.col("id") % 7).alias("y")
    )
    (model,) = train_networks(df, ["id"], "y", [Network(NetworkConfig(), (1,))], seed=1)
    assert len(model.history) == model.epochs + 6 < 60
    assert (
        df.select(F.abs(model.predict() - F.col("y")).alias("miss"))
        .agg(F.avg("miss"))
        .first()[0]
        < 2.5
    )


def test_epoch_shuffle_bytes_are_bounded_by_weight_size(spark):
    network = Network(NetworkConfig(hidden=(400, 400)), (1,))
    df = spark.range(6000).select(
        "id", F.array(F.col("id") / 6000).alias("inputs"), (F.col("id") % 7).alias("y")
    )
    with spark_work(spark) as job_metrics:
        train_networks(df, ["id"], "y", [network], seed=1, max_epochs=0)
    assert (
        0 < job_metrics["shuffle_bytes"] < 2 * 9 * network.initial_weights(seed=1).size
    )


def test_loss_and_accuracy_share_one_forward_pass(monkeypatch):
    network = Network(NetworkConfig(), (2,), classes=2)
    forward = Network.outputs
    calls = []
    weights = network.initial_weights(seed=1)
    x = np.eye(2)
    y = np.array([0.0, 1.0])
    expected = [
        2,
        network.losses(weights, x, y).sum(),
        (network.outputs(weights, x).argmax(axis=1) == y).sum(),
    ]
    monkeypatch.setattr(
        Network, "outputs", lambda *args: calls.append(1) or forward(*args)
    )
    assert list(_evaluate(network, weights, x, y)) == expected and len(calls) == 1
