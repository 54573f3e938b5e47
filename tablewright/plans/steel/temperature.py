"""Final temperature prediction for each heat, used to avoid unnecessary furnace heating."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import DEFAULT_SEED, job
from tablewright.models.candidates import Candidate, feature_importances, with_score
from tablewright.models.features import (
    FEATURES,
    LABEL,
    FeatureEncoder,
    build_training_table,
)
from tablewright.models.network import NetworkConfig, Network
from tablewright.models.neural import (
    INPUTS,
    select_best_network,
    train_networks,
    trial_table,
)
from tablewright.models.search import MAE, fit_best
from tablewright.operators.collinearity import remove_high_vif_features
from tablewright.operators.metrics import evaluate_regression
from tablewright.operators.reshape import melt
from tablewright.operators.sampling import held_out, random_fold
from tablewright.operators.scaling import log_transform_skewed
from tablewright.plans.steel.heats import build_heat_table, repair_reactive_power
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

KEY = ["heat_key"]
TARGET = "final_temperature"
TEST_FRACTION = 0.25
FOLDS = 5
GOAL_MAE = 6.8
CANDIDATES = (
    Candidate(
        "boosted",
        GBTRegressor,
        {"maxDepth": 3, "stepSize": 0.1, "minInstancesPerNode": 5},
    ),
    Candidate(
        "forest",
        RandomForestRegressor,
        {"numTrees": 100, "maxDepth": 6, "featureSubsetStrategy": "0.6"},
    ),
    Candidate("linear", LinearRegression, {"regParam": 0.01}),
)
NETWORK_CONFIGS = tuple(
    NetworkConfig(hidden, weight_decay=0.3, dropout=0.1)
    for hidden in ((16,), (64,), (64, 32))
)


def _encode_heats(
    log: DataFrame, store: VersionedStore, seed: int
) -> tuple[DataFrame, FeatureEncoder]:
    """Return the heats with ``is_test`` and feature vectors, along with the fitted encoder.

    Adds log transforms of skewed features and removes collinear features, both chosen on the training split.
    """
    heats = build_heat_table(repair_reactive_power(log), store)
    feature_cols = heats.drop(*KEY, TARGET).columns
    heats = heats.withColumn("is_test", held_out(KEY, TEST_FRACTION, seed))
    log_features = log_transform_skewed(heats.filter("NOT is_test"), feature_cols)
    heats = heats.withColumns(log_features)

    train = heats.filter("NOT is_test")
    selected_features = remove_high_vif_features(
        train, [*feature_cols, *log_features]
    ).filter("removed_in IS NULL")
    encoder = FeatureEncoder.fit(
        train, [row.feature for row in selected_features.collect()] or feature_cols
    )
    return encoder.transform(heats).select(*KEY, TARGET, "is_test", FEATURES), encoder


def _publish_predictions(
    scored: DataFrame, store: VersionedStore, name: str
) -> DataFrame:
    """Write the predictions with a training-mean baseline, and report whether each meets the MAE goal."""
    baseline = F.lit(scored.filter("NOT is_test").agg(F.avg(TARGET)).first()[0]).alias(
        "constant_predicted"
    )
    predictions = store.write_table(
        name, scored.select(*KEY, TARGET, "is_test", "predicted", baseline)
    )
    test_predictions = melt(
        predictions.filter("is_test"),
        ["predicted", "constant_predicted"],
        [TARGET],
        "predictor",
    )
    metrics = evaluate_regression(test_predictions, TARGET, "value", ["predictor"])
    store.report(
        f"{name}_quality", metrics.withColumn("goal_met", F.col("mae") <= GOAL_MAE)
    )
    return predictions


@job
def steel_temperature_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each heat's final temperature from its first reading, heating, gas and added materials."""
    store = VersionedStore(spark, out_dir)
    heats, encoder = _encode_heats(
        read_table(spark, data_dir, "ladle_log"), store, seed
    )
    train = heats.filter("NOT is_test").withColumns(
        {LABEL: F.col(TARGET), "fold": random_fold(KEY, FOLDS, seed)}
    )
    model, _, trials = fit_best(
        build_training_table(train, KEY), CANDIDATES, FOLDS, MAE
    )
    store.report("steel_temperature_trials", trials)
    store.report(
        "steel_temperature_features", feature_importances(model, encoder.names)
    )
    return _publish_predictions(
        with_score(model, heats, "predicted"), store, "steel_temperature"
    )


@job
def steel_temperature_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict final temperature with the best of three networks, on the same data as ``steel_temperature_model``."""
    store = VersionedStore(spark, out_dir)
    heats, encoder = _encode_heats(
        read_table(spark, data_dir, "ladle_log"), store, seed
    )
    heats = heats.withColumn(INPUTS, vector_to_array(F.col(FEATURES)))
    networks = [Network(config, (encoder.width,)) for config in NETWORK_CONFIGS]
    trials = train_networks(heats.filter("NOT is_test"), KEY, TARGET, networks, seed)
    store.report("steel_network_trials", trial_table(spark, trials))
    return _publish_predictions(
        heats.withColumn("predicted", select_best_network(trials).predict()),
        store,
        "steel_network",
    )
