"""Predict well reserves (``product``) from three geological features."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.chance import random_uniform
from tablewright.functions.numbers import quadratic_terms
from tablewright.jobs import DEFAULT_SEED, job
from tablewright.models.candidates import Interval, sample_params
from tablewright.models.explain import permutation_importance
from tablewright.models.features import FEATURES, FeatureEncoder
from tablewright.models.network import NetworkConfig, Network
from tablewright.models.neural import (
    INPUTS,
    select_best_network,
    train_networks,
    trial_table,
)
from tablewright.operators.duplicates import first_per_key
from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.least_squares import (
    feature_attributions,
    fit_least_squares,
    linear_prediction,
)
from tablewright.operators.metrics import regression_metrics
from tablewright.operators.ordering import report_rank
from tablewright.operators.sampling import held_out
from tablewright.session import checkpoint
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

REGION_KEY = ["region_no"]
MEASURES = ("f0", "f1", "f2")
TEST_FRACTION = 0.25
BASELINE_NETWORK_CONFIG = NetworkConfig(hidden=(8,), learning_rate=0.003)
SEARCH_SPACE = {
    "hidden": ((32,), (64,), (32, 16), (64, 32)),
    "learning_rate": Interval(0.003, 0.03, log=True),
    "weight_decay": Interval(1e-5, 1e-2, log=True),
    "dropout": (0.0, 0.0, 0.1),
    "batch_size": (32, 64, 128),
}


def deduplicate_wells(wells: DataFrame) -> DataFrame:
    """Keep the first row per region and well ID, with the original row count in ``copies``."""
    return first_per_key(wells, [*REGION_KEY, "well_id"], "row_no")


def filter_complete_wells(wells: DataFrame) -> DataFrame:
    """Select the modelling columns and drop rows with missing values."""
    return wells.select("row_no", *REGION_KEY, *MEASURES, "product").dropna()


def predict_reserves(wells: DataFrame, seed: int) -> DataFrame:
    """Add ``is_test`` and ``predicted``, using a quadratic regression fitted on each region's training split.

    ``is_unique`` indicates whether the least-squares solution is unique, and ``wells`` is the region's well count.
    """
    random_value = random_uniform(f"hold-out {seed}", "row_no")
    means = [F.avg(name).alias(f"{name}_mean") for name in MEASURES]
    region_stats = wells.groupBy(*REGION_KEY).agg(
        F.count("*").alias("wells"), F.min(random_value).alias("lowest_draw"), *means
    )
    # Centring does not change the fit, but keeps a feature far from 0 from being nearly collinear with its square.
    centred = {name: F.col(name) - F.col(f"{name}_mean") for name in MEASURES}
    # Always hold out the row with the lowest random value, so that even a small region has a non-empty test set.
    is_test = (random_value < TEST_FRACTION) | (random_value == F.col("lowest_draw"))
    terms = quadratic_terms(MEASURES)
    features = (
        wells.join(broadcast_if_small(region_stats), REGION_KEY)
        .withColumns({**centred, "is_test": is_test})
        .withColumns(terms)
    )
    models = broadcast_if_small(
        fit_least_squares(
            features.filter("NOT is_test"), list(terms), "product", REGION_KEY
        )
    )
    predicted = linear_prediction(list(terms)).alias("predicted")
    joined = features.join(models, REGION_KEY, "left").fillna({"is_unique": False})
    return joined.select(
        "row_no", *REGION_KEY, "product", "is_test", predicted, "is_unique", "wells"
    )


@job
def wells_reserve_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict well reserves with one regression model per region, evaluated on a 25% holdout set."""
    wells = checkpoint(
        filter_complete_wells(deduplicate_wells(read_table(spark, data_dir, "wells")))
    )
    predicted = F.when(F.col("is_unique"), F.col("predicted"))
    residual = F.col("product") - predicted
    scored = predict_reserves(wells, seed).withColumns(
        {"predicted": predicted, "residual": residual}
    )
    test_by_region = scored.filter("is_test AND is_unique").groupBy(*REGION_KEY)
    metrics = test_by_region.agg(
        *regression_metrics("product", "predicted"),
        F.avg("predicted").alias("mean_predicted"),
    )
    VersionedStore(spark, out_dir).report("wells_reserve_quality", metrics)
    return scored.drop("is_unique", "wells")


@job
def feature_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute coefficients, mean absolute attributions and permutation importance for each region's linear model."""
    wells = filter_complete_wells(read_table(spark, data_dir, "wells"))
    models = broadcast_if_small(
        fit_least_squares(wells, MEASURES, "product", REGION_KEY).filter("is_unique")
    )

    def add_squared_loss(df: DataFrame) -> DataFrame:
        error = F.col("product") - linear_prediction(MEASURES)
        return df.join(models, REGION_KEY).withColumn("loss", error * error)

    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n"),
            F.first(F.get("coefficients", index)).alias("coefficient"),
            F.avg(F.abs(attribution)).alias("mean_abs_attribution"),
        )
        for index, (name, attribution) in enumerate(
            feature_attributions(MEASURES).items()
        )
    ]
    attributions = (
        wells.join(models, REGION_KEY)
        .groupBy(*REGION_KEY)
        .agg(F.array(*feature_structs).alias("lines"))
    )
    rank = report_rank(F.desc("mean_abs_attribution"), "feature", by=REGION_KEY)
    importances = permutation_importance(
        wells, ["row_no"], MEASURES, add_squared_loss, REGION_KEY, seed=seed
    )
    return (
        attributions.select(*REGION_KEY, F.inline("lines"))
        .withColumn("rank", rank)
        .join(importances, [*REGION_KEY, "feature"])
    )


@job
def neural_regression_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict reserves with a baseline and the best tuned network, and export trial results and test predictions."""
    store = VersionedStore(spark, out_dir)
    key_cols = ["row_no"]
    wells = filter_complete_wells(read_table(spark, data_dir, "wells")).withColumn(
        "is_test", held_out(key_cols, TEST_FRACTION, seed)
    )
    encoder = FeatureEncoder.fit(wells.filter("NOT is_test"), MEASURES, REGION_KEY)
    encoded = encoder.transform(wells).withColumn(
        INPUTS, vector_to_array(F.col(FEATURES))
    )
    configs = [
        BASELINE_NETWORK_CONFIG,
        *(
            NetworkConfig(**params)
            for params in sample_params(SEARCH_SPACE, trials, seed)
        ),
    ]
    networks = [Network(config, (encoder.width,)) for config in configs]
    baseline, *candidates = train_networks(
        encoded.filter("NOT is_test"), key_cols, "product", networks, seed
    )

    predictions = baseline.predict().alias("baseline_predicted"), select_best_network(
        candidates
    ).predict().alias("predicted")
    scored = checkpoint(encoded.select(*key_cols, "is_test", "product", *predictions))
    scored = scored.withColumn(
        "absolute_error", F.abs(F.col("product") - F.col("predicted"))
    )
    store.write_csv("network_trials", trial_table(spark, [baseline, *candidates]))
    store.write_csv(
        "network_test_predictions", scored.filter("is_test").drop("is_test")
    )
    return scored
