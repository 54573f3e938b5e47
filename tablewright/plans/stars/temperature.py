"""Stellar surface temperature prediction using the Stefan-Boltzmann law and a neural network."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import finite_or_null, fill_null
from tablewright.jobs import DEFAULT_SEED, job
from tablewright.models.features import FEATURES, FeatureEncoder
from tablewright.models.network import NetworkConfig, Network
from tablewright.models.neural import (
    INPUTS,
    select_best_network,
    train_networks,
    trial_table,
)
from tablewright.operators.metrics import evaluate_regression
from tablewright.operators.profile import describe
from tablewright.operators.reshape import melt
from tablewright.plans.stars.catalogue import KEY, stars_clean_catalogue
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

SUN_KELVIN = 5772
GOAL_RMSE = 4500
NETWORK_CONFIGS = tuple(
    NetworkConfig(hidden, batch_size=64, dropout=rate)
    for hidden in ((32,), (64, 32))
    for rate in (0.0, 0.1)
)


def stefan_boltzmann() -> Column:
    """Compute effective temperature from luminosity and radius; null unless both are finite and positive."""
    luminosity = finite_or_null("luminosity")
    radius = finite_or_null("radius")
    return F.when(
        (luminosity > 0) & (radius > 0),
        SUN_KELVIN * F.sqrt(F.sqrt(luminosity) / radius),
    )


@job
def stars_error_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the Stefan-Boltzmann prediction errors and summarize them by star type and overall."""
    stars = read_table(spark, data_dir, "stars").withColumnRenamed(
        "temperature", "actual"
    )
    errors = stars.withColumn("predicted", stefan_boltzmann()).dropna(
        subset=["actual", "predicted"]
    )
    errors = errors.withColumn(
        "absolute_error", F.abs(F.col("actual") - F.col("predicted"))
    )
    VersionedStore(spark, out_dir).write_csv("star_errors", errors)
    groups = F.explode(
        F.array(fill_null(F.col("star_type").cast("string"), "unknown"), F.lit("all"))
    )
    grouped = errors.withColumn("star_group", groups)
    summary = describe(
        grouped, ["actual", "predicted", "absolute_error"], ["star_group"]
    )
    return summary.withColumnRenamed("column_name", "measure")


@job
def stars_temperature_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict temperatures for the cleaned catalogue with the best of four networks and a Stefan-Boltzmann baseline.

    Luminosity and radius are log-transformed because they span many orders of magnitude.
    """
    store = VersionedStore(spark, out_dir)
    log_features = {f"log_{name}": F.log(name) for name in ("luminosity", "radius")}
    stars = stars_clean_catalogue(spark, data_dir, store.root, seed).withColumns(
        log_features
    )
    encoder = FeatureEncoder.fit(
        stars.filter("NOT is_test"),
        [*log_features, "absolute_magnitude"],
        ["star_type", "star_color"],
    )
    encoded = encoder.transform(stars).withColumn(
        INPUTS, vector_to_array(F.col(FEATURES))
    )
    networks = [Network(config, (encoder.width,)) for config in NETWORK_CONFIGS]
    trials = train_networks(
        encoded.filter("NOT is_test"), KEY, "temperature", networks, seed
    )

    prediction_cols = {
        "predicted": select_best_network(trials).predict(),
        "law_predicted": stefan_boltzmann(),
    }
    scored = encoded.withColumns(prediction_cols).select(
        *KEY, "temperature", "is_test", *prediction_cols
    )
    scored = store.write_table("star_temperatures", scored)
    test_predictions = melt(
        scored.filter("is_test"), list(prediction_cols), ["temperature"], "predictor"
    )
    metrics = evaluate_regression(
        test_predictions, "temperature", "value", ["predictor"]
    )
    store.report("star_network_trials", trial_table(spark, trials))
    store.report(
        "star_temperature_quality",
        metrics.withColumn("goal_met", F.col("rmse") <= GOAL_RMSE),
    )
    return scored
