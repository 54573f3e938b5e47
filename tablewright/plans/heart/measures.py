"""Analyse patient feature distributions and how well each feature predicts heart risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.rules import first_match
from tablewright.jobs import DEFAULT_SEED, job
from tablewright.operators.correlation import pair_correlations
from tablewright.operators.distributions import histograms
from tablewright.operators.joins import join_all
from tablewright.operators.metrics import (
    precision_at_k,
    evaluate_ranking,
    sweep_thresholds,
)
from tablewright.operators.reshape import melt
from tablewright.operators.sampling import add_resampling_counts
from tablewright.plans.heart.preprocessing import TARGET
from tablewright.plans.heart.training import MAX_MISSED, MIN_PRECISION
from tablewright.sources.schemas import PATIENT_FEATURES
from tablewright.sources.tables import literal_table, read_table

COMPARED_FEATURES = ("age", "cholesterol", "heart_rate", "systolic_blood_pressure")
RISK_SCORES = ("age", "cholesterol", "systolic_blood_pressure")


def load_labelled_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patients with a non-null risk label."""
    return read_table(spark, data_dir, "patients").filter(F.isnotnull(TARGET))


@job
def histograms_by_dataset(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute histograms of four features for positive, negative and unlabelled patients, using shared bins."""
    risk = F.col(TARGET)
    dataset = first_match(
        [
            (risk.isNull(), "unlabelled"),
            (risk == 1, "positive"),
            (risk == 0, "negative"),
        ]
    )
    patients = (
        read_table(spark, data_dir, "patients")
        .withColumn("dataset", dataset)
        .dropna(subset="dataset")
    )
    return histograms(patients, COMPARED_FEATURES, bins, ["dataset"])


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of patient features and flag highly correlated pairs."""
    return pair_correlations(read_table(spark, data_dir, "patients"), PATIENT_FEATURES)


@job
def class_rebalance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count how often each labelled patient is sampled when classes are balanced by under- or oversampling."""
    return add_resampling_counts(
        load_labelled_patients(spark, data_dir).select("row_no", TARGET),
        ["row_no"],
        TARGET,
        seed,
    )


@job
def threshold_sweep(
    spark: SparkSession, data_dir: str, score: str = "systolic_blood_pressure"
) -> DataFrame:
    """Compute confusion counts and metrics at every threshold on ``score``, and flag the selected threshold."""
    patients = load_labelled_patients(spark, data_dir).dropna(subset=score)
    return sweep_thresholds(patients, TARGET, score, MAX_MISSED, MIN_PRECISION)


@job
def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for age, cholesterol and blood pressure, each used as a standalone risk score."""
    scores = melt(
        load_labelled_patients(spark, data_dir),
        RISK_SCORES,
        ["row_no", TARGET],
        "score_name",
        "score",
    )
    metric_tables = [
        literal_table(spark, zip(RISK_SCORES), "score_name string"),
        evaluate_ranking(scores, TARGET, "score", ["score_name"]),
        precision_at_k(scores, TARGET, "score", 100, "row_no", ["score_name"]),
    ]
    return join_all(metric_tables, ["score_name"], "left").fillna(0, ["n", "positives"])
