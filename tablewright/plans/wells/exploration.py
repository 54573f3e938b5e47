"""Exploratory analysis of reserves by region: distributions, feature correlations and regression residuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import DEFAULT_SEED, job
from tablewright.operators.distributions import density_curves, histograms
from tablewright.operators.phik import phik_pairs
from tablewright.plans.wells.reserves import (
    MEASURES,
    REGION_KEY,
    deduplicate_wells,
    filter_complete_wells,
    predict_reserves,
)
from tablewright.session import checkpoint
from tablewright.sources.tables import read_table


@job
def kernel_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of reserves for each region."""
    return density_curves(
        read_table(spark, data_dir, "wells"), "product", REGION_KEY, points
    )


@job
def wells_phik_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with reserves per region using phi-k, which also captures nonlinear relationships."""
    pairs = phik_pairs(
        read_table(spark, data_dir, "wells"), [*MEASURES, "product"], by=REGION_KEY
    )
    target_pairs = pairs.filter(F.col("feature_b") == "product")
    return target_pairs.select(
        *REGION_KEY, F.col("feature_a").alias("feature"), "n", "chi2", "phik"
    )


@job
def wells_residual_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a histogram of test residuals for each region to check for model bias."""
    wells = checkpoint(
        filter_complete_wells(deduplicate_wells(read_table(spark, data_dir, "wells")))
    )
    test_predictions = predict_reserves(wells, seed).filter("is_test AND is_unique")
    residuals = test_predictions.select(
        *REGION_KEY, (F.col("product") - F.col("predicted")).alias("residual")
    )
    return histograms(residuals, ["residual"], bins, REGION_KEY).drop("column_name")
