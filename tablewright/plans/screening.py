"""Univariate feature selection for classification and regression targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import job
from tablewright.operators.correlation import (
    class_f_scores,
    regression_f_scores,
    select_k_best,
)
from tablewright.operators.joins import tagged_union
from tablewright.sources.schemas import LISTINGS, PATIENT_FEATURES
from tablewright.sources.tables import read_table

LISTING_NUMERIC_FEATURES = tuple(
    name
    for name, dtype in LISTINGS.items()
    if dtype == "double" and name != "last_price"
)


@job
def univariate_feature_scores(
    spark: SparkSession, data_dir: str, keep: int = 7
) -> DataFrame:
    """Select the best patient features for heart attack risk and listing features for price, by F-score."""
    patients, listings = (
        read_table(spark, data_dir, name) for name in ("patients", "listings")
    )
    scores = {
        "classification": class_f_scores(
            patients, PATIENT_FEATURES, "heart_attack_risk"
        ),
        "regression": regression_f_scores(
            listings, LISTING_NUMERIC_FEATURES, "last_price"
        ),
    }
    return select_k_best(tagged_union(scores, "task"), keep, ["task"])
