"""Shared training and prediction helpers for binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.models.candidates import with_score
from tablewright.models.features import LABEL, WEIGHT, nominal, build_training_table
from tablewright.operators.metrics import apply_threshold
from tablewright.operators.sampling import balanced_weight


def build_balanced_table(
    df: DataFrame, key: Sequence[str], label: str, **partition_options: int
) -> DataFrame:
    """Build a training table with :func:`build_training_table` and add balanced class weights."""
    train_df = build_training_table(
        df.select("*", nominal(F.col(label), LABEL, 2)), key, **partition_options
    )
    return train_df.withColumn(WEIGHT, balanced_weight(train_df, LABEL))


def with_prediction(model: Model, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the ``probability`` of class 1 and a ``prediction`` that is 1 at or above the threshold."""
    return with_score(model, df, "probability").withColumn(
        "prediction", apply_threshold("probability", threshold)
    )
