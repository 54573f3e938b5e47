"""Validation of photo labels before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import job
from tablewright.operators.profile import domain_value_counts
from tablewright.sources.tables import read_raw_table


@job
def label_domain_gaps(
    spark: SparkSession,
    data_dir: str,
    table: str = "part",
    label: str = "p_size",
    low: int = 1,
    high: int = 100,
) -> DataFrame:
    """Count each integer in the label's expected range to find values missing from the training data."""
    return domain_value_counts(read_raw_table(spark, data_dir, table), label, low, high)
