"""Categorical feature encoding for the accident data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.operators.encoding import OrdinalEncoder
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

# High-cardinality columns are ordinal encoded; low-cardinality columns are one-hot encoded.
ORDINAL_COLUMNS = {
    "county_city_location": "location_code",
    "county_location": "county_code",
}
ONE_HOT_COLUMNS = {
    "weather_1": "weather_onehot",
    "pcf_violation_category": "violation_onehot",
}


@job
def encode_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2012-01-01",
) -> DataFrame:
    """Fit and save ordinal and one-hot encodings on accidents before ``train_before``, then encode all rows."""
    store = VersionedStore(spark, out_dir)
    columns = [*ORDINAL_COLUMNS, *ONE_HOT_COLUMNS]
    collisions = read_table(spark, data_dir, "collisions").fillna("missing", columns)
    collisions = collisions.withColumn(
        "is_train", F.col("collision_date") < train_before
    )
    with store.publish("accident_categories") as directory:
        OrdinalEncoder.fit(collisions.filter("is_train"), columns).save(directory)
    encoder = OrdinalEncoder.load(spark, store.path("accident_categories"))
    encoded_df = encoder.one_hot(
        encoder.ordinal(collisions, ORDINAL_COLUMNS), ONE_HOT_COLUMNS
    )
    return encoded_df.select(
        "case_id", "is_train", *ORDINAL_COLUMNS.values(), *ONE_HOT_COLUMNS.values()
    )
