"""Column profiling, feature selection and preprocessing for a listing price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.operators.collinearity import (
    variance_inflation_factors,
    find_redundant_features,
    remove_high_vif_features,
)
from tablewright.operators.profile import column_profile, missing_per_group
from tablewright.operators.scaling import METHODS, Scaler, log_transform_skewed
from tablewright.plans.listings.cleaning import MAP_COLUMNS
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

AREA_COLUMNS = ("total_area", "living_area", "kitchen_area")
LAYOUT_COLUMNS = (*AREA_COLUMNS, "rooms", "floor", "floors_total")
SKEW_CANDIDATE_COLUMNS = (
    "last_price",
    "total_area",
    "kitchen_area",
    "floors_total",
    "citycenters_nearest",
    "days_exposition",
)


def _with_log_features(listings: DataFrame, *columns: str) -> DataFrame:
    return listings.withColumns(
        {f"log_{name}": F.when(F.col(name) >= 0, F.log1p(name)) for name in columns}
    )


@job
def profile_columns(
    spark: SparkSession, data_dir: str, table: str = "listings"
) -> DataFrame:
    """Profile each column's type, missing values and distinct values, and flag overly sparse columns."""
    return column_profile(read_table(spark, data_dir, table))


@job
def missing_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the geographic columns are missing in each locality, individually and all together."""
    listings = read_table(spark, data_dir, "listings").dropna(subset="locality_name")
    return missing_per_group(listings, MAP_COLUMNS, ["locality_name"])


@job
def collinear_feature_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify listing features to drop because they are highly correlated with other features."""
    features = _with_log_features(
        read_table(spark, data_dir, "listings").select(*LAYOUT_COLUMNS), "total_area"
    )
    return find_redundant_features(features, features.columns)


@job
def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors for listing features, with and without an intercept."""
    return variance_inflation_factors(
        read_table(spark, data_dir, "listings"), [*LAYOUT_COLUMNS, "ceiling_height"]
    )


@job
def vif_stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop the most collinear feature until all variance inflation factors are at most 10."""
    features = read_table(spark, data_dir, "listings").select(
        *LAYOUT_COLUMNS, "last_price"
    )
    features = _with_log_features(features, *AREA_COLUMNS, "last_price")
    return remove_high_vif_features(features, features.columns)


@job
def skewed_log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform skewed listing features. The log columns of the remaining candidates are null."""
    listings = read_table(spark, data_dir, "listings")
    log_features = {
        f"log_{name}": F.lit(None).cast("double") for name in SKEW_CANDIDATE_COLUMNS
    }
    log_features |= log_transform_skewed(listings, SKEW_CANDIDATE_COLUMNS)
    return listings.withColumns(log_features).select("row_no", *log_features)


@job
def scale_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2019-01-01",
) -> DataFrame:
    """Fit standard, robust and min-max scaling on the training period, save the scaler, and scale all listings."""
    store = VersionedStore(spark, out_dir)
    columns = ["last_price", "living_area"]
    is_train = F.col("first_day_exposition") < train_before
    listings = read_table(spark, data_dir, "listings").withColumn("is_train", is_train)
    with store.publish("listing_scaler") as scaler_dir:
        Scaler.fit(listings.filter("is_train"), columns).save(spark, scaler_dir)
    scaler = Scaler.load(spark, store.path("listing_scaler"))
    scaled_cols = [
        scaler.scaled(name, method).alias(f"{name}_{method}")
        for name in columns
        for method in METHODS
    ]
    return listings.select("row_no", "is_train", *scaled_cols)
