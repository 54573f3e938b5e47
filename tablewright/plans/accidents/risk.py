"""Base table and fault prediction model for motorists involved in collisions."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.strings import squeeze
from tablewright.functions.times import cyclic, hour_of_day
from tablewright.jobs import DEFAULT_SEED, job
from tablewright.models.candidates import build_param_grid, family, feature_importances
from tablewright.models.classification import build_balanced_table, with_prediction
from tablewright.models.features import FEATURES, TREE_FEATURES, FeatureEncoder
from tablewright.models.search import ROC_AUC, fit_best
from tablewright.operators.columns import fill_nulls_by_kind, map_text_columns
from tablewright.operators.metrics import evaluate_classifier, compare_with_baselines
from tablewright.operators.reshape import melt
from tablewright.operators.sampling import (
    balanced_weight,
    held_out,
    stratified_folds,
    stratified_split,
)
from tablewright.session import checkpoint
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_non_empty_table, read_table

KEY = ["party_id"]
MAX_VEHICLE_AGE = 10
CASE_COLUMNS = (
    "collision_date",
    "weather_1",
    "road_surface",
    "lighting",
    "intersection",
    "location_type",
    "pcf_violation_category",
    "type_of_collision",
    "road_condition_1",
    "direction",
    "county_city_location",
    "county_location",
    "control_device",
)
PARTY_COLUMNS = (
    "party_number",
    "at_fault",
    "party_sobriety",
    "cellphone_in_use",
    "insurance_premium",
)
VEHICLE_COLUMNS = ("vehicle_type", "vehicle_age", "vehicle_transmission")
CYCLE_PERIODS = {"day_of_month": 31, "day_of_week": 7, "hour": 24}

# To avoid target leakage, use only features known before a trip. Sobriety, violation, collision type and
# damage are only known afterwards.
NUMERIC_FEATURES = (
    "intersection",
    "cellphone_in_use",
    "insurance_premium",
    "vehicle_age",
    *(f"{name}_{component}" for name in CYCLE_PERIODS for component in ("sin", "cos")),
)
CATEGORICAL_FEATURES = (
    "weather_1",
    "road_surface",
    "road_condition_1",
    "lighting",
    "location_type",
    "county_location",
    "direction",
    "control_device",
    "vehicle_type",
    "vehicle_transmission",
)
TEST_FRACTION = 0.2
FOLDS = 3
CANDIDATES = (
    *family(
        "linear",
        LogisticRegression,
        build_param_grid(regParam=(0.01, 0.05), elasticNetParam=[0.5]),
    ),
    *family(
        "tree",
        DecisionTreeClassifier,
        build_param_grid(maxDepth=(3, 5), minInstancesPerNode=[20]),
    ),
    *family(
        "forest",
        RandomForestClassifier,
        build_param_grid(maxDepth=(4, 6), numTrees=[100]),
    ),
    *family(
        "boosted", GBTClassifier, build_param_grid(maxDepth=(1, 2), stepSize=[0.2])
    ),
)


def load_motorists(
    spark: SparkSession, data_dir: str, first_day: str, last_day: str
) -> DataFrame:
    """Load parties in cars up to ``MAX_VEHICLE_AGE`` years old for the date range, excluding scratch-only damage."""
    collisions = read_non_empty_table(spark, data_dir, "collisions").filter(
        F.col("collision_date").between(first_day, last_day)
        & (F.col("collision_damage") != "scratch")
    )
    parties = read_non_empty_table(spark, data_dir, "parties").filter(
        (F.col("party_type") == "car")
        & (F.col("vehicle.vehicle_age") <= MAX_VEHICLE_AGE)
    )
    motorists = parties.join(collisions, "case_id").select(
        *KEY,
        *CASE_COLUMNS,
        *PARTY_COLUMNS,
        *(f"vehicle.{name}" for name in VEHICLE_COLUMNS),
        F.dayofmonth("collision_date").alias("day_of_month"),
        F.weekday("collision_date").alias("day_of_week"),
        hour_of_day("collision_time").alias("hour"),
    )
    motorists = fill_nulls_by_kind(
        map_text_columns(motorists, lambda text: F.lower(squeeze(text)))
    )
    return motorists.withColumns(
        {
            name: expr
            for cycle in CYCLE_PERIODS.items()
            for name, expr in cyclic(*cycle).items()
        }
    )


@job
def accidents_base_table(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2009-01-01",
    last_day: str = "2012-12-30",
) -> DataFrame:
    """Build the motorist base table with road conditions and cyclical time features.

    Older cars and scratch-only collisions are excluded.
    """
    return load_motorists(spark, data_dir, first_day, last_day)


@job
def accidents_fault_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str = "2012-01-01",
    last_day: str = "2012-05-31",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a classifier on pre-trip features and score each motorist's risk of being at fault."""
    store = VersionedStore(spark, out_dir)
    motorists = load_motorists(spark, data_dir, first_day, last_day).select(
        *KEY, "at_fault", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )
    motorists = checkpoint(
        motorists.withColumn("is_test", held_out(KEY, TEST_FRACTION, seed))
    )
    train_df = motorists.filter("NOT is_test")
    balanced_table = build_balanced_table(
        stratified_folds(train_df, KEY, "at_fault", FOLDS, seed), KEY, "at_fault"
    )
    fit_encoder = partial(
        FeatureEncoder.fit,
        numeric=NUMERIC_FEATURES,
        categorical=CATEGORICAL_FEATURES,
        vectors=[FEATURES, TREE_FEATURES],
    )
    model, encoder, trials = fit_best(
        balanced_table, CANDIDATES, FOLDS, ROC_AUC, prepare=fit_encoder
    )

    scored_df = with_prediction(model, encoder.transform(motorists))
    scored_df = store.write_table(
        "fault_risk",
        scored_df.select(*KEY, "at_fault", "is_test", "probability", "prediction"),
    )
    test_df = scored_df.filter("is_test")
    metrics = evaluate_classifier(test_df, "at_fault").withColumn(
        "guessing_roc_auc", F.lit(0.5)
    )
    store.report("fault_risk_trials", trials)
    store.report("fault_risk_quality", metrics)
    store.report(
        "fault_risk_baselines",
        compare_with_baselines(test_df, "at_fault", "prediction"),
    )
    store.report("fault_risk_features", feature_importances(model, encoder.names))
    return scored_df


@job
def accidents_factor_fault_rates(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2012-01-01",
    last_day: str = "2012-05-31",
) -> DataFrame:
    """Compute the at-fault rate for each level of each pre-trip factor. Premiums use bins of width 10."""
    premium = F.col("insurance_premium")
    factors = {
        name: F.col(name) for name in (*CATEGORICAL_FEATURES, "vehicle_age", "hour")
    }
    factors["insurance_premium"] = F.when(
        premium >= 0, F.floor(premium / 10) * 10
    ).otherwise(-1)
    melted_df = melt(
        load_motorists(spark, data_dir, first_day, last_day),
        factors,
        ["at_fault"],
        "factor",
        "level",
        "string",
    )
    return melted_df.groupBy("factor", "level").agg(
        F.count("*").alias("parties"), F.avg("at_fault").alias("fault_rate")
    )


@job
def stratified_split_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split parties into stratified test and validation sets and five training folds with balanced class weights."""
    parties = read_table(spark, data_dir, "parties").select(*KEY, "at_fault")
    split_df = checkpoint(
        stratified_split(
            parties, KEY, "at_fault", seed, test=0.05, validation=0.25, folds=5
        )
    )
    is_train = F.col("split") == "train"
    return split_df.withColumn(
        "weight",
        F.when(is_train, balanced_weight(split_df.filter(is_train), "at_fault")),
    )
