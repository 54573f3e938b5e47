"""Score patient files with the saved model, and validate and evaluate prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.operators.columns import lower_case
from tablewright.operators.joins import union_all
from tablewright.operators.metrics import classification_report
from tablewright.plans.heart.bundle import ModelBundle
from tablewright.plans.heart.preprocessing import BASE_FEATURES, TARGET
from tablewright.session import checkpoint
from tablewright.sources.delimited import read_csv
from tablewright.sources.schemas import PATIENTS
from tablewright.sources.store import VersionedStore


@job
def score_patient_files(
    spark: SparkSession, path: str, out_dir: str, multiline: bool = False
) -> DataFrame:
    """Score patient CSV files with the model saved in ``out_dir``, and export ``id`` and ``prediction``."""
    store = VersionedStore(spark, out_dir)
    bundle = ModelBundle.load(store)
    required = ["id", "gender", *BASE_FEATURES]
    patients = read_csv(
        spark, path, PATIENTS, rename=lower_case, required=required, multiline=multiline
    )
    scored = bundle.score(
        patients, keep=[name for name in ("row_no", "id") if name in patients.columns]
    )
    scored = store.write_table("heart_scores", scored)
    store.write_csv("heart_predictions", scored.select("id", "prediction"))
    return scored


@job
def check_prediction_files(
    spark: SparkSession, predictions_path: str, answers_path: str, key: str = "row_no"
) -> DataFrame:
    """Report per-class metrics for a prediction file, which must have exactly one row per ground-truth label."""
    predictions = read_csv(
        spark, predictions_path, {key: "bigint", "prediction": "int"}
    )
    labels = read_csv(spark, answers_path, {key: "bigint", TARGET: "int"})
    combined = union_all(
        [
            predictions.withColumn("predicted", F.lit(1)),
            labels.withColumn("answered", F.lit(1)),
        ]
    )
    pairs = combined.groupBy(key).agg(
        *(F.count(name).alias(name) for name in ("predicted", "answered")),
        *(F.max(name).alias(name) for name in ("prediction", TARGET)),
    )
    pairs = checkpoint(pairs)
    is_valid = F.expr("predicted = 1 AND answered = 1 AND prediction IN (0, 1)")
    prediction_count, label_count, valid_count = pairs.agg(
        F.sum("predicted"), F.sum("answered"), F.count_if(is_valid)
    ).first()
    if prediction_count != label_count:
        raise ValueError(
            f"There are {prediction_count} predictions for {label_count} answers"
        )
    if valid_count != (label_count or 0):
        raise ValueError(
            f"Only {valid_count} of {label_count} answers have exactly one prediction of 0 or 1"
        )
    return classification_report(pairs, TARGET, "prediction")
