"""Transform patient records into model features scaled to [0, 1]."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import ratio_or_zero
from tablewright.functions.strings import strip
from tablewright.jobs import job
from tablewright.operators.columns import require_columns
from tablewright.operators.encoding import OrdinalEncoder
from tablewright.operators.scaling import Scaler
from tablewright.sources.schemas import PATIENT_FEATURES
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_raw_table

TARGET = "heart_attack_risk"
# These biomarkers rise after a heart attack, so using them would cause target leakage.
LEAKAGE_COLUMNS = ("ck_mb", "troponin")
BASE_FEATURES = (
    "diet",
    *(name for name in PATIENT_FEATURES if name not in ("diet", *LEAKAGE_COLUMNS)),
)
ORDINAL_FEATURES = ("diet", "stress_level", "physical_activity_days_per_week")
DERIVED_FEATURES = (
    "pulse_pressure",
    "bp_ratio",
    "bp_mean",
    "chol_trig_ratio",
    "obesity_exercise_interaction",
    "age_smoking_interaction",
    "stress_sedentary_ratio",
)
INPUT_FEATURES = ("gender_male", *BASE_FEATURES, *DERIVED_FEATURES)
MISSING_SENTINEL = -1.0
EPSILON = 1e-6


def _add_derived_features(patients: DataFrame) -> DataFrame:
    """Fill missing base features with a sentinel, and add a gender indicator and the seven derived features."""
    require_columns(patients.columns, ["gender", *BASE_FEATURES], "the patient records")
    systolic = F.col("systolic_blood_pressure")
    diastolic = F.col("diastolic_blood_pressure")
    derived = {
        "gender_male": F.when(
            F.lower(strip("gender")).isin("male", "1.0"), 1.0
        ).otherwise(0.0),
        "pulse_pressure": systolic - diastolic,
        "bp_ratio": ratio_or_zero(systolic, diastolic + EPSILON),
        "bp_mean": (systolic + diastolic) / 2,
        "chol_trig_ratio": ratio_or_zero(
            "cholesterol", F.col("triglycerides") + EPSILON
        ),
        "obesity_exercise_interaction": F.col("obesity")
        * F.col("exercise_hours_per_week"),
        "age_smoking_interaction": F.col("age") * F.col("smoking"),
        "stress_sedentary_ratio": ratio_or_zero(
            "stress_level", F.col("sedentary_hours_per_day") + 1
        ),
    }
    return patients.fillna(MISSING_SENTINEL, BASE_FEATURES).withColumns(derived)


@dataclass(frozen=True)
class Preprocessor:
    """Ordinal encoder and min-max scaler fitted on the training data."""

    grades: OrdinalEncoder
    scaler: Scaler

    @classmethod
    def fit(cls, train: DataFrame) -> Preprocessor:
        """Fit the encoder and scaler on labelled patient records."""
        df = _add_derived_features(train)
        encoder = OrdinalEncoder.fit(df, ORDINAL_FEATURES, kind="double")
        return cls(
            encoder,
            Scaler.fit(_encode_ordinals(df, encoder), INPUT_FEATURES, ["minmax"]),
        )

    def transform(self, patients: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns followed by the model features. The features are never null."""

        def scale_feature(name: str) -> Column:
            return (
                self.scaler.scaled(name, "minmax")
                if self.scaler.varies(name, "minmax")
                else F.lit(0.0)
            )

        return _encode_ordinals(_add_derived_features(patients), self.grades).select(
            *keep, *(scale_feature(n).alias(n) for n in INPUT_FEATURES)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted encoder and scaler to ``folder``."""
        self.grades.save(folder)
        self.scaler.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        """Load a preprocessor written by :meth:`save`."""
        return cls(OrdinalEncoder.load(spark, folder), Scaler.load(spark, folder))


def _encode_ordinals(df: DataFrame, encoder: OrdinalEncoder) -> DataFrame:
    return encoder.ordinal(df, {name: name for name in ORDINAL_FEATURES}, unknown=0)


@job
def heart_preprocess(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor on labelled patients, save it, and transform all records into model features."""
    store = VersionedStore(spark, out_dir)
    patients = read_raw_table(spark, data_dir, "patients")
    require_columns(patients.columns, ["row_no", TARGET], "the patient records")
    with store.publish("heart_preprocessing") as folder:
        Preprocessor.fit(patients.dropna(subset=TARGET)).save(spark, folder)
    preprocessor = Preprocessor.load(spark, store.path("heart_preprocessing"))
    processed = preprocessor.transform(patients, keep=["row_no", TARGET]).select(
        "row_no", *INPUT_FEATURES, TARGET
    )
    store.write_csv("heart_training_rows", processed.dropna(subset=TARGET))
    return processed
