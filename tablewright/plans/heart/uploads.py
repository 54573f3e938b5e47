"""Validate uploaded patient records before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import job
from tablewright.operators.columns import require_columns, warn_about_extra_columns
from tablewright.operators.validation import ColumnRule, validate_files
from tablewright.sources.schemas import PATIENT_FEATURES, PATIENTS
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_raw_table, replace_nan_with_null

# Features arrive scaled to [0, 1], except the diet code.
RULES = {
    "id": ColumnRule(low=0, required=True),
    **dict.fromkeys(PATIENT_FEATURES, ColumnRule(low=0, high=1)),
    "diet": ColumnRule(low=0, high=15),
    "gender": ColumnRule(allowed=("Male", "Female", "0.0", "1.0")),
}


def validate_uploads(patients: DataFrame) -> DataFrame:
    """Add each record's validation errors and a flag for whether its ``upload_file`` passed validation."""
    require_columns(patients.columns, ["upload_file", *RULES], "the upload")
    warn_about_extra_columns(patients.columns, PATIENTS, "the upload")
    return validate_files(replace_nan_with_null(patients), RULES, "upload_file")


@job
def heart_upload_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate patient records against the column rules, and quarantine files that contain an invalid record."""
    store = VersionedStore(spark, out_dir)
    validated = validate_uploads(read_raw_table(spark, data_dir, "patients"))
    store.write_table(
        "uploads_accepted",
        validated.filter("file_accepted").drop("reasons", "row_valid", "file_accepted"),
    )
    store.write_table(
        "uploads_refused", validated.filter("NOT file_accepted").drop("file_accepted")
    )
    return validated.select(
        "row_no", "upload_file", "reasons", "row_valid", "file_accepted"
    )
