"""Streaming validation and scoring of patient uploads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.jobs import job
from tablewright.operators.joins import union_all
from tablewright.plans.heart.bundle import ModelBundle
from tablewright.plans.heart.uploads import validate_uploads
from tablewright.session import checkpoint, run_concurrently
from tablewright.sources.store import VersionedStore
from tablewright.streaming.arrivals import (
    FILES_PER_BATCH,
    read_file_stream,
    run_available_now,
)
from tablewright.streaming.keyed_table import KeyedTable

SUMMARY_SCHEMA = "upload_file string, status string, total_rows bigint, bad_rows bigint, positive bigint, negative bigint"


def _summarise_uploads(uploads: DataFrame) -> DataFrame:
    invalid_count = F.count_if(~F.col("row_valid"))
    return uploads.groupBy("upload_file").agg(
        F.when(invalid_count > 0, "failed").otherwise("success").alias("status"),
        F.count("*").alias("total_rows"),
        invalid_count.alias("bad_rows"),
        F.count_if(F.col("prediction") == 1).alias("positive"),
        F.count_if(F.col("prediction") == 0).alias("negative"),
    )


@job
def score_arriving_uploads(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score valid uploads with the model saved in ``out_dir``, quarantine invalid ones, and summarise each upload.

    An input file may contain several uploads, but an upload must not span multiple files.
    """
    store = VersionedStore(spark, out_dir)
    bundle = ModelBundle.load(store)
    summaries = KeyedTable(
        store, "upload_summaries", ["upload_file"], StructType.fromDDL(SUMMARY_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_uploads(batch_df)
        rejected = validated.filter("NOT file_accepted").drop("file_accepted")
        scored = checkpoint(
            bundle.score(validated.filter("file_accepted"), keep=["upload_file", "id"])
        )
        predictions = scored.select("upload_file", "id", "prediction", "probability")
        writes = [
            partial(store.write_table, f"uploads_failed/{batch_id}", rejected),
            partial(store.write_csv, f"upload_predictions_csv/{batch_id}", predictions),
            partial(
                store.write_json, f"upload_predictions_json/{batch_id}", predictions
            ),
            partial(
                summaries.upsert,
                _summarise_uploads(union_all([scored, rejected])),
                batch_id,
            ),
        ]
        run_concurrently(spark, lambda write: write(), writes)

    patient_stream = read_file_stream(spark, in_dir, "patients", files_per_batch)
    run_available_now(
        patient_stream.writeStream.foreachBatch(process_batch), store, "upload_scoring"
    )
    return summaries.read()
