"""Ingestion of a photo directory and its label file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.functions.rules import first_match
from tablewright.functions.strings import empty_to_null
from tablewright.jobs import job
from tablewright.operators.duplicates import first_per_key
from tablewright.session import checkpoint
from tablewright.sources.delimited import read_csv
from tablewright.sources.photos import CHANNELS, decode_photos, read_numbered_files
from tablewright.sources.schemas import PHOTO_LABELS
from tablewright.sources.store import VersionedStore

KEY = ["photo_id"]


@job
def ingest_photo_folder(
    spark: SparkSession,
    photo_dir: str,
    labels_path: str,
    out_dir: str | None = None,
    side: int = 28,
) -> DataFrame:
    """Decode and resize the ``<photo_id>.png`` files and store them with their labels.

    Labels are deduplicated to the first row per photo. The result lists every ID from either source as 'ok',
    'unreadable' or 'missing', with its dimensions, pixel hash and mean colour.
    """
    store = VersionedStore(spark, out_dir)
    status = F.col("status")
    labels = first_per_key(read_csv(spark, labels_path, PHOTO_LABELS), KEY, "row_no")
    files = read_numbered_files(spark, photo_dir).withColumn("has_file", F.lit(True))
    status_rules = [
        (F.isnull("has_file"), "missing"),
        (F.isnull("pixels"), "unreadable"),
    ]
    # Join before decoding, because encoded files are much smaller than their pixel arrays.
    photos = decode_photos(files.join(labels, KEY, "full"), side).select(
        *KEY,
        first_match(status_rules, "ok").alias("status"),
        fill_null("copies", 0).alias("label_lines"),
        "real_age",
        empty_to_null("class_name").alias("class_name"),
        "width",
        "height",
        F.md5("rgb").alias("pixel_md5"),
        *(
            F.col("mean_colour")[index].alias(f"mean_{channel}")
            for index, channel in enumerate(CHANNELS)
        ),
        "pixels",
    )
    photos = checkpoint(photos)
    store.write_table(
        "photo_pixels",
        photos.filter(status == "ok").select(*KEY, "real_age", "class_name", "pixels"),
    )
    store.write_table(
        "photos_set_aside",
        photos.filter(status != "ok").select(*KEY, "status", "label_lines"),
    )
    counts = F.count("*").alias("labelled"), F.count_if(status == "ok").alias("usable")
    store.report("usable_photos", photos.filter("label_lines > 0").agg(*counts))
    return photos.drop("pixels")
