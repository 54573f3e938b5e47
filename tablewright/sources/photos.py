"""Read photos from directories and tables, decoding and resizing them on the executors."""

from __future__ import annotations

import re
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright.session import prepare_session, ensure_parallelism
from tablewright.sources.filesystem import input_files
from tablewright.sources.png import decode_pngs
from tablewright.sources.tables import literal_table

CHANNELS = ("red", "green", "blue")
NUM_CHANNELS = len(CHANNELS)
NUMBERED_FILE_PATTERN = r"/(-?[0-9]+)\.png$"
# Spark's default file open cost is 4 MB, which would otherwise create a task for every few dozen photos.
FILES_PER_TASK = 2000
DECODED_SCHEMA = (
    "width int, height int, rgb binary, pixels array<float>, mean_colour array<double>"
)


def read_numbered_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each ``<photo_id>.png`` in a directory as ``photo_id`` and ``content``. Empty files have null content."""
    prepare_session(spark)
    files = spark.read.load(str(directory), "binaryFile", pathGlobFilter="*.png")
    # Spark lists empty files but returns no rows for them, so take the IDs from the file listing.
    ids = [
        (int(match[1]),)
        for path in input_files(files)
        if (match := re.search(NUMBERED_FILE_PATTERN, path))
    ]
    files = files.coalesce(
        max(len(ids) // FILES_PER_TASK, spark.sparkContext.defaultParallelism)
    )
    contents = files.select(
        F.regexp_extract("path", NUMBERED_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("photo_id"),
        "content",
    )
    return literal_table(spark, ids, "photo_id bigint").join(
        contents, "photo_id", "left"
    )


def decode_photos(photos: DataFrame, side: int) -> DataFrame:
    """Replace PNG ``content`` with its original ``width`` and ``height`` and the image resized to ``side`` x ``side``.

    Resizing uses nearest-neighbour sampling. The image is returned in HWC order as ``rgb`` bytes and as ``pixels``
    scaled to [0, 1], along with its ``mean_colour``. All decoded columns are null if decoding fails.
    """
    decoded_schema = StructType.fromDDL(DECODED_SCHEMA)

    def resize(image: np.ndarray | None) -> tuple | None:
        if image is None:
            return None
        height, width, _ = image.shape
        resized = image[
            np.ix_(
                *(
                    (2 * np.arange(side) + 1) * length // (2 * side)
                    for length in (height, width)
                )
            )
        ]
        return (
            width,
            height,
            resized.tobytes(),
            resized.ravel() / np.float32(255),
            resized.mean(axis=(0, 1)) / 255,
        )

    def decode_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            map(resize, decode_pngs(contents.to_pylist())),
            to_arrow_type(decoded_schema),
        )

    decoded = ensure_parallelism(photos).withColumn(
        "_photo",
        F.arrow_udf(decode_batch, decoded_schema).asNondeterministic()("content"),
    )
    return decoded.select(*photos.drop("content").columns, "_photo.*")


def read_photos(spark: SparkSession, directory: str, side: int) -> DataFrame:
    """Recursively read the valid photos in a directory as ``folder_name``, ``file_name`` and ``pixels``.

    ``pixels`` is a flattened ``side`` x ``side`` BGR image in HWC order, scaled to [0, 1].
    """

    def downsample_batch(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [
            (*unquote(image.origin).split("/")[-2:], _downsample(image, side))
            for image in batch.itertuples()
        ]
        return pd.DataFrame(rows, columns=["folder_name", "file_name", "pixels"])

    images = spark.read.load(
        str(directory), "image", dropInvalid=True, recursiveFileLookup=True
    )
    photo = F.pandas_udf(
        downsample_batch, "folder_name string, file_name string, pixels array<float>"
    )("image")
    return images.select(photo.alias("photo")).select("photo.*")


def _downsample(image: tuple, side: int) -> np.ndarray:
    """Resize an image to ``side`` x ``side`` by average pooling and flatten it."""
    pixels = (
        np.frombuffer(image.data, "uint8").reshape(image.height, image.width, -1)[
            ..., :NUM_CHANNELS
        ]
        / 255
    )
    for axis, length in enumerate((image.height, image.width)):
        starts = np.arange(side) * length // side
        pixels = np.add.reduceat(pixels, starts, axis) / np.add.reduceat(
            np.ones_like(pixels), starts, axis
        )
    return np.broadcast_to(pixels, (side, side, NUM_CHANNELS)).astype("float32").ravel()
