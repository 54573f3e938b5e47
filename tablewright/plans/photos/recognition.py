"""Small convolutional networks for age regression and image classification.

A photo DataFrame has a unique ``photo_id``, an ``is_test`` flag and a ``pixels`` array, flattened in row-major
order from a known (height, width, channels) shape.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import DEFAULT_SEED, job
from tablewright.models.network import NetworkConfig, Network
from tablewright.models.neural import (
    INPUTS,
    TrainedNetwork,
    to_list_array,
    to_matrix,
    select_best_network,
    train_networks,
)
from tablewright.operators.duplicates import first_per_key
from tablewright.operators.joins import union_all
from tablewright.operators.metrics import evaluate_regression
from tablewright.operators.ordering import number_rows
from tablewright.operators.sampling import count_by_class, held_out
from tablewright.session import checkpoint, run_concurrently
from tablewright.sources.delimited import read_csv
from tablewright.sources.photos import NUM_CHANNELS, decode_photos, read_photos
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import literal_table, read_table

ImageShape = tuple[int, int, int]

KEY = ["photo_id"]
AGE_LABELS_SCHEMA = {"file_name": "string", "real_age": "int"}
TEST_FRACTION = 0.25
GOAL_MAE_YEARS = 8
FACE_TEST_PERCENT = 40
PREDICTION_SCHEMA = "photo_id bigint, collection string, class_name string, is_test boolean, predicted_class string, probability double"
NETWORK_CONFIGS = (
    NetworkConfig(
        hidden=(48,), filters=12, learning_rate=0.002, weight_decay=0.05, batch_size=32
    ),
)


def augment_photos(photos: DataFrame, shape: ImageShape) -> DataFrame:
    """Return three variants of each photo: original, flipped horizontally, and shifted one pixel down and right."""
    height, width, _ = shape
    indices = np.arange(np.prod(shape)).reshape(shape)
    shifted_indices = np.pad(indices, ((1, 0), (1, 0), (0, 0)), "edge")[:height, :width]
    source_indices = np.reshape(
        [indices, indices[:, ::-1], shifted_indices], (-1, indices.size)
    )

    def augment_batch(pixels: pa.Array, variants: pa.Array) -> pa.Array:
        return to_list_array(
            np.take_along_axis(
                to_matrix(pixels), source_indices[variants.to_numpy()], axis=1
            )
        )

    exploded = photos.withColumn(
        "variant", F.explode(F.lit(list(range(len(source_indices)))))
    )
    augmented_pixels = F.arrow_udf(augment_batch, "array<float>")("pixels", "variant")
    return exploded.select(
        *exploded.drop("pixels").columns, augmented_pixels.alias("pixels")
    )


def _centre_pixels(pixels: pa.Array) -> pa.Array:
    return to_list_array(2 * to_matrix(pixels) - 1)


def _train_and_predict(
    photos: DataFrame,
    target: str,
    networks: list[Network],
    store: VersionedStore,
    name: str,
    seed: int,
) -> DataFrame:
    """Train on augmented photos, save the best network as ``name``, and add its ``output`` for every photo."""
    centred = F.arrow_udf(_centre_pixels, "array<float>")("pixels")
    train = augment_photos(photos.filter("NOT is_test"), networks[0].shape).withColumn(
        INPUTS, centred
    )
    best_network = select_best_network(
        train_networks(train, [*KEY, "variant"], target, networks, seed)
    )
    store.report(f"{name}_epochs", best_network.epoch_report())
    with store.publish(name) as model_dir:
        best_network.save(store.spark, model_dir)
    return photos.withColumn(INPUTS, centred).withColumn(
        "output", TrainedNetwork.load(store.spark, model_dir).predict()
    )


def estimate_ages(
    photos: DataFrame,
    shape: ImageShape,
    store: VersionedStore,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a ``real_age`` regressor on the training split and return ``predicted_age`` for every photo."""
    scored = _train_and_predict(
        photos,
        "real_age",
        [Network(config, shape) for config in NETWORK_CONFIGS],
        store,
        "age_network",
        seed,
    )
    ages = scored.select(
        *KEY,
        "real_age",
        "is_test",
        F.greatest("output", F.lit(0.0)).alias("predicted_age"),
    )
    error = F.abs(F.col("real_age") - F.col("predicted_age"))
    ages = store.write_table("face_ages", ages.withColumn("absolute_error", error))
    metrics = evaluate_regression(ages.filter("is_test"), "real_age", "predicted_age")
    store.report(
        "face_age_quality",
        metrics.withColumn("goal_met", F.col("mae") <= GOAL_MAE_YEARS),
    )
    return ages


def classify_photos(
    photos: DataFrame,
    shape: ImageShape,
    store: VersionedStore,
    name: str = "photo",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a ``label`` classifier on the training split and return each photo's predicted class and probability."""
    classes = list(count_by_class(photos.filter("NOT is_test"), "label"))
    indexed = photos.withColumn(
        "class_no", F.array_position(F.lit(classes), F.col("label")) - 1
    )
    networks = [Network(config, shape, len(classes)) for config in NETWORK_CONFIGS]
    scored = _train_and_predict(
        indexed, "class_no", networks, store, f"{name}_network", seed
    )
    probability = F.array_max("output")
    predicted = F.element_at(
        F.lit(classes), F.array_position("output", probability).cast("int")
    )
    predictions = scored.select(
        *KEY,
        "label",
        "is_test",
        predicted.alias("predicted"),
        probability.alias("probability"),
    )
    predictions = store.write_table(f"{name}_classes", predictions)
    accuracy = F.avg((F.col("predicted") == F.col("label")).cast("int")).alias(
        "accuracy"
    )
    store.report(
        f"{name}_class_quality",
        predictions.groupBy("is_test").agg(F.count("*").alias("n"), accuracy),
    )
    return predictions


def _load_deduplicated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_key(read_table(spark, data_dir, "photo_labels"), KEY, "row_no")


def _with_pixels(labels: DataFrame, data_dir: str, side: int) -> DataFrame:
    """Join labels to their decoded ``pixels``, dropping missing or unreadable photos."""
    photos = decode_photos(
        read_table(labels.sparkSession, data_dir, "photos").join(labels, KEY), side
    )
    return checkpoint(photos.select(*labels.columns, "pixels").dropna(subset="pixels"))


@job
def face_age_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: int = 24,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the age for every readable face photo with a plausible label. The first 40% form the test set."""
    labels = _load_deduplicated_labels(spark, data_dir).filter(
        "collection = 'faces' AND real_age BETWEEN 1 AND 100"
    )
    faces = number_rows(_with_pixels(labels, data_dir, side), ["row_no"])
    is_test = 100 * F.col("position") <= FACE_TEST_PERCENT * F.col("position_total")
    return estimate_ages(
        faces.withColumn("is_test", is_test),
        (side, side, NUM_CHANNELS),
        VersionedStore(spark, out_dir),
        seed,
    )


@job
def image_classification(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    collections: Sequence[str] = ("fruit", "clothing"),
    side: int = 24,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify photos with one network per collection. The first 25% of each class form the test set."""
    store = VersionedStore(spark, out_dir)
    collection = F.col("collection")
    labels = _load_deduplicated_labels(spark, data_dir).filter(
        collection.isin(*collections) & (F.col("class_name") != "")
    )
    photos = number_rows(
        _with_pixels(labels, data_dir, side), KEY, ["collection", "class_name"]
    )
    is_test = F.col("position") <= TEST_FRACTION * F.col("position_total")
    photos = photos.select(
        *KEY,
        collection,
        F.col("class_name").alias("label"),
        is_test.alias("is_test"),
        "pixels",
    )

    def classify(name: str) -> DataFrame:
        predictions = classify_photos(
            photos.filter(collection == name),
            (side, side, NUM_CHANNELS),
            store,
            name,
            seed,
        )
        renamed = predictions.withColumnsRenamed(
            {"label": "class_name", "predicted": "predicted_class"}
        )
        return renamed.withColumn("collection", F.lit(name))

    collection_counts = count_by_class(photos, "collection")
    return union_all(
        [
            literal_table(spark, [], PREDICTION_SCHEMA),
            *run_concurrently(spark, classify, collection_counts),
        ]
    )


def _with_test_split(photos: DataFrame) -> DataFrame:
    return checkpoint(
        photos.withColumn("is_test", held_out(KEY, TEST_FRACTION, DEFAULT_SEED))
    )


@job
def estimate_face_ages(
    spark: SparkSession,
    photo_dir: str,
    labels_path: str,
    out_dir: str | None = None,
    side: int = 32,
) -> DataFrame:
    """Estimate ages for the photos listed in a CSV file with ``file_name`` and ``real_age`` columns."""
    labels = read_csv(spark, labels_path, AGE_LABELS_SCHEMA).dropna()
    faces = (
        read_photos(spark, photo_dir, side)
        .join(labels, "file_name")
        .withColumnRenamed("file_name", "photo_id")
    )
    return estimate_ages(
        _with_test_split(faces),
        (side, side, NUM_CHANNELS),
        VersionedStore(spark, out_dir),
    )


@job
def classify_photo_folders(
    spark: SparkSession, photo_dir: str, out_dir: str | None = None, side: int = 32
) -> DataFrame:
    """Train and apply a classifier on photos stored in one subdirectory per class, such as fruit or clothing types."""
    photos = read_photos(spark, photo_dir, side).select(
        F.concat_ws("/", "folder_name", "file_name").alias("photo_id"),
        F.col("folder_name").alias("label"),
        "pixels",
    )
    return classify_photos(
        _with_test_split(photos),
        (side, side, NUM_CHANNELS),
        VersionedStore(spark, out_dir),
    )
