"""Tests for photo decoding, ingestion and neural network training."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tablewright.plans.photos.ingest import ingest_photo_folder
from tablewright.plans.photos.recognition import (
    augment_photos,
    classify_photo_folders,
    estimate_face_ages,
    face_age_regression,
    image_classification,
)
from tablewright.sources import filesystem
from tablewright.sources.photos import read_numbered_files
from tablewright.sources.png import decode_png, decode_pngs
from tests.support import read_pandas, collect_sorted_rows, spark_work, write_png

STRIPES = np.broadcast_to((np.arange(16) // 4 % 2)[:, None, None], (16, 16, 3))


def test_augmentation_flips_and_shifts_photos(table):
    photos = table(
        [(1, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])], "photo_id int, pixels array<float>"
    )
    variants = [
        pixels
        for _, _, pixels in collect_sorted_rows(augment_photos(photos, (2, 3, 1)))
    ]
    assert variants == [[1, 2, 3, 4, 5, 6], [3, 2, 1, 6, 5, 4], [1, 1, 2, 1, 1, 2]]


def test_classifier_trains_on_subfolder_labels(spark, tmp_path):
    rng = np.random.default_rng(9)
    for photo_id in range(60):
        label, pattern = (
            ("across", STRIPES)
            if photo_id % 2
            else ("upright", STRIPES.transpose(1, 0, 2))
        )
        write_png(
            tmp_path / label / f"{photo_id}.png",
            120 * pattern + rng.integers(130, size=pattern.shape),
        )
    photos = classify_photo_folders(spark, str(tmp_path), side=8).toPandas()
    assert (
        len(photos) == 60
        and (photos.predicted == photos.label)[photos.is_test].mean() >= 0.9
    )


def test_age_regressor_trains_on_label_file(spark, store, tmp_path):
    rng = np.random.default_rng(10)
    lines = ["file_name,real_age", "lost.png,30"]
    for age in range(1, 81):
        write_png(
            tmp_path / "faces" / f"{age}.png",
            2 * age * STRIPES + rng.integers(60, size=STRIPES.shape),
        )
        lines.append(f"{age}.png,{age}")
    (tmp_path / "labels.csv").write_text("\n".join(lines))
    faces = estimate_face_ages(
        spark, str(tmp_path / "faces"), str(tmp_path / "labels.csv"), store.root, side=8
    )
    assert faces.count() == 80 and store.read_report("face_age_quality")[0]["goal_met"]


def test_decoder_matches_spark_image_source(spark, data, tmp_path):
    decoded = {}
    for photo_id, content in read_pandas(data, "photos").values:
        if (pixels := decode_png(content)) is not None:
            decoded[f"{photo_id}.png"] = pixels
            (tmp_path / f"{photo_id}.png").write_bytes(content)
            assert (
                decode_png(content[:-1]) is None
                and decode_png(content[:40] + b"?" + content[40:]) is None
            )
    assert len(decoded) > 450
    for image in spark.read.load(str(tmp_path), "image").select("image.*").collect():
        spark_pixels = np.frombuffer(image.data, "uint8").reshape(
            image.height, image.width, -1
        )
        assert (
            decoded[image.origin.rpartition("/")[2]] == spark_pixels[..., 2::-1]
        ).all()


def test_batch_decoding_handles_mixed_image_sizes(tmp_path):
    rng, contents = np.random.default_rng(3), []
    images = [
        rng.integers(256, size=(*shape, 3))
        for shape in ((9, 12), (1, 1), (15, 8), (40, 3))
    ]
    for image in images:
        write_png(tmp_path / "photo.png", image)
        # Follow each file with a deliberately truncated copy.
        contents += [png_bytes := (tmp_path / "photo.png").read_bytes(), png_bytes[:-5]]
    decoded = list(decode_pngs(contents))
    assert (
        all(map(np.array_equal, decoded[::2], images)) and decoded[1::2] == [None] * 4
    )


def test_small_files_are_batched_into_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filesystem, "PATHS_PER_CALL", 700)
    cores = spark.sparkContext.defaultParallelism
    for file_id in range(400 * cores):
        (tmp_path / f"{file_id}.png").write_text(str(file_id))
    with spark_work(spark) as job_metrics:
        files = dict(read_numbered_files(spark, str(tmp_path)).collect())
    assert files == {file_id: str(file_id).encode() for file_id in range(400 * cores)}
    assert 0 < job_metrics["tasks"] <= 4 * cores


def test_ingestion_joins_photos_with_label_file(spark, store, tmp_path):
    write_png(
        tmp_path / "photos" / "1.png", np.array([[[255, 0, 0], [9, 9, 9], [0, 51, 0]]])
    )
    (tmp_path / "photos" / "2.png").write_bytes(b"")
    (tmp_path / "photos" / "3.png").write_text("not a photo")
    lines = [
        "row_no,photo_id,collection,real_age,class_name",
        "9,1,fruit,,pear",
        '4,1,faces,30,""',
        "5,7,fruit,,fig",
    ]
    (tmp_path / "labels.csv").write_text("\n".join(lines))
    photos = collect_sorted_rows(
        ingest_photo_folder(
            spark, f"{tmp_path}/photos", f"{tmp_path}/labels.csv", store.root, side=2
        )
    )
    digest = hashlib.md5(bytes([255, 0, 0, 0, 51, 0] * 2)).hexdigest()
    assert photos[0] == (1, "ok", 2, 30, None, 3, 1, digest, 0.5, pytest.approx(0.1), 0)
    assert [photo[:5] for photo in photos[1:]] == [
        (2, "unreadable", 0, None, None),
        (3, "unreadable", 0, None, None),
        (7, "missing", 1, None, "fig"),
    ]
    assert store.read_report("usable_photos") == [{"labelled": 2, "usable": 1}]
    assert store.read_table("photo_pixels").first().pixels[:5] == pytest.approx(
        [1, 0, 0, 0, 0.2]
    )


def test_age_regression_on_held_out_faces(spark, large_data, store):
    faces = face_age_regression(spark, large_data, store.root).toPandas()
    test_df = faces[faces.is_test]
    assert len(test_df) == len(faces) * 2 // 5
    assert test_df.absolute_error.mean() < min(
        8, (test_df.real_age - faces.real_age.median()).abs().mean()
    )
    assert len(store.read_report("age_network_epochs")) > 5


def test_classification_on_held_out_photos(spark, large_data, store):
    photos = (
        image_classification(spark, large_data, store.root)
        .toPandas()
        .sort_values("photo_id")
    )
    for _, group in photos.groupby(["collection", "class_name"]):
        assert list(group.is_test) == [i < len(group) // 4 for i in range(len(group))]
    test_df = photos[photos.is_test]
    assert (test_df.class_name == test_df.predicted_class).groupby(
        test_df.collection
    ).mean().min() >= 0.8
