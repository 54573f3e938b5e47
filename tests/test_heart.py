"""Tests for training, saving and scoring with the heart-risk model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.models.registry import ModelRegistry
from tablewright.plans.heart.bundle import BUNDLE_NAME, ModelBundle
from tablewright.plans.heart.preprocessing import TARGET
from tablewright.plans.heart.scoring import check_prediction_files, score_patient_files
from tablewright.plans.heart.training import (
    heart_train_model,
    run_champion_challenger,
    train_without_search,
)
from tablewright.plans.heart.uploads import validate_uploads, heart_upload_validation
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table
from tablewright.streaming.uploads import score_arriving_uploads
from tests.support import (
    assert_sample_fraction,
    read_pandas,
    roc_auc,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def trained(spark, data, tmp_path_factory) -> tuple[VersionedStore, pd.DataFrame]:
    """Train the model and return its artifact store and scores."""
    store = VersionedStore(spark, str(tmp_path_factory.mktemp("heart")))
    return store, heart_train_model(spark, data, store.root).toPandas()


def test_uploads_are_split_into_accepted_and_rejected(spark, odd_data, store):
    results = heart_upload_validation(spark, odd_data, store.root).toPandas()
    assert store.read_table("uploads_accepted").count() == results.file_accepted.sum()
    assert (
        store.read_table("uploads_refused").where("reasons <> ''").count()
        == (~results.row_valid).sum()
    )


def test_upload_validation_rejects_missing_columns_and_logs_unknown_ones(
    spark, small_data, caplog
):
    patients = read_table(spark, small_data, "patients")
    with pytest.raises(ValueError, match="id, bmi"):
        validate_uploads(patients.drop("id", "bmi"))
    validate_uploads(patients.withColumnRenamed("row_no", "shoe_size"))
    assert "shoe_size" in caplog.text


def test_model_ranks_held_out_patients(data, trained):
    store, scores = trained
    assert sorted(scores.row_no) == sorted(
        read_pandas(data, "patients").dropna(subset=TARGET).row_no
    )
    for _, group in scores.groupby(TARGET):
        assert_sample_fraction(group.is_test, 0.25)
    test_df = scores[scores.is_test]
    assert roc_auc(test_df[TARGET], test_df.probability) >= 0.72
    assert (scores.prediction == (scores.probability >= scores.threshold)).all()
    model_card = ModelRegistry(store, BUNDLE_NAME, "f2").champion()
    assert len(model_card["features"]) >= 7 and set(scores.threshold) == {
        model_card["threshold"]
    }
    assert model_card["test"]["roc_auc"] == pytest.approx(
        roc_auc(test_df[TARGET], test_df.probability)
    )


def test_unevaluated_model_does_not_replace_champion(spark, odd_data, trained):
    store, _ = trained
    champion_path = store.path(BUNDLE_NAME)
    assert train_without_search(spark, odd_data, store.root).count() == 20
    assert store.path(BUNDLE_NAME) == champion_path


def test_saved_model_reproduces_training_scores(spark, data, trained, tmp_path):
    store, scores = trained
    patients = read_pandas(data, "patients").drop(columns=TARGET)
    perturbed = patients.assign(
        row_no=-1 - patients.row_no,
        gender=" " + patients.gender.str.upper(),
        troponin=0.9,
    )
    pd.concat([patients, perturbed]).astype({"id": "Int64"}).to_csv(
        tmp_path / "patients.csv", index=False
    )
    scored = (
        score_patient_files(spark, str(tmp_path / "patients.csv"), store.root)
        .toPandas()
        .set_index("row_no")
    )
    assert len(scored) == 2 * len(patients) and scored.probability.between(0, 1).all()
    assert np.allclose(scored.probability[scores.row_no], scores.probability)
    assert list(scored.probability[patients.row_no]) == list(
        scored.probability[perturbed.row_no]
    )
    assert spark.read.csv(store.path("heart_predictions"), header=True).columns == [
        "id",
        "prediction",
    ]


def test_scoring_requires_model_and_id_column(spark, data, trained, store, tmp_path):
    read_pandas(data, "patients").drop(columns="id").to_csv(
        tmp_path / "patients.csv", index=False
    )
    with pytest.raises(FileNotFoundError, match=BUNDLE_NAME):
        score_patient_files(spark, str(tmp_path / "patients.csv"), store.root)
    with pytest.raises(ValueError, match="id"):
        score_patient_files(spark, str(tmp_path / "patients.csv"), trained[0].root)


def test_streaming_uploads_are_scored_exactly_once_across_restart(
    spark, data, trained, tmp_path
):
    store, _ = trained
    patients = pq.read_table(f"{data}/patients.parquet")
    file_indices = pd.factorize(patients["upload_file"].to_pandas())[0] % 2
    for index in (1, 0):
        pq.write_table(
            patients.filter(pa.array(file_indices == index)),
            tmp_path / f"{index}.parquet",
        )
        summaries = score_arriving_uploads(spark, str(tmp_path), store.root)

    validated = validate_uploads(read_table(spark, data, "patients"))
    batch_scores = (
        ModelBundle.load(store)
        .score(validated, ["upload_file", "row_valid", "file_accepted"])
        .toPandas()
    )
    expected = set()
    for name, group in batch_scores.groupby("upload_file"):
        preds = group.prediction[group.file_accepted]
        n_invalid = (~group.row_valid).sum()
        expected.add(
            (
                name,
                "failed" if n_invalid else "success",
                len(group),
                n_invalid,
                preds.sum(),
                len(preds) - preds.sum(),
            )
        )
    assert set(collect_sorted_rows(summaries)) == expected
    saved_predictions = spark.read.json(
        [store.path(f"upload_predictions_json/{batch}") for batch in (0, 1)]
    )
    assert saved_predictions.count() == batch_scores.file_accepted.sum()


def test_challengers_are_evaluated_in_order(table, store):
    predictions = table(
        [(1, 0, 1, 1), (1, 1, 1, 1), (0, 0, 0, 0)],
        f"{TARGET} int, weak int, strong int, equal int",
    )
    runs = run_champion_challenger(
        predictions, ["weak", "strong", "equal"], ModelRegistry(store, "champion", "f2")
    )
    expected = [
        (1, 0.5556, True, "weak"),
        (2, 1.0, True, "strong"),
        (3, 1.0, False, "strong"),
    ]
    assert (
        collect_sorted_rows(runs.select("run", "f2", "promoted", "champion"))
        == expected
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("row_no,guess\n1,1\n2,0\n3,0\n", "prediction"),
        ("row_no,prediction\n1,1\n", "1 predictions for 3"),
        ("row_no,prediction\n1,1\n1,1\n3,0\n", "Only 1 of 3"),
    ],
)
def test_invalid_prediction_file_is_rejected(spark, tmp_path, content, complaint):
    (tmp_path / "answers.csv").write_text(f"row_no,{TARGET}\n1,1\n2,1\n3,0\n")
    (tmp_path / "delivered.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        check_prediction_files(
            spark, str(tmp_path / "delivered.csv"), str(tmp_path / "answers.csv")
        )


def test_predictions_are_joined_to_labels_by_key(spark, tmp_path):
    (tmp_path / "answers.csv").write_text(f"row_no,{TARGET}\n1,1\n2,1\n3,0\n")
    (tmp_path / "delivered.csv").write_text("row_no,prediction\n3,0\n2,0\n1,1\n")
    report = check_prediction_files(
        spark, str(tmp_path / "delivered.csv"), str(tmp_path / "answers.csv")
    )
    assert collect_sorted_rows(report.select("line", "precision", "recall", "support"))[
        :3
    ] == [
        ("0", 0.5, 1.0, 1),
        ("1", 1.0, 0.5, 2),
        ("macro avg", 0.75, 0.75, 3),
    ]
