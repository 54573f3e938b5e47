"""Tests for comparing classifiers on embeddings."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from tablewright.plans.embeddings import classifiers
from tablewright.plans.embeddings.classifiers import compare_classifiers
from tablewright.plans.embeddings.neighbours import load_valid_embeddings
from tests.support import f1_score


def test_all_classifiers_learn_linear_boundary(spark, data, store):
    target = (F.col("embedding")[5] > F.col("embedding")[9]).cast("int")
    embeddings = load_valid_embeddings(spark, data).withColumn("target", target)
    predictions = compare_classifiers(embeddings, store).toPandas()
    scores = {
        name: f1_score(group.target, group.prediction)
        for name, group in predictions.groupby("model")
    }
    assert len(predictions) == 5 * embeddings.count() and min(scores.values()) >= 0.75
    assert predictions.groupby("vec_id").fold.nunique().eq(1).all() and set(
        predictions.fold
    ) == {1, 2, 3}
    assert {row["family"] for row in store.read_report("embedding_classifiers")} == set(
        scores
    )
    assert store.find("embedding_features")
    assert (
        len(PipelineModel.load(f"{store.path('embedding_classifier')}/pipeline").stages)
        == 2
    )
