"""Compare binary classifiers trained on embeddings."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.jobs import DEFAULT_SEED
from tablewright.models.candidates import Candidate
from tablewright.models.features import FEATURES, LABEL, nominal, build_training_table
from tablewright.models.search import F1, best_trial, out_of_fold
from tablewright.operators.metrics import apply_threshold
from tablewright.operators.sampling import stratified_folds
from tablewright.plans.embeddings.neighbours import DIMENSIONS
from tablewright.sources.store import VersionedStore

KEY = ["vec_id"]
FOLDS = 3
HIDDEN_LAYERS = (16, 8)


def _build_candidates(dimensions: int) -> list[Candidate]:
    layers = [dimensions, *HIDDEN_LAYERS, 2]
    return [
        Candidate("logistic", LogisticRegression, {"regParam": 0.001}),
        Candidate("ridge", LinearRegression, {"regParam": 0.01}),
        Candidate("linear_svc", LinearSVC, {"regParam": 0.01, "tol": 1e-4}),
        Candidate("boosted", GBTClassifier, {"maxDepth": 3, "stepSize": 0.3}),
        Candidate("perceptron", MultilayerPerceptronClassifier, {"layers": layers}),
    ]


def compare_classifiers(
    embeddings: DataFrame,
    store: VersionedStore,
    dimensions: int = DIMENSIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each model's out-of-fold ``prediction`` of ``target`` for every embedding.

    The prepared rows are stored and reused by later runs on the same input. The model with the best mean F1
    is refitted on all rows and saved with its scaler.
    """
    source = embeddings.select(*KEY, "target", "embedding", F.lit(seed).alias("seed"))
    assign_folds = partial(
        stratified_folds, key=KEY, label="target", folds=FOLDS, seed=seed
    )
    examples = store.reuse_or_build("embedding_features", source, assign_folds).select(
        *KEY,
        "target",
        "fold",
        nominal(F.col("target"), LABEL, 2),
        array_to_vector(F.col("embedding")).alias("embedding"),
    )
    scaler = StandardScaler(inputCol="embedding", outputCol=FEATURES, withMean=True)
    candidates = _build_candidates(dimensions)
    training_table = build_training_table(examples, KEY)
    cv_result = out_of_fold(
        training_table,
        candidates,
        FOLDS,
        prepare=lambda train: scaler.copy().fit(train),
    )
    scores = store.write_table("embedding_scores", cv_result.scores)
    trials = cv_result._replace(scores=scores).trials(F1)
    scaler_model = scaler.fit(training_table)
    model = best_trial(trials).candidate.fit(scaler_model.transform(training_table))
    store.report("embedding_classifiers", [trial.record() for trial in trials])
    with store.publish("embedding_classifier") as folder:
        PipelineModel([scaler_model, model]).save(f"{folder}/pipeline")
    model_name = F.get(
        F.lit([candidate.family for candidate in candidates]), "candidate"
    )
    return scores.select(
        *KEY,
        model_name.alias("model"),
        "target",
        "fold",
        apply_threshold("score").alias("prediction"),
    )
