"""Train the heart-risk classifier, tune its threshold, and promote it if it outperforms the champion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import DEFAULT_SEED, job
from tablewright.models.candidates import (
    Candidate,
    Interval,
    feature_importances,
    sample_params,
)
from tablewright.models.classification import build_balanced_table
from tablewright.models.features import FEATURES, LABEL
from tablewright.models.registry import ModelRegistry, round_score
from tablewright.models.search import F2, best_trial, out_of_fold
from tablewright.operators.correlation import class_f_scores, features_by_score
from tablewright.operators.metrics import (
    CONFUSION_COLUMNS,
    evaluate_class_predictions,
    evaluate_classifier,
    sweep_thresholds,
)
from tablewright.operators.reshape import melt
from tablewright.operators.sampling import held_out, stratified_folds
from tablewright.plans.heart.bundle import BUNDLE_NAME, ModelBundle
from tablewright.plans.heart.preprocessing import (
    INPUT_FEATURES,
    TARGET,
    Preprocessor,
    heart_preprocess,
)
from tablewright.session import checkpoint
from tablewright.sources.delimited import read_csv
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import literal_table, read_raw_table

KEY = ["row_no"]
PROCESSED_SCHEMA = {
    "row_no": "bigint",
    **dict.fromkeys(INPUT_FEATURES, "double"),
    TARGET: "int",
}
TEST_FRACTION = 0.25
FOLDS = 5
TRIALS = 10
MIN_FEATURES = 7
# The clinic's threshold requirements: almost no false negatives and few false positives.
MAX_MISSED, MIN_PRECISION = 1, 0.9
INITIAL_MODEL = Candidate(
    "boosted",
    GBTClassifier,
    {"maxDepth": 3, "stepSize": 0.1, "minInstancesPerNode": 20},
)
SEARCH_SPACE = {
    "features": range(MIN_FEATURES, len(INPUT_FEATURES) + 1),
    "maxDepth": range(2, 5),
    "stepSize": Interval(0.05, 0.3, log=True),
    "minInstancesPerNode": range(5, 51, 5),
}


@dataclass(frozen=True)
class FeatureSelector:
    """The top-ranked features on a training set, in descending order of score."""

    ranked: Sequence[str]

    @classmethod
    def fit(cls, train: DataFrame, count: int) -> FeatureSelector:
        """Rank features by univariate F-statistic against the target and select the top ``count``."""
        return cls(
            features_by_score(class_f_scores(train, INPUT_FEATURES, TARGET))[:count]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Assemble the selected features into a vector in rank order, so a model can use just a prefix."""
        return df.withColumn(FEATURES, array_to_vector(F.array(*self.ranked)))


def tune_model_bundle(
    train: DataFrame, preprocessor: Preprocessor, trials: int, seed: int
) -> tuple[ModelBundle, Mapping]:
    """Tune the feature count and gradient-boosted tree hyperparameters to maximise F2.

    Each fold ranks the features on its own training rows. The threshold is the mean of the per-fold
    thresholds. Return the bundle and a summary of the best trial.
    """
    sampled_params = sample_params(SEARCH_SPACE, trials, seed)
    feature_counts = [params.pop("features") for params in sampled_params]
    candidates = [
        Candidate("boosted", GBTClassifier, params, trial, width=count)
        for trial, (params, count) in enumerate(
            zip(sampled_params, feature_counts, strict=True), start=1
        )
    ]

    training_table = build_balanced_table(
        stratified_folds(train, KEY, TARGET, FOLDS, seed), KEY, TARGET
    )
    cv_result = out_of_fold(
        training_table,
        candidates,
        FOLDS,
        prepare=partial(FeatureSelector.fit, count=max(feature_counts)),
    )
    best = best_trial(cv_result.trials(F2))
    best_index = candidates.index(best.candidate)
    best_scores = cv_result.scores.filter(F.col("candidate") == best_index)
    sweep = sweep_thresholds(
        best_scores, LABEL, "score", MAX_MISSED, MIN_PRECISION, by=["fold"]
    )
    threshold = sweep.filter("chosen").agg(F.avg("threshold_percent") / 100).first()[0]
    selector = FeatureSelector.fit(training_table, feature_counts[best_index])
    model = best.candidate.fit(selector.transform(training_table))
    return ModelBundle(preprocessor, selector.ranked, model, threshold), best.record()


@job
def train_on_processed_patients(
    spark: SparkSession, out_dir: str, trials: int = TRIALS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on the preprocessed CSV files in ``out_dir`` and score them.

    The new bundle is promoted only if its test F2 exceeds the champion's by more than 0.001.
    """
    store = VersionedStore(spark, out_dir)
    patients = read_csv(
        spark, store.path("heart_training_rows"), PROCESSED_SCHEMA, decimal_comma=True
    )
    patients = checkpoint(
        patients.withColumn("is_test", held_out(KEY, TEST_FRACTION, seed))
    )
    preprocessor = Preprocessor.load(spark, store.path("heart_preprocessing"))
    bundle, trial_summary = tune_model_bundle(
        patients.filter("NOT is_test"), preprocessor, trials, seed
    )

    scored = checkpoint(
        bundle.score_processed(patients, keep=[*KEY, TARGET, "is_test"])
    )
    metrics_by_split = {
        row.is_test: row.asDict()
        for row in evaluate_classifier(scored, TARGET, by=["is_test"]).collect()
    }
    train_metrics = metrics_by_split.get(False, {})
    test_metrics = metrics_by_split.get(True, {})
    card = {
        **bundle.card(),
        **trial_summary,
        "train": train_metrics,
        "test": test_metrics,
        "f2": test_metrics.get("f2", 0.0),
    }
    ModelRegistry(store, BUNDLE_NAME, "f2").challenge(card, partial(bundle.save, spark))
    return scored


@job
def heart_train_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Preprocess the labelled patients, train the heart-risk model and promote it if it outperforms the champion."""
    root = VersionedStore(spark, out_dir).root
    heart_preprocess(spark, data_dir, root)
    return train_on_processed_patients(spark, root, trials, seed)


@job
def train_without_search(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Save a baseline model with fixed hyperparameters so scoring can start, and return its feature importances.

    It is trained on all labelled patients and so has no test F2. Any model evaluated on a test set will replace it.
    """
    labelled = read_raw_table(spark, data_dir, "patients").filter(F.isnotnull(TARGET))
    preprocessor = Preprocessor.fit(labelled)
    processed = preprocessor.transform(labelled, keep=[*KEY, TARGET])
    training_table = build_balanced_table(
        processed.select(
            *KEY, TARGET, array_to_vector(F.array(*INPUT_FEATURES)).alias(FEATURES)
        ),
        KEY,
        TARGET,
    )
    bundle = ModelBundle(
        preprocessor, INPUT_FEATURES, INITIAL_MODEL.fit(training_table), threshold=0.5
    )
    ModelRegistry(VersionedStore(spark, out_dir), BUNDLE_NAME, "f2").challenge(
        {**bundle.card(), "f2": 0.0}, partial(bundle.save, spark)
    )
    importances = feature_importances(
        bundle.model, lambda _, indices: [INPUT_FEATURES[index] for index in indices]
    )
    return literal_table(
        spark,
        [record.values() for record in importances],
        "feature string, importance double",
    )


def run_champion_challenger(
    predictions: DataFrame, models: Sequence[str], registry: ModelRegistry
) -> DataFrame:
    """Run a champion/challenger comparison on F2 for each model, and return one row per run.

    ``predictions`` has the label and a binary prediction column named after each model. One scan evaluates them all.
    """
    unpivoted = melt(predictions, models, [TARGET], "model", "prediction", "int")
    metrics_by_model = {
        row.model: row
        for row in evaluate_class_predictions(
            unpivoted, TARGET, "prediction", ["model"]
        ).collect()
    }
    runs = []
    for run, model in enumerate(models, start=1):
        metrics = metrics_by_model.get(
            model, dict.fromkeys((*CONFUSION_COLUMNS, "f2"), 0)
        )
        card = {
            "run": run,
            "model": model,
            **{name: metrics[name] for name in CONFUSION_COLUMNS},
        }
        card["f2"] = float(round_score(metrics["f2"]))
        promoted = registry.challenge(card)
        champion = registry.champion()
        runs.append((*card.values(), promoted, champion["model"], champion["f2"]))
    schema = (
        "run int, model string, tp bigint, fp bigint, fn bigint, tn bigint, f2 double, "
        "promoted boolean, champion string, champion_f2 double"
    )
    return literal_table(predictions.sparkSession, runs, schema)
