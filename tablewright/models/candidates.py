"""Candidate models, hyperparameter search spaces, and helpers for scoring and inspecting fitted models."""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import TYPE_CHECKING

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.chance import Seed
from tablewright.models.features import (
    FEATURES,
    TREE_FEATURES,
    VALIDATION,
    WEIGHT,
    ensure_nonempty_splits,
)

if TYPE_CHECKING:
    from tablewright.models.boosting import SummedTrees

log = logging.getLogger(__name__)

LEARNER_SEED = 1
TREE_BINS = 64
# Boosting stops early when a tree's relative gain in validation loss is below this. Solvers use their own tolerance.
MIN_TREE_GAIN = 1e-4
# Safety limit for fits that never converge. Reaching it logs a warning.
MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class Candidate:
    """An MLlib estimator with one set of hyperparameters.

    ``inputs`` overrides the default features column. ``width`` restricts trees to that many leading features.
    """

    family: str
    learner: type[Estimator]
    settings: Mapping[str, object] = field(default_factory=dict)
    trial: int = 1
    inputs: str | None = None
    width: int | None = None

    def vector(self, df: DataFrame, grows_trees: bool) -> str:
        """Return the name of the feature vector column to train on."""
        return self.inputs or (
            TREE_FEATURES if grows_trees and TREE_FEATURES in df.columns else FEATURES
        )

    def fit(self, df: DataFrame) -> Model:
        """Fit the estimator to a training table's ``label`` until convergence, using ``weight`` if present."""
        estimator = self.learner()
        input_col = self.vector(df, grows_trees=estimator.hasParam("maxBins"))
        if self.width:
            df = df.withColumn(
                input_col,
                array_to_vector(
                    F.slice(vector_to_array(F.col(input_col)), 1, self.width)
                ),
            )
        defaults = {
            "featuresCol": input_col,
            "seed": LEARNER_SEED,
            "maxBins": TREE_BINS,
            "maxIter": MAX_ITERATIONS,
            "validationIndicatorCol": VALIDATION,
            "validationTol": MIN_TREE_GAIN,
        }
        if estimator.hasParam("validationTol"):
            df = ensure_nonempty_splits(df)
        if WEIGHT in df.columns:
            defaults["weightCol"] = WEIGHT
        if estimator.hasParam("probabilityCol"):
            # Only the probability is used, and each extra output column slows down query planning.
            defaults |= {"rawPredictionCol": "", "predictionCol": ""}
        supported_params = {
            name: value for name, value in defaults.items() if estimator.hasParam(name)
        }
        for name, value in {**supported_params, **self.settings}.items():
            estimator.set(estimator.getParam(name), value)
        model = estimator.fit(df)
        if count_iterations(model) >= MAX_ITERATIONS:
            log.warning(
                "The %s model with %s has not settled", self.family, self.settings
            )
        return model


def count_iterations(model: Model) -> int:
    """Return the number of trees or solver iterations, or 0 for a closed-form solution."""
    if model.hasParam("maxBins"):
        return len(model.treeWeights) if model.hasParam("subsamplingRate") else 1
    summary = model.summary
    return (summary() if callable(summary) else summary).totalIterations


@dataclass(frozen=True)
class Interval:
    """A continuous hyperparameter range, sampled uniformly, or log-uniformly if ``log`` is set."""

    low: float
    high: float
    log: bool = False

    def draw(self, rng: random.Random) -> float:
        """Sample one value, rounded to three significant digits."""
        if self.log:
            return float(
                f"{math.exp(rng.uniform(math.log(self.low), math.log(self.high))):.3g}"
            )
        return float(f"{rng.uniform(self.low, self.high):.3g}")


def sample_params(
    search_space: Mapping[str, Interval | Sequence], count: int, seed: Seed
) -> list[dict]:
    """Sample ``count`` reproducible parameter sets from the given intervals, ranges and lists."""
    rng = random.Random(seed)

    def sample_value(values: Interval | Sequence) -> object:
        return values.draw(rng) if isinstance(values, Interval) else rng.choice(values)

    return [
        {name: sample_value(values) for name, values in search_space.items()}
        for _ in range(count)
    ]


def build_param_grid(**param_values: Sequence) -> list[dict]:
    """Return every combination of the given parameter values."""
    return [
        dict(zip(param_values, values, strict=True))
        for values in product(*param_values.values())
    ]


def family(
    name: str, estimator_cls: type[Estimator], param_sets: Sequence[Mapping]
) -> list[Candidate]:
    """Create one candidate per parameter set, numbering the trials from 1."""
    return [
        Candidate(name, estimator_cls, params, trial)
        for trial, params in enumerate(param_sets, start=1)
    ]


def with_score(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add a regressor's prediction, or a classifier's class 1 score in [0, 1] with a decision threshold of 0.5."""
    scored_df = model.transform(df)
    if "probability" in scored_df.columns:
        score = vector_to_array(F.col("probability"))[1]
    elif "rawPrediction" in scored_df.columns:
        score = 1 / (1 + F.exp(-vector_to_array(F.col("rawPrediction"))[1]))
    else:
        score = F.col("prediction")
    return scored_df.select(*df.columns, score.alias(output_col))


def feature_importances(
    model: Model | SummedTrees,
    get_names: Callable[[str, Sequence[int]], Sequence[str]],
    top_n: int = 20,
) -> list[dict]:
    """Return the top features, ranked by gain for trees and by absolute coefficient for linear models.

    ``get_names`` maps the model's features column and a list of vector indices to feature names.
    """
    if isinstance(model, Model):
        input_col = model.getFeaturesCol()
        importances = (
            model.featureImportances
            if model.hasParam("maxBins")
            else model.coefficients
        ).toArray()
    else:
        input_col = model.inputs
        importances = model.gain_shares()
    indices = np.argsort(-np.abs(importances), kind="stable")[:top_n].tolist()
    top_features = zip(
        get_names(input_col, indices), importances[indices].tolist(), strict=True
    )
    return [{"feature": name, "importance": value} for name, value in top_features]
