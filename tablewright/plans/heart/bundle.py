"""Bundle the heart-risk model with the artifacts required for scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.models.classification import with_prediction
from tablewright.models.registry import read_model_card
from tablewright.plans.heart.preprocessing import Preprocessor
from tablewright.sources.store import VersionedStore

log = logging.getLogger(__name__)

BUNDLE_NAME = "heart_model"


@dataclass(frozen=True)
class ModelBundle:
    """Preprocessor, selected features, model and threshold, saved together so they stay in sync."""

    preprocessing: Preprocessor
    features: Sequence[str]
    model: GBTClassificationModel
    threshold: float

    def score(self, patients: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score raw records, returning the ``keep`` columns, ``probability``, ``threshold`` and ``prediction``."""
        return self.score_processed(self.preprocessing.transform(patients, keep), keep)

    def score_processed(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score preprocessed rows, with the same output as :meth:`score`. Missing feature columns default to 0."""
        missing_features = [name for name in self.features if name not in df.columns]
        if missing_features:
            log.warning(
                "Scoring without these selected features: %s",
                ", ".join(missing_features),
            )
        feature_array = F.array(
            *(
                F.lit(0.0) if name in missing_features else name
                for name in self.features
            )
        )
        inputs = df.select(
            *keep, array_to_vector(feature_array).alias(self.model.getFeaturesCol())
        )
        scored = with_prediction(self.model, inputs, self.threshold)
        return scored.select(
            *keep, "probability", F.lit(self.threshold).alias("threshold"), "prediction"
        )

    def card(self) -> dict:
        """Return the bundle metadata stored in the registry's model card."""
        return {"features": list(self.features), "threshold": self.threshold}

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the preprocessor and the model to ``folder``."""
        self.preprocessing.save(spark, folder)
        self.model.save(f"{folder}/model")

    @classmethod
    def load(cls, store: VersionedStore) -> ModelBundle:
        """Load the current champion bundle, raising an error if no model has been trained."""
        folder = store.path(BUNDLE_NAME)
        card = read_model_card(store, folder)
        model = GBTClassificationModel.load(f"{folder}/model")
        return cls(
            Preprocessor.load(store.spark, folder),
            card["features"],
            model,
            card["threshold"],
        )
