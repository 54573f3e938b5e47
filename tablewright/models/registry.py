"""Champion/challenger model registry that stores the best model so far and logs every run."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import ROUND_HALF_EVEN, Decimal

from tablewright.sources import filesystem
from tablewright.sources.store import VersionedStore

MODEL_CARD_FILE = "card.json"
PRECISION = Decimal("0.0001")
MIN_GAIN = Decimal("0.001")


def round_score(score: float) -> Decimal:
    """Round a score to four decimal places.

    Using Decimal prevents floating-point error from pushing a gain of exactly 0.001 over the threshold.
    """
    return Decimal(repr(score)).quantize(PRECISION, ROUND_HALF_EVEN)


def read_model_card(store: VersionedStore, folder: str) -> dict:
    """Read the settings and metrics saved with the model in ``folder``."""
    return json.loads(filesystem.read_text(store.spark, f"{folder}/{MODEL_CARD_FILE}"))


@dataclass(frozen=True)
class ModelRegistry:
    """Stores the champion under ``name``, replacing it only if ``metric`` increases by more than ``MIN_GAIN``."""

    store: VersionedStore
    name: str
    metric: str

    def champion(self) -> dict | None:
        """Return the champion's model card, or None if no model has been saved."""
        folder = self.store.find(self.name)
        return read_model_card(self.store, folder) if folder else None

    def challenge(
        self, card: Mapping, save_model: Callable[[str], None] | None = None
    ) -> bool:
        """Log a run and promote its model if there is no champion or it beats the champion by more than 0.001.

        ``save_model`` writes the model to the given folder and is only called on promotion.
        """
        champion = self.champion()
        promoted = (
            champion is None
            or round_score(card[self.metric]) - round_score(champion[self.metric])
            > MIN_GAIN
        )
        if promoted:
            with self.store.publish(self.name) as folder:
                if save_model:
                    save_model(folder)
                filesystem.write_text(
                    self.store.spark, f"{folder}/{MODEL_CARD_FILE}", json.dumps(card)
                )
        self.store.report(f"{self.name}_runs", {**card, "promoted": promoted})
        return promoted
