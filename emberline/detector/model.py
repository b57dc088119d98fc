"""The fitted detector model and its hyperparameters."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from emberline.detector.scaler import Scaler
from emberline.detector.trees import Forest

MODEL_TYPE = "IsolationForest"

# These limit the data collected to the driver and sent to tasks. Model size is independent of dataset size.
MAX_TREES = 10_000
MODELS_PER_PASS = 16


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters: tree count, expected anomaly fraction, random seed and samples per tree."""

    n_estimators: int = 100
    contamination: float = 0.05
    random_state: int = 42
    max_samples: int = 256

    def __post_init__(self):
        if not 1 <= self.n_estimators <= MAX_TREES:
            raise ValueError(
                f"n_estimators must lie between 1 and {MAX_TREES}, not {self.n_estimators}"
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError(
                f"contamination must be above 0 and at most 0.5, not {self.contamination}"
            )
        if not 2 <= self.max_samples <= 1024:
            raise ValueError(
                f"max_samples must lie between 2 and 1024, not {self.max_samples}"
            )

    def described(self) -> dict:
        """Return the settings recorded as metadata in a model and its saved document."""
        return {
            "model_type": MODEL_TYPE,
            "n_estimators": self.n_estimators,
            "contamination": self.contamination,
            "random_state": self.random_state,
        }


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted detector. Split values are in standardised units; raw scores below ``score_offset`` are anomalies."""

    model_id: int
    trained_micros: int
    description: dict
    scaler: Scaler
    forest: Forest
    sample_size: int
    score_offset: float = 0.0

    def repeats(self, other: Self) -> bool:
        """Return whether both models represent the same fit, allowing for floating-point error in Spark's sums."""
        if (self.description, self.scaler.features) != (
            other.description,
            other.scaler.features,
        ):
            return False
        params = self._numbers()
        other_params = other._numbers()
        return params.shape == other_params.shape and np.allclose(
            params, other_params, rtol=1e-9, atol=1e-9
        )

    def _numbers(self) -> np.ndarray:
        return np.concatenate(
            [*self.forest, self.scaler.mean, self.scaler.scale, [self.score_offset]]
        )
