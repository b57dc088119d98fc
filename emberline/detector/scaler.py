"""Feature standardisation to mean 0 and population standard deviation 1."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from emberline.detector.trees import ROUNDING_NOISE


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale. Both are ``None`` when fitted on empty input."""

    features: tuple[str, ...]
    mean: tuple[float | None, ...]
    scale: tuple[float | None, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Compute the mean and scale of every feature in a single aggregation."""
        return cls.from_row(features, df.agg(*scaler_aggregates(features)).first())

    @classmethod
    def from_row(cls, features: Sequence[str], row: Row) -> Self:
        """Build a scaler from a row with ``scaler_mean`` and ``scaler_scale``."""
        return cls(tuple(features), tuple(row.scaler_mean), tuple(row.scaler_scale))

    def standardised(self) -> dict[str, Column]:
        """Return the standardised column expressions, keyed by feature name."""
        return {
            name: (F.col(name) - F.lit(mean)) / F.lit(scale)
            for name, mean, scale in zip(self.features, self.mean, self.scale)
        }

    def standardise(self, points: np.ndarray) -> np.ndarray:
        """Standardise an in-memory array of shape (features, rows)."""
        return (points - np.array(self.mean)[:, None]) / np.array(self.scale)[:, None]

    def described(self) -> dict[str, list]:
        """Serialise the scaler for the saved model and its JSON metadata."""
        return {
            "features": list(self.features),
            "scaler_mean": list(self.mean),
            "scaler_scale": list(self.scale),
        }


def measure_drift(df: DataFrame, scaler: Scaler, by: str) -> DataFrame:
    """Compute each feature's z-score mean and standard deviation per ``by`` group (0 and 1 without drift)."""
    statistics = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            F.avg(z_score).alias("mean_z"),
            F.stddev_pop(z_score).alias("std_z"),
        )
        for name, z_score in scaler.standardised().items()
    ]
    return (
        df.groupBy(by)
        .agg(F.array(*statistics).alias("features"))
        .select(by, F.inline("features"))
    )


def scaler_aggregates(features: Sequence[str]) -> list[Column]:
    """Build the ``scaler_mean`` and ``scaler_scale`` aggregates. Constant features get scale 1 and map to 0."""
    means, scales = [], []
    for name in features:
        is_non_constant = F.max(name) > F.min(name) + ROUNDING_NOISE * F.greatest(
            F.abs(F.min(name)), F.lit(1.0)
        )
        means.append(F.when(is_non_constant, F.avg(name)).otherwise(F.min(name)))
        scales.append(
            F.when(is_non_constant, F.stddev_pop(name)).when(~is_non_constant, 1.0)
        )
    return [
        F.array(*means).alias("scaler_mean"),
        F.array(*scales).alias("scaler_scale"),
    ]
