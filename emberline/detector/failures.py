"""Failure prediction. Most faults follow a slow temperature rise, which a classifier learns from the fault log."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE
from emberline.operators.features import READING_ORDER, SENSOR_KEY
from emberline.operators.series import Series

WARNING_HORIZON = 30 * MINUTE

# Each rise is the difference between two three-row rolling medians this many readings apart.
_RISE_LAGS = (4, 8, 16)
_MEDIAN_WINDOW_ROWS = 3

TREND_FEATURES = (*(f"rise_{lag}" for lag in _RISE_LAGS), "jump")

# Trends are quantized into bins that start this many degrees wide and then grow by about 50% each.
_MIN_QUANTIZATION_STEP = 0.05
_STEPS_PER_E_FOLD = 2.5

# Each trend yields one classifier feature per scale. Scales are in degrees.
_SCALES = (0.3, 2.0, 10.0)

_SUBFOLDER = "failure_classifier"


def with_trends(valid_df: DataFrame) -> DataFrame:
    """Add temperature trend features with no look-ahead, dropping each sensor's first reading.

    Rises use rolling medians, so a single spike is not mistaken for a rise. Trends are quantized into a small
    number of integer bins, so a history of any length aggregates to a bounded table of counts.
    """
    offsets = [
        start + offset
        for start in (0, *_RISE_LAGS)
        for offset in range(_MEDIAN_WINDOW_ROWS)
    ]
    lag_cols = {f"_back_{offset}": F.lag("temperature", offset) for offset in offsets}
    lagged_df = Series(valid_df, SENSOR_KEY, READING_ORDER).look_back(
        max(offsets), lag_cols
    )

    def rolling_median(start: int) -> Column:
        first, second, third = (
            F.col(f"_back_{start + offset}") for offset in range(_MEDIAN_WINDOW_ROWS)
        )
        return F.greatest(
            F.least(first, second), F.least(F.greatest(first, second), third)
        )

    rises = [
        F.coalesce(rolling_median(0) - rolling_median(lag), F.lit(0.0))
        for lag in _RISE_LAGS
    ]
    jump = F.abs(F.col("_back_0") - F.col("_back_1"))
    trend_cols = dict(zip(TREND_FEATURES, map(_quantize, [*rises, jump])))
    return (
        lagged_df.filter(F.col("_back_1").isNotNull())
        .withColumns(trend_cols)
        .drop(*lag_cols)
    )


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression on the trend features. With no training data, ``classifier`` is None and risk is always 0."""

    classifier: LogisticRegressionModel | None

    @classmethod
    def fit(cls, counts_df: DataFrame) -> Self:
        """Fit on readings aggregated by trend features and ``will_fail``, using ``count`` as the sample weight."""
        if counts_df.isEmpty():
            return cls(None)
        training_df = counts_df.withColumns(
            {
                "features": array_to_vector(F.array(*_scaled_trend_features())),
                "label": F.col("will_fail").cast("double"),
            }
        )
        return cls(
            LogisticRegression(maxIter=20, regParam=1e-3, weightCol="count").fit(
                training_df
            )
        )

    @classmethod
    def load(cls, model_dir: str) -> Self:
        """Load the classifier written by :meth:`save`."""
        return cls(LogisticRegressionModel.load(f"{model_dir}/{_SUBFOLDER}"))

    def save(self, model_dir: str) -> None:
        """Overwrite the saved classifier. It uses its own subdirectory, so saved forests are unaffected."""
        if self.classifier is not None:
            self.classifier.write().overwrite().save(f"{model_dir}/{_SUBFOLDER}")

    def risk(self) -> Column:
        """Return the predicted probability of a failure within the horizon as a native column expression."""
        if self.classifier is None:
            return F.lit(0.0)
        terms = [
            value * float(weight)
            for value, weight in zip(
                _scaled_trend_features(), self.classifier.coefficients.toArray()
            )
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.classifier.intercept))))


def _quantize(degrees: Column) -> Column:
    return F.rint(
        _STEPS_PER_E_FOLD
        * F.asinh(degrees / (_MIN_QUANTIZATION_STEP * _STEPS_PER_E_FOLD))
    ).cast("tinyint")


def _dequantize(bin_index: Column) -> Column:
    return (
        _MIN_QUANTIZATION_STEP
        * _STEPS_PER_E_FOLD
        * F.sinh(bin_index / _STEPS_PER_E_FOLD)
    )


def _scaled_trend_features() -> list[Column]:
    """Apply softsign to each trend at several scales, so a linear model can rank a moderate rise above a sharp one."""
    trends = [_dequantize(F.col(name)) for name in TREND_FEATURES]
    return [trend / (F.abs(trend) + scale) for trend in trends for scale in _SCALES]
