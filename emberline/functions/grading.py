"""Rules for validating a reading's temperature and classifying the severity of its anomaly score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive bounds for plausible temperatures, in degrees Celsius.
MIN_TEMPERATURE = 0.0
MAX_TEMPERATURE = 400.0

# A reading is on time if its broker timestamp is within this many seconds of its event time, in either direction.
ON_TIME_SECONDS = 600

# Anomaly scores below these thresholds are HIGH and MEDIUM respectively; other negative scores are LOW.
HIGH_SEVERITY_THRESHOLD = -0.2
MEDIUM_SEVERITY_THRESHOLD = -0.05

ALERT_SEVERITIES = ("HIGH", "MEDIUM", "LOW")
NO_ALERT = "OK"


def is_plausible(
    temperature: Column,
    lowest: float = MIN_TEMPERATURE,
    highest: float = MAX_TEMPERATURE,
) -> Column:
    """Check that the temperature is strictly in range (false for NaN, null for null). Supports Parquet pushdown."""
    return (temperature > lowest) & (temperature < highest)


def temperature_defect(temperature: Column) -> Column:
    """Return the validation failure reason (``missing``, ``too_low`` or ``too_high``), or null if valid."""
    return (
        F.when(temperature.isNull() | F.isnan(temperature), "missing")
        .when(temperature <= MIN_TEMPERATURE, "too_low")
        .when(temperature >= MAX_TEMPERATURE, "too_high")
    )


def is_anomaly(anomaly_score: Column) -> Column:
    """Check whether a score is anomalous. Scores are offset so that all anomalies, and no others, are negative."""
    return anomaly_score < 0


def severity(
    anomaly_score: Column,
    high_below: float = HIGH_SEVERITY_THRESHOLD,
    medium_below: float = MEDIUM_SEVERITY_THRESHOLD,
) -> Column:
    """Return the severity level of a score, or null if the score is null."""
    high, medium, low = ALERT_SEVERITIES
    return (
        F.when(anomaly_score < high_below, high)
        .when(anomaly_score < medium_below, medium)
        .when(is_anomaly(anomaly_score), low)
        .when(anomaly_score.isNotNull(), NO_ALERT)
    )


def prediction_columns(anomaly_score: Column) -> dict[str, Column]:
    """Return the anomaly score and its derived columns as a mapping for ``withColumns``."""
    anomalous = is_anomaly(anomaly_score)
    return {
        "anomaly_score": anomaly_score,
        "ml_prediction": F.when(anomalous, -1).when(~anomalous, 1),
        "is_ml_anomaly": anomalous,
        "severity": severity(anomaly_score),
    }
