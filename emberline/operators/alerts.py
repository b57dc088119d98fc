"""Summarize graded readings for monitoring: top alerts and alert counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.grading import ALERT_SEVERITIES, severity
from emberline.functions.numbers import percentage
from emberline.operators.readings import get_key_columns

TOP_ALERTS = 50


def get_top_alerts(alerts: DataFrame, limit: int = TOP_ALERTS) -> DataFrame:
    """Return the lowest-scoring alerts with an ``alert_rank``. Ties at nine decimals are broken by reading key."""
    order = [F.round("anomaly_score", 9), *map(F.col, get_key_columns(alerts))]
    return (
        alerts.orderBy(order)
        .limit(limit)
        .withColumn("alert_rank", F.row_number().over(Window.orderBy(order)))
    )


def alert_count_aggs(severities: Sequence[str] = ALERT_SEVERITIES) -> list[Column]:
    """Return aggregate expressions for the row, anomaly and per-severity counts, and the anomaly percentage."""
    n_scored = F.count("*")
    n_anomalies = F.count_if("is_ml_anomaly")
    return [
        n_scored.alias("n_scored"),
        n_anomalies.alias("n_anomalies"),
        *[
            F.count_if(F.col("severity") == level).alias(f"n_{level.lower()}")
            for level in severities
        ],
        percentage(n_anomalies, n_scored).alias("anomaly_pct"),
    ]


def worst_score_aggs() -> list[Column]:
    """Return aggregate expressions for the minimum score and its severity."""
    min_score = F.min("anomaly_score")
    return [min_score.alias("min_score"), severity(min_score).alias("worst_severity")]
