"""Message validation rules for the streaming pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.grading import ON_TIME_SECONDS, is_plausible
from emberline.functions.times import SECOND, micros_between


def time_rejection_reason() -> Column:
    """Return ``no_time``, ``late`` or ``early`` for a decoded message, or null if it is on time."""
    delay = micros_between("event_time", "received_at")
    tolerance = ON_TIME_SECONDS * SECOND
    return (
        F.when(delay.isNull(), "no_time")
        .when(delay > tolerance, "late")
        .when(delay < -tolerance, "early")
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a decoded message, or null if it is accepted."""
    return (
        F.when(~F.col("well_formed"), "malformed")
        .when(is_plausible(F.col("temperature")), time_rejection_reason())
        .otherwise("invalid")
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the messages that are on time and have a plausible temperature."""
    return decoded.filter(rejection_reason().isNull())
