"""Sensor timestamp parsing and formatting. Results are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark's text formats truncate timestamps to milliseconds unless they are given this pattern.
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = rf"\A *+\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}}+)?+{_UTC_OFFSET_PATTERN}?+)?+ *+\z"


def parse_time_text(text: Column) -> Column:
    """Parse a sensor timestamp: an ISO date with optional time, fractional seconds and UTC offset.

    The offset defaults to UTC. Malformed strings and invalid dates return null. The input is validated
    with a regex first because a plain cast would also accept fragments such as ``2025`` or ``12:00``.
    """
    trimmed = F.trim(text)
    with_offset = (
        F.when(
            F.length(trimmed) == len("yyyy-MM-dd"),
            F.concat(trimmed, F.lit("T00:00:00Z")),
        )
        .when(trimmed.rlike(_UTC_OFFSET_PATTERN + r"\z"), trimmed)
        .otherwise(F.concat(trimmed, F.lit("Z")))
    )
    # Catalyst constant-folds this condition, so UTC sessions avoid the cost of appending the offset.
    castable = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        with_offset
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), castable.try_cast("timestamp"))


def period_number(instant: Column, length: int) -> Column:
    """Return the timestamp's bucket index since the epoch, for buckets of ``length`` microseconds."""
    micros = F.unix_micros(instant)
    return F.call_function("div", micros - F.pmod(micros, F.lit(length)), F.lit(length))


def period_start(instant: Column, length: int) -> Column:
    """Floor the timestamp to the start of its bucket of ``length`` microseconds."""
    return F.timestamp_micros(period_number(instant, length) * length)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return micros_between(start, end) / SECOND


def _format_datetime(instant: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", period_number(instant, SECOND), epoch).cast(
        "string"
    )


def iso_text(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, with six fractional digits if the fraction is nonzero."""
    fraction = F.pmod(F.unix_micros(instant), F.lit(SECOND))
    suffix = F.when(
        fraction > 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    ).otherwise("")
    return F.concat(
        F.replace(_format_datetime(instant), F.lit(" "), F.lit("T")), suffix
    )


def compact_text(instant: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` for use in file names."""
    return F.translate(_format_datetime(instant), " -:", "_")


def parse_compact_text(text: Column) -> Column:
    """Parse the output of :func:`compact_text`. Malformed strings and invalid timestamps return null."""
    pattern = r"\A(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$1-$2-$3T$4:$5:$6Z").try_cast("timestamp"),
    )
