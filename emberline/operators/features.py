"""Per-sensor features computed from each valid reading and the two preceding it."""

import datetime
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.reuse import evaluate_once
from emberline.operators.joins import join_null_safe
from emberline.operators.series import Series, get_last_rows
from emberline.sources.scratch import stage

# The detector's input features, in the order used by saved models.
FEATURES = (
    "temperature",
    "temp_change",
    "moving_avg_temp",
    "max_recent_temp",
    "min_recent_temp",
)
DERIVED_COLUMNS = ("prev_temp", *FEATURES[1:])

FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
DERIVED_SCHEMA = ", ".join(f"{name} double" for name in DERIVED_COLUMNS)

SENSOR_KEY = ("sensor_id",)
READING_ORDER = ("event_time", "reading_id")
SENSOR_DAY_KEY = (*SENSOR_KEY, "event_date")
LOOKBACK_ROWS = 2

_CONTENT_ORDER = ("event_time", "temperature")
_LAG_COLUMNS = {1: "prev_temp", 2: "_earlier_temp"}


def with_features(
    valid_df: DataFrame,
    order_cols: Sequence[str] = READING_ORDER,
    n_rows: int | None = None,
    also_previous: Sequence[str] = (),
) -> DataFrame:
    """Add the previous temperature, the change, and the mean, min and max of the last three readings.

    The window is row-based, so the preceding readings may be any age. ``order_cols`` must uniquely order
    each sensor's readings. Pass ``n_rows`` (exact or an upper bound) to skip counting the rows. For each
    column in ``also_previous``, the previous reading's value is added with the prefix ``prev_``.
    """
    lags = _temperature_lags() | {f"prev_{name}": F.lag(name) for name in also_previous}
    return _derive_features(
        Series(valid_df, SENSOR_KEY, order_cols, n_rows).look_back(LOOKBACK_ROWS, lags)
    )


def with_features_by_content(
    valid_df: DataFrame, tie_breakers: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Like :func:`with_features`, for readings without ids. Orders by time and temperature and adds ``copy_no``."""
    series = Series(valid_df, SENSOR_KEY, [*_CONTENT_ORDER, *tie_breakers], n_rows)
    return _derive_features(
        series.look_back(
            LOOKBACK_ROWS, _temperature_lags(), copies_agree_in=len(_CONTENT_ORDER)
        )
    )


def with_copy_number(
    readings: DataFrame, tie_breakers: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Add only ``copy_no``, which numbers duplicate readings with the same sensor, time and temperature."""
    series = Series(readings, SENSOR_KEY, [*_CONTENT_ORDER, *tie_breakers], n_rows)
    return series.look_back(1, {}, copies_agree_in=len(_CONTENT_ORDER))


def is_complete() -> Column:
    """Return a condition that is true when no feature is null or NaN."""
    return reduce(and_, (F.isnotnull(name) & ~F.isnan(name) for name in FEATURES))


def filter_complete(features: DataFrame) -> DataFrame:
    """Keep rows with all detector features present. This drops each sensor's first reading, whose change is null."""
    return features.dropna(subset=list(FEATURES))


def compute_point_in_time_features(
    valid_df: DataFrame, load_dates: Sequence[datetime.date]
) -> DataFrame:
    """Compute features for the readings in ``load_dates`` (ascending), each as of its own load date.

    A reading only uses predecessors loaded on or before its load date. These are usually just the two
    preceding rows, so one sort covers all dates and only readings that follow a late arrival are recomputed.
    ``valid_df`` only needs the history that :func:`find_affected_days` selects for the new readings.
    """
    load_date = F.col("load_date")
    loaded = valid_df.select(
        *SENSOR_KEY, *READING_ORDER, "temperature", load_date
    ).filter(load_date <= load_dates[-1])
    date_lags = {
        f"_before_{offset}": F.lag(load_date, offset) for offset in _LAG_COLUMNS
    }
    date_leads = {
        f"_after_{offset}": F.lead(load_date, offset) for offset in _LAG_COLUMNS
    }
    lagged = Series(loaded, SENSOR_KEY, READING_ORDER).look_back(
        LOOKBACK_ROWS, _temperature_lags() | date_lags | date_leads
    )
    late_arrival_cols = {
        "_follows_late": F.greatest(load_date, *date_lags) > load_date,
        "_needed_until": F.greatest(
            load_date, *[F.coalesce(name, F.lit(load_dates[-1])) for name in date_leads]
        ),
    }
    lagged = stage(lagged.withColumns(late_arrival_cols).drop(*date_lags, *date_leads))
    unaffected = lagged.filter(load_date.isin(*load_dates) & ~F.col("_follows_late"))
    return _derive_features(
        unaffected.unionByName(_recompute_lags_as_of_load(lagged, load_dates)).drop(
            *late_arrival_cols
        )
    )


def compute_incremental_features(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute features for ``incoming`` readings and for ``stored`` readings whose lookback now includes them.

    Both inputs have the same columns. ``stored`` only needs the days that :func:`find_affected_days` selects
    for the incoming readings.
    """
    combined = stage(
        stored.withColumn("_new", F.lit(False)).unionByName(
            incoming.withColumn("_new", F.lit(True))
        )
    )
    new_flag_lags = {f"_new_{offset}": F.lag("_new", offset) for offset in _LAG_COLUMNS}
    lagged = Series(combined, SENSOR_KEY, READING_ORDER).look_back(
        LOOKBACK_ROWS, _temperature_lags() | new_flag_lags
    )
    return _derive_features(
        lagged.filter(F.greatest("_new", *new_flag_lags)).drop("_new", *new_flag_lags)
    )


def find_affected_days(sensor_days: DataFrame, is_new: Column) -> DataFrame:
    """Return each sensor's days with a new reading, plus the two nearest days with readings on either side."""
    window = (
        Window.partitionBy(*SENSOR_KEY)
        .orderBy("event_date")
        .rowsBetween(-LOOKBACK_ROWS, LOOKBACK_ROWS)
    )
    days = sensor_days.groupBy(*SENSOR_DAY_KEY).agg(F.max(is_new).alias("_has_new"))
    return (
        days.withColumn("_affected", F.max("_has_new").over(window))
        .filter("_affected")
        .select(*SENSOR_DAY_KEY)
    )


def get_latest_features(valid_df: DataFrame, eligible: Column) -> DataFrame:
    """Return each sensor's latest ``eligible`` reading, with features computed over all valid readings.

    Avoids shuffling the full history. Only three eligible readings per sensor are shuffled, plus the
    ineligible ones, since the last two of those before the selected reading may be its predecessors.
    """
    sort_key = F.struct(*READING_ORDER)
    flagged = valid_df.withColumn(
        "_eligible", evaluate_once(F.coalesce(eligible, F.lit(False)))
    )
    recent = stage(
        get_last_rows(
            flagged.filter("_eligible"), SENSOR_KEY, READING_ORDER, LOOKBACK_ROWS + 1
        )
    )
    latest_keys = recent.groupBy(*SENSOR_KEY).agg(F.max(sort_key).alias("_chosen"))
    prior_ineligible = join_null_safe(
        flagged.filter(~F.col("_eligible")), latest_keys, SENSOR_KEY
    ).filter(sort_key < F.col("_chosen"))
    candidates = recent.unionByName(
        get_last_rows(
            prior_ineligible.drop("_chosen"), SENSOR_KEY, READING_ORDER, LOOKBACK_ROWS
        )
    )
    window = Window.partitionBy(*SENSOR_KEY).orderBy(*READING_ORDER)
    lagged = candidates.withColumns(
        {name: lag.over(window) for name, lag in _temperature_lags().items()}
    )
    return _derive_features(
        get_last_rows(lagged, SENSOR_KEY, READING_ORDER, 1).drop("_eligible")
    )


def _recompute_lags_as_of_load(
    readings: DataFrame, load_dates: Sequence[datetime.date]
) -> DataFrame:
    """Recompute lags for readings that follow a late arrival, as of their own load date.

    Their predecessors at that time were either other such readings or readings followed by a later load.
    Each is replicated into the snapshot of every date up to that load, after which its successors supersede it.
    """
    load_date = F.col("load_date")
    follows_late = F.col("_follows_late")
    needed_until = F.col("_needed_until")
    snapshot_dates = F.filter(
        F.lit(list(load_dates)), lambda day: day.between(load_date, needed_until)
    )
    snapshots = readings.filter(follows_late | (needed_until > load_date)).withColumn(
        "_seen_on", F.explode(snapshot_dates)
    )
    series = Series(
        snapshots.drop(*_LAG_COLUMNS.values()), [*SENSOR_KEY, "_seen_on"], READING_ORDER
    )
    lagged = series.look_back(LOOKBACK_ROWS, _temperature_lags())
    return lagged.filter(follows_late & (F.col("_seen_on") == load_date)).drop(
        "_seen_on"
    )


def _temperature_lags() -> dict[str, Column]:
    return {name: F.lag("temperature", offset) for offset, name in _LAG_COLUMNS.items()}


def _derive_features(lagged: DataFrame) -> DataFrame:
    """Derive features from the two lag columns, which is cheaper than three sliding window aggregates."""
    current = F.col("temperature")
    lag_1 = F.col(_LAG_COLUMNS[1])
    lag_2 = F.col(_LAG_COLUMNS[2])
    return lagged.withColumns(
        {
            "temp_change": current - lag_1,
            "moving_avg_temp": F.coalesce(
                (lag_2 + lag_1 + current) / 3, (lag_1 + current) / 2, current
            ),
            "max_recent_temp": F.greatest(lag_2, lag_1, current),
            "min_recent_temp": F.least(lag_2, lag_1, current),
        }
    ).drop(_LAG_COLUMNS[2])
