"""Time-based rather than row-based window features, comparable across sensors with different sampling rates.

A sliding ``RANGE`` frame re-aggregates the whole frame for every row. Instead, time is split into blocks
of one window length, so each window is a suffix of one block plus a prefix of the next. This takes two
running aggregates regardless of the sampling rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE, micros_between, period_number
from emberline.operators.features import READING_ORDER, SENSOR_KEY
from emberline.operators.series import Fold, Series
from emberline.sources.scratch import stage

ROLLING_WINDOW = 15 * MINUTE

# Row roles within a block, in their sort order for rows at the same offset.
_SAME_INSTANT, _READING, _BLOCK_BEFORE = _ROLES = range(3)


def with_time_based_features(
    valid_df: DataFrame, window_micros: int = ROLLING_WINDOW, n_rows: int | None = None
) -> DataFrame:
    """Add the change per minute and trailing window statistics, dropping readings without a timestamp.

    The window spans ``window_micros``, inclusive at both ends. The change is null if there is no previous
    reading or no time has elapsed. Pass ``n_rows`` (exact or an upper bound) to skip counting the readings.
    """
    with_rate = stage(_with_change_rate(valid_df, n_rows))
    role = F.col("_role")
    temperature = F.col("temperature")
    side_conditions = {
        "own": role == F.when(F.col("_tied"), _SAME_INSTANT).otherwise(_READING),
        "before": role == _BLOCK_BEFORE,
    }
    stat_specs = {
        "count": (F.sum, F.lit(1)),
        "sum": (F.sum, temperature),
        "max": (F.max, temperature),
        "min": (F.min, temperature),
    }
    running_aggs = {
        f"_{side}_{stat}": Fold(
            agg_func, F.when(condition, value), backward=side == "before"
        )
        for stat, (agg_func, value) in stat_specs.items()
        for side, condition in side_conditions.items()
    }

    def merge_partials(stat: str) -> Column:
        return running_aggs[f"_own_{stat}"].combine(
            F.col(f"_before_{stat}"), F.col(f"_own_{stat}")
        )

    blocks = Series(
        _expand_to_blocks(with_rate, window_micros),
        [*SENSOR_KEY, "_block"],
        ["_turn", "reading_id"],
        n_rows and 3 * n_rows,
    )
    aggregated = blocks.running(running_aggs).filter(role == _READING)
    return aggregated.select(
        *with_rate.drop("_tied").columns,
        merge_partials("count").alias("n_recent"),
        (merge_partials("sum") / merge_partials("count")).alias("moving_avg_temp"),
        merge_partials("max").alias("max_recent_temp"),
        merge_partials("min").alias("min_recent_temp"),
    )


def _with_change_rate(valid_df: DataFrame, n_rows: int | None) -> DataFrame:
    lags = {"_prev_temp": F.lag("temperature"), "_prev_time": F.lag("event_time")}
    lagged = (
        Series(valid_df, SENSOR_KEY, READING_ORDER, n_rows)
        .look_back(1, lags)
        .dropna(subset="event_time")
    )
    minutes = micros_between("_prev_time", "event_time") / MINUTE
    rate = F.try_divide(F.col("temperature") - F.col("_prev_temp"), minutes)
    return lagged.select(
        *valid_df.columns,
        rate.alias("change_per_minute"),
        minutes.eqNullSafe(0).alias("_tied"),
    )


def _expand_to_blocks(readings: DataFrame, window_micros: int) -> DataFrame:
    """Replicate each reading into its own block and the next.

    A reading with the same timestamp as its predecessor gets an extra copy that sorts before that predecessor.
    """
    roles = F.sequence(
        F.when(F.col("_tied"), _SAME_INSTANT).otherwise(_READING), F.lit(_BLOCK_BEFORE)
    )
    role = F.col("_role")
    return readings.withColumn("_role", F.explode(roles)).withColumns(
        {
            "_block": period_number(F.col("event_time"), window_micros)
            + (role == _BLOCK_BEFORE).cast("int"),
            "_turn": F.pmod(F.unix_micros("event_time"), F.lit(window_micros))
            * len(_ROLES)
            + role,
        }
    )
