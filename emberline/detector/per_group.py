"""Fit and apply one detector per group, for any number and size of groups, without collecting models to the driver."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.detector.model import DEFAULT_SETTINGS, ForestSettings
from emberline.detector.sampling import SAMPLE_KEY, with_sample_key
from emberline.detector.training import (
    fit_forest_from_pool,
    fit_trees,
    to_feature_array,
)
from emberline.detector.trees import Forest, Scorer
from emberline.operators.features import FEATURES, SENSOR_KEY
from emberline.operators.joins import GROUP_SIZE, join_group_values, join_null_safe
from emberline.operators.quantiles import exact_quantiles
from emberline.operators.readings import READING_ID
from emberline.operators.series import get_sort_partition_count
from emberline.session import task_rows
from emberline.sources.scratch import stage

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def score_per_sensor(
    features_df: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``own_model`` and ``anomaly_score`` to a materialised feature matrix.

    Sensors with at least ``settings.max_samples`` rows get their own model; all others share one.
    The rows of a sensor that fits in one task are shuffled once and counted in that task,
    regardless of the number of sensors.
    """
    spark = features_df.sparkSession
    group_size = F.col(GROUP_SIZE)
    has_own_model = group_size >= settings.max_samples
    is_hot_key = has_own_model & (group_size > task_rows(spark))
    sensor_counts_df = stage(
        features_df.groupBy(*SENSOR_KEY).agg(F.count("*").alias(GROUP_SIZE))
    )
    totals_df = sensor_counts_df.agg(
        F.sum(group_size),
        F.sum(F.when(~has_own_model, group_size)),
        F.max(F.when(is_hot_key, group_size)),
    )
    n_rows, n_shared, max_hot_key_rows = (total or 0 for total in totals_df.first())
    hot_keys_df = sensor_counts_df.filter(is_hot_key)
    output_cols = [*features_df.columns, "own_model", "anomaly_score"]

    # Set the partition count explicitly: fitting costs far more per byte than adaptive query execution assumes.
    non_skewed_df = join_null_safe(
        features_df, F.broadcast(hot_keys_df), SENSOR_KEY, "anti"
    ).repartition(get_sort_partition_count(spark, n_rows), *SENSOR_KEY)
    counted_df = non_skewed_df.withColumn(
        GROUP_SIZE, F.count("*").over(Window.partitionBy(*SENSOR_KEY))
    )
    small_scored_df = _score_small_groups(
        with_sample_key(counted_df.filter(has_own_model), READING_ID, settings),
        SENSOR_KEY,
        FEATURES,
        settings,
    )

    shared_df = join_null_safe(
        features_df, sensor_counts_df.filter(~has_own_model), SENSOR_KEY, "semi"
    ).withColumn(GROUP_SIZE, F.lit(n_shared))
    skewed_df = join_null_safe(features_df, F.broadcast(hot_keys_df), SENSOR_KEY)
    remaining_df = shared_df.withColumn("own_model", F.lit(False)).unionByName(
        skewed_df.withColumn("own_model", F.lit(True))
    )
    keyed_df = with_sample_key(
        remaining_df.withColumn(
            "_owner", F.when(F.col("own_model"), F.col("sensor_id"))
        ),
        READING_ID,
        settings,
    )
    remaining_scored_df = score_within_groups(
        keyed_df,
        ["own_model", "_owner"],
        FEATURES,
        settings,
        max(n_shared, max_hot_key_rows),
    )
    return (
        small_scored_df.withColumn("own_model", F.lit(True))
        .select(output_cols)
        .unionByName(remaining_scored_df.select(output_cols))
    )


def score_within_groups(
    keyed_df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    settings: ForestSettings,
    max_group_size: int,
) -> DataFrame:
    """Add ``anomaly_score`` to each row, using a forest and threshold fitted only on its group.

    Feature scaling is skipped: it would transform rows and split values equally, leaving scores unchanged.
    Small groups are fitted and scored in one task each, large ones across many tasks, with the same results.
    """
    max_task_rows = task_rows(keyed_df.sparkSession)
    scored_df = _score_small_groups(
        keyed_df.filter(F.col(GROUP_SIZE) <= max_task_rows),
        group_cols,
        feature_cols,
        settings,
    )
    if max_group_size <= max_task_rows:
        return scored_df
    return scored_df.unionByName(
        _score_large_groups(
            keyed_df.filter(F.col(GROUP_SIZE) > max_task_rows),
            group_cols,
            feature_cols,
            settings,
        )
    )


def _score_small_groups(
    keyed_df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Fit and score each group in one UDF call. Each task populates its own copy of the ``draws_by_size`` cache."""
    draws_by_size = {}

    def fit_and_score(table: pa.Table) -> pa.Table:
        raw_scores = _raw_scores(
            fit_forest_from_pool(table, feature_cols, settings, draws_by_size),
            table,
            feature_cols,
        )
        return _with_column(
            table,
            "anomaly_score",
            raw_scores - np.quantile(raw_scores, settings.contamination),
        )

    return keyed_df.groupBy(*group_cols).applyInArrow(
        fit_and_score, StructType([*keyed_df.schema]).add("anomaly_score", "double")
    )


def _score_large_groups(
    keyed_df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Score each group by salting it into shards and replicating its trees to every shard."""

    def score_shard(shard: pa.Table, trees: pa.Table) -> pa.Table:
        return _with_column(
            shard,
            "raw_score",
            _raw_scores(Forest.from_arrow(trees), shard, feature_cols),
        )

    sized_df = keyed_df.withColumn(
        "_n_shards", F.ceil(F.col(GROUP_SIZE) / task_rows(keyed_df.sparkSession))
    )
    salted_df = sized_df.withColumn("_shard", F.pmod(SAMPLE_KEY, "_n_shards"))
    trees_df = stage(
        fit_trees(sized_df, [*group_cols, "_n_shards"], feature_cols, settings)
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("_n_shards") - 1))
    replicated_trees_df = trees_df.repartition("split_value").withColumn(
        "_shard", shard_ids
    )
    cogrouped = salted_df.groupBy(*group_cols, "_shard").cogroup(
        replicated_trees_df.groupBy(*group_cols, "_shard")
    )
    raw_scores_df = stage(
        cogrouped.applyInArrow(
            score_shard, StructType([*salted_df.schema]).add("raw_score", "double")
        )
    )
    offsets_df = exact_quantiles(
        raw_scores_df, "raw_score", [settings.contamination], by=group_cols
    )
    joined_df = join_group_values(
        raw_scores_df.drop(GROUP_SIZE), offsets_df, group_cols
    )
    return joined_df.select(
        *keyed_df.columns,
        (F.col("raw_score") - F.col("quantile")).alias("anomaly_score")
    )


def _with_column(table: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    """Append a column and cast timestamps to UTC. Spark sends them in the session time zone but only accepts UTC back."""
    utc_fields = [
        field.with_type(_UTC_TIMESTAMP) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).append_column(name, pa.array(values))


def _raw_scores(
    forest: Forest, table: pa.Table, feature_cols: Sequence[str]
) -> np.ndarray:
    return Scorer(forest, forest.node_size[0], table.num_rows)(
        to_feature_array(table, feature_cols)
    )
