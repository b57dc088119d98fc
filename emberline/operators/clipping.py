"""Sigma clipping: per-sensor mean and standard deviation after iterative outlier removal."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.features import SENSOR_KEY
from emberline.operators.joins import GROUP_SIZE, join_group_values
from emberline.session import get_shuffle_parallelism, task_rows
from emberline.sources.scratch import stage

CLIP_SIGMAS = 3
CLIP_TOLERANCE = 1e-9

_BUCKETS_PER_TASK = 8
_SCHEMA = "sensor_id string, n_readings bigint, n_kept bigint, n_rounds int, baseline_mean double, baseline_std double"


def compute_clipped_baselines(valid_df: DataFrame) -> DataFrame:
    """Compute per-sensor baselines by applying three-sigma clipping to the temperatures until convergence.

    Readings are first counted per distinct temperature. Sensors with few distinct values then run all
    iterations in one task; the rest are processed together, with one Spark aggregation per iteration.
    """
    histogram = stage(
        valid_df.groupBy(*SENSOR_KEY, "temperature").agg(F.count("*").alias("weight"))
    )
    group_sizes = histogram.groupBy(*SENSOR_KEY).agg(F.count("*").alias(GROUP_SIZE))
    n_values, max_group_size = (
        group_sizes.agg(F.sum(GROUP_SIZE), F.max(GROUP_SIZE)).fillna(0).first()
    )
    max_task_rows = task_rows(valid_df.sparkSession)
    n_buckets = max(
        n_values // max_task_rows,
        _BUCKETS_PER_TASK * get_shuffle_parallelism(valid_df.sparkSession),
    )
    if max_group_size <= max_task_rows:
        return _clip_by_bucket(histogram, n_buckets)
    with_sizes = join_group_values(histogram, group_sizes, SENSOR_KEY)
    is_oversized = F.col(GROUP_SIZE) > max_task_rows
    small_groups = with_sizes.filter(~is_oversized).drop(GROUP_SIZE)
    large_groups = stage(with_sizes.filter(is_oversized).drop(GROUP_SIZE))
    return _clip_by_bucket(small_groups, n_buckets).unionByName(
        _clip_distributed(large_groups)
    )


def _clip_by_bucket(histogram: DataFrame, n_buckets: int) -> DataFrame:
    """Clip sensors in hash buckets, since one Python UDF call per sensor would cost more than the clipping."""
    buckets = histogram.withColumn(
        "_bucket", F.pmod(F.xxhash64(*SENSOR_KEY), n_buckets)
    ).groupBy("_bucket")
    return buckets.applyInArrow(_clip_bucket, _SCHEMA)


def _clip_bucket(histogram: pa.Table) -> pa.Table:
    encoded_ids = (
        histogram["sensor_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
    )
    sensor_idx = encoded_ids.indices.to_numpy()
    values = histogram["temperature"].to_numpy()
    weights = histogram["weight"].to_numpy()
    n_readings = np.bincount(sensor_idx, weights)
    n_rounds = np.zeros(len(encoded_ids.dictionary), np.int32)
    while True:
        n_kept = np.bincount(sensor_idx, weights)
        mean = np.bincount(sensor_idx, weights * values) / n_kept
        # A second pass corrects the mean's rounding error, so constant values get a standard deviation of 0.
        mean += np.bincount(sensor_idx, weights * (values - mean[sensor_idx])) / n_kept
        distance = np.abs(values - mean[sensor_idx])
        std = np.sqrt(np.bincount(sensor_idx, weights * distance**2) / n_kept)
        is_inlier = distance <= CLIP_SIGMAS * std[sensor_idx] + CLIP_TOLERANCE
        if is_inlier.all():
            break
        n_rounds[np.unique(sensor_idx[~is_inlier])] += 1
        sensor_idx = sensor_idx[is_inlier]
        values = values[is_inlier]
        weights = weights[is_inlier]
    return pa.table(
        {
            "sensor_id": encoded_ids.dictionary,
            "n_readings": n_readings.astype(np.int64),
            "n_kept": n_kept.astype(np.int64),
            "n_rounds": n_rounds,
            "baseline_mean": mean,
            "baseline_std": std,
        }
    )


def _clip_distributed(histogram: DataFrame) -> DataFrame:
    """Clip using Spark aggregations. Inliers always form a range, so only its bounds are kept between iterations."""
    pending = histogram.groupBy(*SENSOR_KEY).agg(
        F.count("*").alias(GROUP_SIZE),
        F.sum("weight").alias("n_readings"),
        F.avg("temperature").alias("centre"),
        F.lit(-math.inf).alias("low"),
        F.lit(math.inf).alias("high"),
    )
    mean = F.col("baseline_mean")
    threshold = CLIP_SIGMAS * F.col("baseline_std") + CLIP_TOLERANCE
    has_converged = (F.col("least") >= mean - threshold) & (
        F.col("greatest") <= mean + threshold
    )
    results = []
    while not results or not pending.isEmpty():
        stats = stage(_compute_range_stats(histogram, pending))
        n_rounds = F.lit(len(results)).alias("n_rounds")
        converged = stats.filter(has_converged)
        results.append(
            converged.select(
                *SENSOR_KEY, "n_readings", "n_kept", n_rounds, mean, "baseline_std"
            )
        )
        pending = stats.filter(~has_converged).select(
            *SENSOR_KEY,
            GROUP_SIZE,
            "n_readings",
            mean.alias("centre"),
            F.greatest("least", mean - threshold).alias("low"),
            F.least("greatest", mean + threshold).alias("high"),
        )
    return reduce(DataFrame.unionByName, results)


def _compute_range_stats(histogram: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation within each sensor's range, centring sums for numerical stability."""
    temperature = F.col("temperature")
    weight = F.col("weight")
    inliers = join_group_values(histogram, ranges, SENSOR_KEY).filter(
        temperature.between(F.col("low"), F.col("high"))
    )
    offset = temperature - F.col("centre")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = F.greatest(
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset,
        F.lit(0.0),
    )
    return inliers.groupBy(*SENSOR_KEY, GROUP_SIZE, "n_readings", "centre").agg(
        F.sum(weight).alias("n_kept"),
        F.min(temperature).alias("least"),
        F.max(temperature).alias("greatest"),
        (F.col("centre") + mean_offset).alias("baseline_mean"),
        F.when(F.min(temperature) < F.max(temperature), F.sqrt(variance))
        .otherwise(0.0)
        .alias("baseline_std"),
    )
