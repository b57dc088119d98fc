"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module first uses
a mergeable sketch to bound each quantile, then counts individual values only within those bounds.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.joins import GROUP_SIZE, join_group_values
from emberline.operators.series import Fold, Series
from emberline.session import run_concurrently, get_shuffle_parallelism, task_rows
from emberline.sources.scratch import stage

_SKETCH_ACCURACY = 2_000
_MARGIN = 2 / _SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Sequence[float],
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Return the ``quantile`` and ``group_size`` of the non-null values for each group and ``fraction``.

    The quantile is linearly interpolated at position ``fraction * (n - 1)`` of the sorted values.
    Groups with only nulls are omitted. ``df`` is scanned several times and should be materialised.
    Pass ``n_rows`` (exact or an upper bound) to avoid a count.
    """
    key = list(by) or ["_all"]
    values = (
        df.withColumn("_all", F.lit(0))
        .select(*key, F.col(value_col).alias("_value"))
        .dropna(subset="_value")
    )
    quantile_key = [*key, GROUP_SIZE, "fraction"]
    count_values = values.count if n_rows is None else lambda: n_rows
    bins, n_values = run_concurrently(
        df.sparkSession,
        partial(_build_quantile_bins, values, key, fractions),
        count_values,
    )
    max_bins = math.ceil(n_values * 3 * _MARGIN * len(fractions))
    if max_bins > task_rows(df.sparkSession):
        bins = stage(bins)
    ranked = Series(bins, quantile_key, ["_least"], max_bins).running(
        {"_through": Fold(F.sum, F.col("_count"))}
    )
    position = F.col("fraction") * (F.col(GROUP_SIZE) - 1)
    bounds = ranked.groupBy(quantile_key).agg(
        F.max(_value_at_rank(F.floor(position))).alias("_lower"),
        F.max(_value_at_rank(F.ceil(position))).alias("_upper"),
    )
    quantile = F.col("_lower") + (F.col("_upper") - F.col("_lower")) * (
        position - F.floor(position)
    )
    return bounds.select(*by, "fraction", quantile.alias("quantile"), GROUP_SIZE)


def overall_quantiles(
    df: DataFrame, value_col: str, fractions: Sequence[float], n_rows: int | None = None
) -> list[float | None]:
    """Return a column's exact quantiles in ``fractions`` order; each is ``None`` if there are no non-null values."""
    quantiles = dict(
        exact_quantiles(df, value_col, fractions, n_rows=n_rows)
        .select("fraction", "quantile")
        .collect()
    )
    return [quantiles.get(fraction) for fraction in fractions]


def _build_quantile_bins(
    values: DataFrame, key: list[str], fractions: Sequence[float]
) -> DataFrame:
    """Build one bin per distinct value within each quantile's bounds, plus underflow and overflow bins."""
    fractions = sorted(set(map(float, fractions)))
    edges = [
        edge
        for fraction in fractions
        for edge in (max(fraction - _MARGIN, 0.0), min(fraction + _MARGIN, 1.0))
    ]
    # One task merges a group's sketches, so coalesce to make their number scale with parallelism, not input size.
    sketches = (
        values.coalesce(get_shuffle_parallelism(values.sparkSession))
        .groupBy(key)
        .agg(
            F.count("*").alias(GROUP_SIZE),
            F.percentile_approx("_value", edges, _SKETCH_ACCURACY).alias("_edges"),
        )
    )
    with_bounds = join_group_values(values, sketches, key)
    exploded = with_bounds.select(
        "*", F.posexplode(F.lit(fractions)).alias("_no", "fraction")
    )
    value = F.col("_value")
    low = F.get("_edges", 2 * F.col("_no"))
    high = F.get("_edges", 2 * F.col("_no") + 1)
    bin_key = (
        F.when(value < low, -math.inf).when(value > high, math.inf).otherwise(value)
    )
    return exploded.groupBy(*key, GROUP_SIZE, "fraction", bin_key.alias("_cell")).agg(
        F.count("*").alias("_count"),
        F.min(value).alias("_least"),
        F.max(value).alias("_greatest"),
    )


def _value_at_rank(rank: Column) -> Column:
    """Return the value at a zero-based rank, or null if the rank is outside this bin.

    The sketch's error bound makes the error branch unreachable.
    """
    first_rank = F.col("_through") - F.col("_count")
    last_rank = F.col("_through") - 1
    return (
        F.when(~rank.between(first_rank, last_rank), None)
        .when(
            (rank == first_rank) | (F.col("_least") == F.col("_greatest")),
            F.col("_least"),
        )
        .when(rank == last_rank, F.col("_greatest"))
        .otherwise(F.raise_error("A quantile fell outside its bracket."))
    )
