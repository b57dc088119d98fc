"""Ordered window functions that stay parallel on skewed keys.

A plain ``Window.partitionBy(key)`` sorts each key in a single task, and adaptive query execution cannot
split it. This module samples the input to find skewed keys, splits them into similarly sized slices and
evaluates windows per slice. Slice boundaries use all sort columns, so even rows with identical timestamps
can be split. Boundaries affect only partitioning, never the results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from emberline.functions.times import MICROSECOND_FORMAT
from emberline.operators.joins import join_null_safe
from emberline.session import get_shuffle_parallelism, task_rows

# Caps the size of the sample, the collected boundaries and the broadcast totals, regardless of input size.
MAX_CUTS = 16_384

# A task sorts about this many readings in a few hundred MB. Above this, adding tasks is cheaper than spilling.
MAX_SORTED_ROWS = 1_500_000

_SLICES_PER_TASK = 8
_SAMPLED_PER_SLICE = 32
_NUMBER = "_slice_number"
_SLICE = "_slice"
_BORROWED = "_borrowed"


class Fold(NamedTuple):
    """A cumulative ``F.sum``, ``F.max`` or ``F.min`` of ``value``, computed in reverse order if ``backward``."""

    aggregate: Callable[[Column], Column]
    value: Column
    backward: bool = False

    def combine(self, first: Column, second: Column) -> Column:
        """Merge two partial aggregates. Either may be null."""
        if self.aggregate is F.sum:
            return F.coalesce(first + second, first, second)
        return {F.max: F.greatest, F.min: F.least}[self.aggregate](first, second)


class _SliceBoundary(NamedTuple):
    """The start of a slice (``at``) and of its overlap (``lead_in``), as JSON objects of key and order columns."""

    key_hash: int
    at: str
    lead_in: str


def get_last_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows per key. Spark applies the limit before the shuffle, which avoids skew."""
    row_number = F.row_number().over(_window(key, order, backward=True))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def get_sort_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for sorting ``n_rows``, exceeding the shuffle parallelism only to avoid spills."""
    cores = spark.sparkContext.defaultParallelism
    waves = max(math.ceil(n_rows / (cores * _SLICES_PER_TASK * task_rows(spark))), 1)
    return min(waves * cores, _partition_count_for_rows(spark, n_rows))


@dataclass(frozen=True, eq=False)
class Series:
    """Rows partitioned by ``key`` and sorted by ``order``, nulls first. ``order`` must be unique within each key.

    The input is counted and sampled before sorting, so it must be deterministic and should be
    cheap to recompute. Pass ``n_rows`` (exact or an upper bound) to avoid the count.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    n_rows: int | None = None

    def look_back(
        self, depth: int, lags: Mapping[str, Column], copies_agree_in: int = 0
    ) -> DataFrame:
        """Add ``lags``: window functions, passed without ``over``, that look back at most ``depth`` rows.

        Each slice also receives overlap rows, starting ``depth`` sampled rows before its boundary. The sample is
        a subset of the input, so the overlap is always long enough and one scan and one shuffle suffice.
        No rows are copied from the next slice, so a ``lead`` may be null even if the key has more rows.

        If ``copies_agree_in`` is set, rows that match on the key and that many leading order columns are
        treated as duplicates and numbered in ``copy_no``.
        """
        boundaries = self._find_cuts(lead_in=depth)
        if boundaries:
            bucketed = self._count_marks_passed(
                self.rows,
                boundaries,
                [point for b in boundaries for point in (b.lead_in, b.at)],
            )
            # Rows in an overlap have an odd split point count and are replicated to both slices.
            slice_numbers = F.posexplode(
                F.sequence(
                    F.shiftright(_NUMBER, 1), F.shiftright(F.col(_NUMBER) + 1, 1)
                )
            )
            numbered = bucketed.select(
                *self.rows.columns, slice_numbers.alias(_BORROWED, _NUMBER)
            )
        else:
            numbered = self.rows.withColumns({_NUMBER: F.lit(0), _BORROWED: F.lit(0)})
        slice_window = _window([_SLICE, *self.key], self.order)
        lag_cols = {name: lag.over(slice_window) for name, lag in lags.items()}
        lagged = self._deal_slices(numbered, boundaries).withColumns(lag_cols)
        without_overlap = lagged.filter(F.col(_BORROWED) == 0)
        if copies_agree_in:
            without_overlap = self._number_copies(
                without_overlap, boundaries, copies_agree_in
            )
        return without_overlap.drop(_SLICE, _NUMBER, _BORROWED)

    def running(self, aggs: Mapping[str, Fold]) -> DataFrame:
        """Add running aggregates that include the current row and ignore nulls.

        Each slice is combined with the totals of the preceding slices, which take at most two rows per boundary.
        """
        boundaries = self._find_cuts()
        partial_cols = _running_aggregate_columns(
            aggs, [_SLICE, *self.key], self.order, last=Window.currentRow
        )
        partials = (
            self._deal_slices(self._numbered(self.rows, boundaries), boundaries)
            .withColumns(partial_cols)
            .drop(_SLICE)
        )
        if not boundaries:
            return partials.drop(_NUMBER)
        slices = self._numbered(
            self.rows.filter(self._is_sliced(boundaries)), boundaries
        ).groupBy(*self.key, _NUMBER)
        totals = slices.agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
        )
        prefix_aggs = {
            f"_carried_{name}": agg._replace(value=F.col(name))
            for name, agg in aggs.items()
        }
        prefix_totals = totals.withColumns(
            _running_aggregate_columns(prefix_aggs, self.key, [_NUMBER], last=-1)
        ).drop(*aggs)
        combined_cols = {
            name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
            for name, agg in aggs.items()
        }
        joined = join_null_safe(
            partials, F.broadcast(prefix_totals), [*self.key, _NUMBER], "left"
        )
        return joined.withColumns(combined_cols).drop(_NUMBER, *prefix_aggs)

    def _number_copies(
        self, sliced: DataFrame, boundaries: Sequence[_SliceBoundary], n_columns: int
    ) -> DataFrame:
        """Number duplicates, reusing the existing sort. Only groups that span a slice boundary need an offset."""
        match_cols = [*self.key, *self.order[:n_columns]]
        row_number = (
            F.row_number()
            .over(_window([_SLICE, *match_cols], self.order[n_columns:]))
            .cast("long")
        )
        numbered = sliced.withColumn("copy_no", row_number)
        if not boundaries:
            return numbered
        boundary_keys = F.from_json(
            F.lit(f"[{','.join(b.at for b in boundaries)}]"),
            ArrayType(sliced.select(match_cols).schema),
        )
        skewed_rows = self._numbered(
            self.rows.filter(self._is_sliced(boundaries)), boundaries
        )
        counts = (
            skewed_rows.filter(F.get(boundary_keys, _NUMBER) == F.struct(*match_cols))
            .groupBy(*match_cols, _NUMBER)
            .count()
        )
        running_counts = counts.withColumn(
            "_earlier", F.sum("count").over(_window(match_cols, [_NUMBER]))
        ).drop("count")
        offsets = running_counts.withColumn(_NUMBER, F.col(_NUMBER) + 1)
        joined = join_null_safe(
            numbered, F.broadcast(offsets), [*match_cols, _NUMBER], "left"
        )
        return joined.withColumn(
            "copy_no", F.col("copy_no") + F.coalesce("_earlier", F.lit(0))
        ).drop("_earlier")

    @cached_property
    def _size(self) -> int:
        return self.rows.count() if self.n_rows is None else self.n_rows

    def _find_cuts(self, lead_in: int = 1) -> list[_SliceBoundary]:
        """Return sorted, evenly spaced slice boundaries per key, each with an overlap of ``lead_in`` sampled rows."""
        spark = self.rows.sparkSession
        max_slices = min(
            _SLICES_PER_TASK * _partition_count_for_rows(spark, self._size), MAX_CUTS
        )
        rows_per_slice = max(task_rows(spark), self._size // max_slices)
        if self._size <= rows_per_slice:
            return []
        stride = max(min(_SAMPLED_PER_SLICE * lead_in, rows_per_slice), lead_in + 1)
        sample = self.rows.select(*self.key, *self.order).sample(
            min(stride / rows_per_slice, 1.0), seed=0
        )
        position = F.to_json(
            F.struct(*sample.columns),
            {"timestampFormat": MICROSECOND_FORMAT, "timeZone": "UTC"},
        )
        key_window = _window(self.key, self.order)
        boundary_cols = {
            "at": position,
            "lead_in": F.lag(position, lead_in).over(key_window),
        }
        ranked = (
            sample.repartition(*self.key)
            .distinct()
            .withColumns(boundary_cols | {"_place": F.row_number().over(key_window)})
        )
        boundaries = (
            ranked.filter(F.col("_place") % stride == 0)
            .orderBy(*sample.columns)
            .limit(MAX_CUTS)
        )
        return [
            _SliceBoundary(*row)
            for row in boundaries.select(self._key_hash(), *boundary_cols).collect()
        ]

    def _numbered(
        self, rows: DataFrame, boundaries: Sequence[_SliceBoundary]
    ) -> DataFrame:
        if not boundaries:
            return rows.withColumn(_NUMBER, F.lit(0))
        return self._count_marks_passed(rows, boundaries, [b.at for b in boundaries])

    def _count_marks_passed(
        self,
        rows: DataFrame,
        boundaries: Sequence[_SliceBoundary],
        split_points: Sequence[str],
    ) -> DataFrame:
        """Count the sorted ``split_points`` at or before each row of a sliced key; other rows get 0.

        Uses a binary search with one projection per step, because a lambda would fall back from codegen.
        """
        array_type = ArrayType(rows.select(*self.key, *self.order).schema)
        index = F.col(_NUMBER)
        position = F.struct(*self.key, *self.order)
        rows = rows.withColumn(_NUMBER, F.when(self._is_sliced(boundaries), 0))
        for power in reversed(range(len(split_points).bit_length())):
            midpoints = F.from_json(
                F.lit(f"[{','.join(split_points[2**power - 1 :: 2 ** (power + 1)])}]"),
                array_type,
            )
            rows = rows.withColumn(
                _NUMBER,
                2 * index + F.when(F.get(midpoints, index) <= position, 1).otherwise(0),
            )
        return rows.fillna(0, [_NUMBER])

    def _deal_slices(
        self, numbered: DataFrame, boundaries: Sequence[_SliceBoundary]
    ) -> DataFrame:
        """Assign consecutive ids to each key's slices and partition them round-robin; hashing would cause skew.

        The id is also the first sort column, because Spark's eight-byte sort prefix is identical across sensor ids.
        """
        sliced = numbered.withColumn(
            _SLICE,
            F.shiftrightunsigned(self._key_hash(), 34).cast("int") + F.col(_NUMBER),
        )
        spark = self.rows.sparkSession
        n_partitions = get_sort_partition_count(spark, self._size)
        return (
            sliced.repartitionById(n_partitions, _SLICE)
            if boundaries or n_partitions > get_shuffle_parallelism(spark)
            else sliced
        )

    def _is_sliced(self, boundaries: Sequence[_SliceBoundary]) -> Column:
        return self._key_hash().isin(sorted({b.key_hash for b in boundaries}))

    def _key_hash(self) -> Column:
        return F.xxhash64(*self.key)


def _partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(
        get_shuffle_parallelism(spark),
        cores * math.ceil(n_rows / (cores * MAX_SORTED_ROWS)),
    )


def _window(
    partition_cols: Sequence[str], order: Sequence[str], backward: bool = False
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc if backward else F.asc, order)
    )


def _running_aggregate_columns(
    aggs: Mapping[str, Fold],
    partition_cols: Sequence[str],
    order: Sequence[str],
    last: int,
) -> dict[str, Column]:
    windows = {
        backward: _window(partition_cols, order, backward).rowsBetween(
            Window.unboundedPreceding, last
        )
        for backward in {agg.backward for agg in aggs.values()}
    }
    return {
        name: agg.aggregate(agg.value).over(windows[agg.backward])
        for name, agg in aggs.items()
    }
