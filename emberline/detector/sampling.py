"""Uniform per-tree sampling that computes one hash per row instead of one per row and tree.

Each tree first samples row *indices* independently and without replacement. Together the trees reference
at most ``n_estimators * max_samples`` distinct rows, which can be mapped to any random subset of that size.
The rows with the lowest hashes therefore form a small sample pool, and the rest are filtered out during the
scan. Samples depend only on the row ids and the seed, not on row order or partitioning.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.detector.model import DEFAULT_SETTINGS, ForestSettings
from emberline.operators.joins import GROUP_SIZE

SAMPLE_KEY = "_draw"

# Oversample by this many standard deviations, so the probability of an undersized pool is 1e-22.
_OVERSAMPLING_STDDEVS = 10

# Per-task memory limit for cached sample ranks.
_MAX_CACHE_BYTES = 48 << 20


def with_sample_key(
    df: DataFrame, id_cols: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Add a deterministic pseudorandom sort key. ``id_cols`` must uniquely identify each row."""
    return df.withColumn(SAMPLE_KEY, F.xxhash64(F.lit(settings.random_state), *id_cols))


def filter_sample_pool(keyed_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Keep the rows that any tree could sample. Requires the sample key and group size columns."""
    required_size = settings.n_estimators * settings.max_samples
    expected_size = required_size + _OVERSAMPLING_STDDEVS * (
        math.sqrt(required_size) + _OVERSAMPLING_STDDEVS
    )
    return keyed_df.filter(
        (F.col(SAMPLE_KEY) / 2.0**64 + 0.5) * F.col(GROUP_SIZE) <= expected_size
    )


def draw_sample_indices(
    pool: pa.Table,
    settings: ForestSettings,
    rng: np.random.Generator,
    rank_cache: dict | None = None,
) -> np.ndarray:
    """Return indices into one group's ``pool`` with shape (trees, rows). The full group is also a valid pool.

    Groups of the same size draw the same ranks. Calls with equal settings and identically seeded generators
    can share ``rank_cache``, which stores the ranks and the resulting generator state by group size.
    """
    n_rows = pool[GROUP_SIZE][0].as_py()
    rank_cache = {} if rank_cache is None else rank_cache
    if n_rows in rank_cache:
        ranks, rng.bit_generator.state = rank_cache[n_rows]
    else:
        ranks = _draw_sample_ranks(n_rows, settings, rng)
        if (len(rank_cache) + 1) * ranks.nbytes <= _MAX_CACHE_BYTES:
            rank_cache[n_rows] = ranks, rng.bit_generator.state
    return np.argsort(pool[SAMPLE_KEY].to_numpy()).take(ranks)


def get_tree_samples(
    df: DataFrame, id_col: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the row ids each tree samples when fitted on ``df``. ``slot`` is 1-based, in ascending id order."""

    def list_samples(pool: pa.Table) -> pa.Table:
        sample_indices = draw_sample_indices(
            pool, settings, np.random.default_rng(settings.random_state)
        )
        tree_no, slot = np.indices(sample_indices.shape, np.int32)
        ids = np.sort(pool[id_col].to_numpy()[sample_indices])
        return pa.table(
            {"tree_no": tree_no.ravel(), "slot": slot.ravel() + 1, id_col: ids.ravel()}
        )

    sized_df = df.select(id_col, F.lit(df.count()).alias(GROUP_SIZE))
    pool_df = filter_sample_pool(
        with_sample_key(sized_df, [id_col], settings), settings
    )
    return pool_df.groupBy(GROUP_SIZE).applyInArrow(
        list_samples, f"tree_no int, slot int, {id_col} bigint"
    )


def _draw_sample_ranks(
    n_rows: int, settings: ForestSettings, rng: np.random.Generator
) -> np.ndarray:
    """Sample row indices for each tree and return their dense ranks among all sampled indices."""
    sample_size = min(settings.max_samples, n_rows)
    indices = np.array(
        [
            rng.choice(n_rows, sample_size, replace=False)
            for _ in range(settings.n_estimators)
        ]
    )
    if n_rows <= indices.size:
        ranks = (np.cumsum(np.bincount(indices.ravel()) > 0) - 1).take(indices)
    else:
        ranks = np.unique(indices, return_inverse=True)[1].reshape(indices.shape)
    return ranks.astype(np.min_scalar_type(indices.size))
