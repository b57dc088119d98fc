"""Tests for the NumPy sampling, tree-building and scoring kernels."""

import math
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.detector.model import DEFAULT_SETTINGS, ForestSettings
from emberline.detector.sampling import SAMPLE_KEY, draw_sample_indices
from emberline.detector.trees import LEAF, Forest, Scorer, grow_forest
from emberline.operators.joins import GROUP_SIZE
from tests import brute_force
from tests.archives import random_tree

seeds = st.integers(0, 2**32)
deterministic_settings = settings(
    deadline=None, max_examples=40, derandomize=True, database=None
)


def assert_valid_subtree(
    nodes, node_index: int, rows: np.ndarray, remaining_depth: int
) -> None:
    feature, threshold, left, right, size = nodes[node_index]
    assert size == len(rows) > 0
    assert (feature == LEAF) == (remaining_depth == 0 or not np.ptp(rows, axis=0).any())
    if feature != LEAF:
        assert_valid_subtree(
            nodes, left, rows[rows[:, feature] <= threshold], remaining_depth - 1
        )
        assert_valid_subtree(
            nodes, right, rows[rows[:, feature] > threshold], remaining_depth - 1
        )


@deterministic_settings
@given(
    seeds,
    st.integers(1, 256),
    st.lists(st.sampled_from([1, 2, 3, 1000]), min_size=1, max_size=5),
)
def test_each_tree_splits_its_sample_until_max_depth_or_constant_features(
    seed, sample_size, cardinalities
):
    rng = np.random.default_rng(seed)
    points = np.array(
        [rng.integers(cardinality, size=300) for cardinality in cardinalities], float
    )
    samples = np.array([rng.choice(300, sample_size, replace=False) for _ in range(4)])
    for nodes, sample in zip(
        brute_force.forest_to_node_lists(grow_forest(points, samples, rng)),
        samples,
        strict=True,
    ):
        assert_valid_subtree(
            nodes, 0, points.T[sample], math.ceil(math.log2(sample_size))
        )


def test_splits_are_sampled_uniformly_from_non_constant_features():
    points = np.array([[5.0, 5.0], [0.0, 1.0], [5.0, 5.0], [0.0, 1.0], [0.0, 1.0]])
    forest = grow_forest(points, np.tile([0, 1], (9000, 1)), np.random.default_rng(0))
    roots = forest.offsets[:-1]
    assert np.bincount(forest.split_feature[roots]) == pytest.approx(
        [0, 3000, 0, 3000, 3000], rel=0.06
    )
    assert np.histogram(forest.split_value[roots], 3, (0, 1))[0] == pytest.approx(
        [3000] * 3, rel=0.06
    )


@deterministic_settings
@given(seeds, st.sampled_from([1, 3, 130]), st.sampled_from([0.0, 0.1, 1.0]))
def test_scorer_matches_brute_force_tree_traversal(seed, n_trees, leaf_probability):
    rng = random.Random(seed)
    trees = [random_tree(rng, leaf_probability) for _ in range(n_trees)] + [
        [[LEAF, 0.0, LEAF, LEAF, 256]]
    ]
    table = pa.Table.from_pylist(
        [dict(zip(Forest._fields[1:], zip(*nodes))) for nodes in trees]
    )
    values = [node[1] for node in trees[0]] + [-math.inf, math.inf, -1.0, 1.0]
    points = np.array([rng.choices(values, k=5) for _ in range(40)])
    assert Scorer(Forest.from_arrow(table), 256)(points.T) == pytest.approx(
        brute_force.compute_raw_scores(trees, 256, points)
    )


def test_batch_scores_match_single_row_scores():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5, 1500))
    scorer = Scorer(grow_forest(points, rng.integers(1500, size=(100, 256)), rng), 256)
    assert scorer(points).tolist() == [scorer(point[:, None])[0] for point in points.T]


@deterministic_settings
@given(
    seeds,
    st.sampled_from([1, 2, 64, 65, 300, 2100]),
    st.sampled_from([1, 3, 1000]),
    st.sampled_from([256, 1024]),
)
def test_small_batches_score_identically_without_leaf_index(
    seed, n_rows, cardinality, max_samples
):
    rng = np.random.default_rng(seed)
    sample_size = min(n_rows, max_samples)
    points = rng.integers(cardinality, size=(5, n_rows)).astype(float)
    forest = grow_forest(points, rng.integers(n_rows, size=(103, sample_size)), rng)
    boundary_points = rng.choice(
        [*forest.split_value[:20], -math.inf, math.inf], size=(5, 30)
    )
    query_points = np.concatenate([points, boundary_points], axis=1)
    indexed_scores = Scorer(forest, sample_size)(query_points)
    with patch("emberline.detector.trees._LeafIndex", side_effect=AssertionError):
        assert (
            Scorer(forest, sample_size, query_points.shape[1])(query_points).tolist()
            == indexed_scores.tolist()
        )


@pytest.mark.parametrize("n_rows", [300, 70_000])
def test_equal_size_groups_reuse_cached_draw_but_sample_their_own_rows(n_rows):
    cache_by_size = {}
    for seed in range(2):
        sample_keys = np.random.default_rng(seed).permutation(n_rows)
        rng, reference_rng = np.random.default_rng(42), np.random.default_rng(42)
        sample_indices = draw_sample_indices(
            pa.table({GROUP_SIZE: [n_rows] * n_rows, SAMPLE_KEY: sample_keys}),
            DEFAULT_SETTINGS,
            rng,
            cache_by_size,
        )
        reference_indices = np.stack(
            [reference_rng.choice(n_rows, 256, replace=False) for _ in range(100)]
        )
        assert (
            sample_keys[sample_indices]
            == np.searchsorted(np.unique(reference_indices), reference_indices)
        ).all()
        assert rng.bit_generator.state == reference_rng.bit_generator.state
    assert list(cache_by_size) == [n_rows]


@pytest.mark.parametrize("n_rows", [1, 100, 1024])
def test_samples_are_drawn_independently_without_replacement(n_rows):
    pool = pa.table({GROUP_SIZE: [n_rows] * n_rows, SAMPLE_KEY: range(n_rows)})
    samples = [
        set(sample)
        for sample in draw_sample_indices(
            pool, DEFAULT_SETTINGS, np.random.default_rng(0)
        )
    ]
    sample_size = min(n_rows, 256)
    assert list(map(len, samples)) == [sample_size] * 100
    assert np.mean([len(samples[0] & other) for other in samples[1:]]) == pytest.approx(
        sample_size**2 / n_rows, rel=0.05
    )


@pytest.mark.parametrize(
    "setting", [{"n_estimators": 0}, {"contamination": 0.6}, {"max_samples": 10**6}]
)
def test_invalid_settings_raise_value_error(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        ForestSettings(**setting)
