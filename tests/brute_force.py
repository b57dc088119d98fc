"""Brute-force reference implementations of the detector's calculations, used to verify the library."""

import math
import random

import numpy as np
import pandas as pd


def average_path_length(n_rows: int) -> float:
    if n_rows <= 2:
        return n_rows - 1
    return 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows


def compute_raw_scores(trees, sample_size: int, points) -> np.ndarray:
    """Score each point by traversing every tree, a list of ``[feature, threshold, left, right, size]`` nodes."""

    def path_length(nodes, point) -> float:
        depth, (feature, threshold, left, right, size) = 0, nodes[0]
        while feature >= 0:
            depth, (feature, threshold, left, right, size) = (
                depth + 1,
                nodes[left if point[feature] <= threshold else right],
            )
        return depth + average_path_length(size)

    mean_lengths = [
        np.mean([path_length(nodes, point) for nodes in trees])
        for point in np.asarray(points).tolist()
    ]
    return -np.exp2(-np.array(mean_lengths) / average_path_length(sample_size))


def build_isolation_trees(
    points: np.ndarray, n_trees: int = 100, sample_size: int = 256
) -> list[list]:
    """Build an isolation forest one node at a time, as in the original paper."""
    rng = random.Random(1)

    def build_subtree(nodes: list, rows: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(rows)])
        splittable_features = np.flatnonzero(np.ptp(rows, axis=0) > 1e-9).tolist()
        if splittable_features and 2**depth < sample_size:
            feature = rng.choice(splittable_features)
            threshold = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
            children = [
                build_subtree(
                    nodes, rows[(rows[:, feature] > threshold) == is_right], depth + 1
                )
                for is_right in (False, True)
            ]
            nodes[node_id][:4] = feature, threshold, *children
        return node_id

    trees = [[] for _ in range(n_trees)]
    for nodes in trees:
        build_subtree(nodes, points[rng.sample(range(len(points)), sample_size)], 0)
    return trees


def forest_to_node_lists(forest) -> list[list]:
    """Convert a library forest to the node lists that :func:`compute_raw_scores` expects."""
    return [list(zip(*tree.values())) for tree in forest.to_arrow().to_pylist()]


def area_under_roc(is_positive: pd.Series, scores: pd.Series) -> float:
    """Return the fraction of (positive, negative) pairs in which the positive scores higher. Ties count as half."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
