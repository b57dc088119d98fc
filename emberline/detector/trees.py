"""The two array kernels that tasks run: growing trees on their samples, and scoring a batch of rows."""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

LEAF = -1
EULER_GAMMA = 0.5772156649

# Values closer than this, relative to their size, differ only by floating-point rounding.
ROUNDING_NOISE = 1e-12

_TREES_PER_INDEX = 100
_ROWS_PER_BATCH = 512
_WORD_BITS = 64

# For fewer rows than this, building the leaf index takes longer than it does to score them.
_MIN_ROWS_FOR_INDEX = 8_192
_ROWS_PER_BITSET = 1_024


class Forest(NamedTuple):
    """The nodes of all trees, one tree after another. Children are numbered within their tree."""

    offsets: np.ndarray
    split_feature: np.ndarray
    split_value: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    node_size: np.ndarray

    @classmethod
    def from_arrow(cls, trees: pa.Table) -> Self:
        """From a table with one row per tree and one list per node attribute."""
        lists = [trees[name].combine_chunks() for name in cls._fields[1:]]
        offsets = np.concatenate([[0], np.cumsum(lists[0].value_lengths().to_numpy())])
        return cls(offsets, *[column.flatten().to_numpy() for column in lists])

    def to_arrow(self) -> pa.Table:
        """The inverse of :meth:`from_arrow`."""
        offsets = pa.array(self.offsets, pa.int32())
        return pa.table(
            {
                name: pa.ListArray.from_arrays(offsets, getattr(self, name))
                for name in self._fields[1:]
            }
        )

    @property
    def n_trees(self) -> int:
        return len(self.offsets) - 1

    def part(self, first_tree: int, n_trees: int) -> Self:
        """Up to ``n_trees`` consecutive trees as a forest of their own."""
        offsets = self.offsets[first_tree : first_tree + n_trees + 1]
        return Forest(
            offsets - offsets[0],
            *[column[offsets[0] : offsets[-1]] for column in self[1:]],
        )


def expected_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """How many more cuts it takes, on average, to isolate one of ``n_rows`` rows."""
    n = np.maximum(n_rows, 3)
    return np.where(
        n_rows <= 2, n_rows - 1.0, 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    )


def grow_forest(
    points: np.ndarray, samples: np.ndarray, random: np.random.Generator
) -> Forest:
    """Grow one tree per sample, all of them a level at a time.

    ``points`` is features x rows, and ``samples`` lists the row numbers of each tree. ``rows`` below holds
    the rows of all nodes of one level, node after node, and ``size`` how many each node has.
    """
    n_trees, sample_size = samples.shape
    depth_limit = math.ceil(math.log2(sample_size))
    rows = samples.ravel()
    tree = np.arange(n_trees)
    size = np.full(n_trees, sample_size)
    levels, n_nodes = [], 0
    while len(size) and len(levels) < depth_limit:
        feature, values, low, high = _sample_split_features(points, rows, size, random)
        splits = _is_non_constant(low, high)
        share = random.random(len(size))
        cut = np.minimum(
            np.maximum(low * (1 - share) + high * share, low), np.nextafter(high, low)
        )
        n_nodes += len(size)
        left = n_nodes + splits.cumsum() - 1
        levels.append(
            (tree, splits, feature, cut, left, left + np.count_nonzero(splits), size)
        )

        # The next level lists all left children and then all right ones, which keeps a node's rows adjacent.
        # No value lies on either side of NaN, so the rows of leaves drop out.
        cuts = np.where(splits, cut, np.nan).repeat(size)
        (to_left,), (to_right,), (parents,) = (
            (values <= cuts).nonzero(),
            (values > cuts).nonzero(),
            splits.nonzero(),
        )
        rows = rows[np.concatenate([to_left, to_right])]
        n_right = to_right.searchsorted(size.cumsum()[parents])
        n_right[1:] = n_right[1:] - n_right[:-1]
        tree = np.concatenate([tree[parents]] * 2)
        size = np.concatenate([size[parents] - n_right, n_right])
    unused = np.zeros_like(size)
    levels.append(
        (tree, np.zeros(len(size), bool), unused, unused, unused, unused, size)
    )
    return _group_nodes_by_tree(*map(np.concatenate, zip(*levels)))


def _sample_split_features(
    points: np.ndarray, rows: np.ndarray, size: np.ndarray, random: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """A random varying feature per node, if it has one; that feature's value per row; and its extremes per node.

    The first draw nearly always varies, so all features are measured only for the nodes where it does not.
    """
    feature = random.integers(len(points), size=len(size))
    values = points.ravel()[(feature * points.shape[1]).repeat(size) + rows]
    low, high = _segment_min_max(values, size)
    if (again := (size > 1) & ~_is_non_constant(low, high)).any():
        places = np.flatnonzero(again.repeat(size))
        sizes = size[again]
        measured = points.take(rows[places], axis=1)
        lows, highs = _segment_min_max(measured, sizes)
        other = np.where(
            _is_non_constant(lows, highs), random.random(lows.shape), -1
        ).argmax(axis=0)
        chosen = other, np.arange(len(other))
        feature[again], low[again], high[again] = other, lows[chosen], highs[chosen]
        values[places] = measured[other.repeat(sizes), np.arange(len(places))]
    return feature, values, low, high


def _segment_min_max(
    values: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = size.cumsum() - size
    return np.minimum.reduceat(values, starts, axis=-1), np.maximum.reduceat(
        values, starts, axis=-1
    )


def _is_non_constant(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return high > low + ROUNDING_NOISE * np.maximum(np.abs(low), 1)


def _group_nodes_by_tree(tree, splits, feature, cut, left, right, size) -> Forest:
    """Regroup nodes that are numbered level by level across the forest."""
    order = np.argsort(tree.astype(np.min_scalar_type(tree.max())), kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(tree))])
    number = np.empty_like(order)
    number[order] = np.arange(len(order)) - offsets[tree[order]]
    feature, left, right = (
        np.where(splits, column, LEAF)[order].astype(np.int32)
        for column in (
            feature,
            number.take(left, mode="clip"),
            number.take(right, mode="clip"),
        )
    )
    return Forest(
        offsets,
        feature,
        np.where(splits, cut, 0.0)[order],
        left,
        right,
        size[order].astype(np.int32),
    )


class Scorer:
    """Raw scores between -1 and 0 for points given as features x rows; lower is more anomalous.

    With a forest from :func:`grow_forest`, ``n_rows`` may tell how many rows will be scored. A few need no index.
    """

    def __init__(self, forest: Forest, sample_size: int, n_rows: float = math.inf):
        finder = _BitsetTraversal if n_rows < _MIN_ROWS_FOR_INDEX else _LeafIndex
        firsts = range(0, forest.n_trees, _TREES_PER_INDEX)
        self._finders = [
            finder(forest.part(first, _TREES_PER_INDEX)) for first in firsts
        ]
        self._usual_total = forest.n_trees * expected_path_length(sample_size)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        if self._usual_total == 0:
            return np.full(points.shape[1], -0.5)
        return -np.exp2(
            -sum(finder.total_path_length(points) for finder in self._finders)
            / self._usual_total
        )


def _assign_leaf_bits(tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place for each leaf, given the ascending ``tree`` of each. No two trees share a word."""
    bit = (np.arange(len(tree)) - np.searchsorted(tree, tree)) % _WORD_BITS
    return np.cumsum(bit == 0) - 1, bit


class _BitsetTraversal:
    """Sends rows down the trees as sets of bits, 64 rows to a word, which takes next to no preparation.

    A row's turns to the right spell the path to its leaf. Every possible path has a cell, so trees must be shallow.
    Lengths are added up in the order of :class:`_LeafIndex`, so both agree in every digit.
    """

    def __init__(self, forest: Forest):
        tree = np.repeat(np.arange(forest.n_trees), np.diff(forest.offsets))
        splits = forest.split_feature != LEAF
        depth = np.zeros_like(tree)
        path = np.zeros_like(tree)
        self._forest = forest
        self._levels = []
        nodes = forest.offsets[:-1]
        while len(splitting := np.flatnonzero(splits[nodes])):
            parents = nodes[splitting]
            trees = tree[parents]
            firsts = np.flatnonzero(np.concatenate([[True], trees[1:] != trees[:-1]]))
            root = forest.offsets[trees]
            left = root + forest.left_child[parents]
            right = root + forest.right_child[parents]
            path[left] = 2 * path[parents]
            path[right] = path[left] + 1
            self._levels.append((splitting, parents, firsts, trees[firsts]))
            nodes = np.stack([left, right], axis=1).ravel()
            depth[nodes] = len(self._levels)
        leaves = np.flatnonzero(~splits)
        word, bit = _assign_leaf_bits(tree[leaves])
        self._tree_of_word = tree[leaves[bit == 0]]
        self._lengths = np.zeros((word[-1] + 1, 1 << len(self._levels)))
        full_path = path[leaves] << (len(self._levels) - depth[leaves])
        self._lengths[word, full_path] = depth[leaves] + expected_path_length(
            forest.node_size[leaves]
        )

    def total_path_length(self, points: np.ndarray) -> np.ndarray:
        word_starts = np.arange(0, self._lengths.size, self._lengths.shape[1])
        total = np.empty(points.shape[1])
        for start in range(0, len(total), _ROWS_PER_BITSET):
            step = slice(start, start + _ROWS_PER_BITSET)
            paths = np.ascontiguousarray(
                self._paths(points[:, step])[self._tree_of_word].T
            )
            total[step] = self._lengths.ravel()[word_starts + paths].sum(axis=1)
        return total

    def _paths(self, points: np.ndarray) -> np.ndarray:
        """As trees x rows. Below its leaf, a path goes on to the left."""
        n_trees = self._forest.n_trees
        n_rows = points.shape[1]
        lowest, below_cut = self._sets_below_cuts(points)
        paths = np.zeros(
            (n_trees, n_rows), np.min_scalar_type(self._lengths.shape[1] - 1)
        )
        reached = lowest[-1:].repeat(n_trees, axis=0)
        for splitting, parents, firsts, trees in self._levels:
            reached = reached.take(splitting, axis=0)
            left = reached & lowest.take(below_cut[parents], axis=0)
            right = reached ^ left
            turned = np.zeros((n_trees, lowest.shape[1]), "<u8")
            turned[trees] = np.bitwise_or.reduceat(right, firsts)
            paths += paths + np.unpackbits(
                turned.view(np.uint8), axis=1, count=n_rows, bitorder="little"
            )
            reached = np.concatenate([left, right], axis=1).reshape(-1, lowest.shape[1])
        return paths

    def _sets_below_cuts(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sets of each feature's lowest 0, 1, 2, ... rows, and which of them each node sends to the left."""
        (n_features, n_rows), order = points.shape, points.argsort(axis=1)
        word, bit = np.divmod(order, _WORD_BITS)
        lowest = np.zeros(
            (n_features, n_rows + 1, math.ceil(n_rows / _WORD_BITS)), np.uint64
        )
        lowest[np.arange(n_features)[:, None], np.arange(1, n_rows + 1), word] = (
            1 << bit.astype(np.uint64)
        )
        np.bitwise_or.accumulate(lowest, axis=1, out=lowest)
        below_cut = np.zeros(len(self._forest.split_feature), np.intp)
        for feature, values in enumerate(np.take_along_axis(points, order, axis=1)):
            nodes = np.flatnonzero(self._forest.split_feature == feature)
            below_cut[nodes] = feature * (n_rows + 1) + values.searchsorted(
                self._forest.split_value[nodes], "right"
            )
        return lowest.reshape(-1, lowest.shape[2]), below_cut


class _LeafIndex:
    """Finds a row's leaves with bit masks instead of walking the trees (after Lucchese et al., 2015).

    Every leaf is a box and owns one bit. For each feature and each gap between its cuts, a mask marks
    the boxes that reach into the gap. Intersecting a row's masks leaves one bit per tree.
    """

    def __init__(self, forest: Forest):
        tree = np.repeat(np.arange(forest.n_trees), np.diff(forest.offsets))
        features = range(max(forest.split_feature.max(), 0) + 1)
        self._cuts = [
            np.unique(forest.split_value[forest.split_feature == feature])
            for feature in features
        ]
        first_gap, end_gap, depth = self._boxes(forest, tree)
        leaves = np.flatnonzero(
            (forest.split_feature == LEAF) & (first_gap < end_gap).all(axis=1)
        )
        word, bit = _assign_leaf_bits(tree[leaves])
        self._lengths = np.zeros((word[-1] + 1, _WORD_BITS + 1))
        self._lengths[word, bit] = depth[leaves] + expected_path_length(
            forest.node_size[leaves]
        )
        self._masks = []
        for feature, cuts in enumerate(self._cuts):
            toggles = np.zeros((len(cuts) + 2, len(self._lengths)), np.uint64)
            for gap in (first_gap, end_gap):
                cells = np.ravel_multi_index(
                    (gap[leaves, feature], word), toggles.shape
                )
                np.bitwise_xor.at(toggles.ravel(), cells, 1 << bit.astype(np.uint64))
            self._masks.append(np.bitwise_xor.accumulate(toggles, out=toggles))

    def _boxes(
        self, forest: Forest, tree: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each node's depth and, per feature, the half-open range of gaps that leads to it."""
        end_gap = np.tile([len(cuts) + 1 for cuts in self._cuts], (len(tree), 1))
        first_gap = np.zeros_like(end_gap)
        depth = np.zeros_like(tree)
        above_cut = np.zeros_like(tree)
        for feature, cuts in enumerate(self._cuts):
            nodes = forest.split_feature == feature
            above_cut[nodes] = np.searchsorted(cuts, forest.split_value[nodes]) + 1
        nodes = forest.offsets[:-1]
        while len(nodes := nodes[forest.split_feature[nodes] != LEAF]):
            root = forest.offsets[tree[nodes]]
            feature = forest.split_feature[nodes]
            left = root + forest.left_child[nodes]
            right = root + forest.right_child[nodes]
            for child in (left, right):
                first_gap[child], end_gap[child], depth[child] = (
                    first_gap[nodes],
                    end_gap[nodes],
                    depth[nodes] + 1,
                )
            end_gap[left, feature] = np.minimum(
                end_gap[left, feature], above_cut[nodes]
            )
            first_gap[right, feature] = np.maximum(
                first_gap[right, feature], above_cut[nodes]
            )
            nodes = np.concatenate([left, right])
        return first_gap, end_gap, depth

    def total_path_length(self, points: np.ndarray) -> np.ndarray:
        gaps = [
            np.searchsorted(cuts, values) for cuts, values in zip(self._cuts, points)
        ]
        word_starts = np.arange(0, self._lengths.size, _WORD_BITS + 1)
        total = np.empty(points.shape[1])
        for start in range(0, len(total), _ROWS_PER_BATCH):
            step = slice(start, start + _ROWS_PER_BATCH)
            reached = self._masks[0].take(gaps[0][step], axis=0)
            for masks, gap in zip(self._masks[1:], gaps[1:]):
                reached &= masks.take(gap[step], axis=0)
            # One less than a single bit has as many ones as the bit's position; an empty word gives 64.
            reached -= 1
            total[step] = self._lengths.take(
                word_starts + np.bitwise_count(reached)
            ).sum(axis=1)
        return total
