"""Regression trees over binned features, grown level by level from aggregated histograms.

Each histogram cell is a complex number with the residual sum as its real part and the row count
as its imaginary part, so one addition updates both.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

# Sentinel threshold for an unsplit node: no bin exceeds it, so all rows go left.
NO_SPLIT = 255

# Gains this small are treated as floating-point noise.
EPSILON = 1e-9

# Vectorised comparisons of byte columns are faster than per-row lookups when a level has few nodes.
MAX_COMPARED_NODES, MIN_ROWS_PER_NODE = 32, 512

# With at least this many rows, it is worth indexing only the node combinations that occur. Each
# feature's joint histogram should fit in the CPU cache and have far fewer cells than there are rows.
MANY_ROWS = 20_000
MAX_JOINT_CELLS = 1 << 16
ROWS_PER_CELL = 6


def bin_features(matrix: np.ndarray, cuts: list[list[float]]) -> np.ndarray:
    """Map each value to its bin index: the number of that feature's bin edges below the value."""
    return np.stack(
        [np.searchsorted(edges, row) for edges, row in zip(cuts, matrix)]
    ).astype(np.uint8)


def get_node_indices(
    codes: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Return the node each row reaches after the given splits, indexed from left to right.

    The splits must form complete levels in breadth-first order.
    """
    n_rows = codes.shape[1]
    nodes = np.zeros(n_rows, np.min_scalar_type(len(features) + 1))
    for depth in range(len(features).bit_length()):
        width = 2**depth
        level = slice(width - 1, 2 * width - 1)
        if width <= min(MAX_COMPARED_NODES, n_rows // MIN_ROWS_PER_NODE):
            goes_right = np.zeros(n_rows, bool)
            for node, (feature, threshold) in enumerate(
                zip(features[level], cuts[level])
            ):
                goes_right |= (codes[feature] > threshold) & (nodes == node)
        else:
            flat_indices = (features[level] * n_rows).take(nodes) + np.arange(n_rows)
            goes_right = codes.take(flat_indices) > cuts[level].take(nodes)
        nodes += nodes + goes_right.view(np.uint8)
    return nodes


def predict_tree(
    codes: np.ndarray, features: np.ndarray, cuts: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    return leaves.take(get_node_indices(codes, features, cuts))


def _histograms(
    codes: Sequence[np.ndarray],
    values: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Sum the rows' complex ``values`` by feature, node and bin."""
    hist = np.zeros((len(codes), n_nodes * n_bins), np.complex128)
    offsets = nodes * n_bins
    for feature_hist, feature_codes in zip(hist, codes):
        np.add.at(feature_hist, offsets + feature_codes, values)
    return hist.reshape(len(codes), n_nodes, n_bins)


class TreeLevel(NamedTuple):
    """Row-to-node assignments at a tree's deepest level. Out-of-bag rows are assigned ``n_nodes``."""

    columns: np.ndarray
    nodes: np.ndarray
    n_nodes: int


class _Joint(NamedTuple):
    """Levels sharing a joint histogram. Maps rows to combinations, and those to each level's nodes."""

    levels: list[TreeLevel]
    combinations: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, level: TreeLevel) -> "_Joint":
        return cls(
            [level], level.nodes.astype(np.intp), np.arange(level.n_nodes + 1)[None]
        )

    def including(self, level: TreeLevel) -> "_Joint":
        """Return a copy with ``level`` added, indexing only the combinations present in the data."""
        pair_ids = self.combinations * (level.n_nodes + 1) + level.nodes
        is_present = np.bincount(pair_ids) > 0
        prev_combinations, level_nodes = np.divmod(
            np.flatnonzero(is_present), level.n_nodes + 1
        )
        nodes = np.vstack([self.nodes[:, prev_combinations], level_nodes])
        return _Joint(
            [*self.levels, level], (is_present.cumsum() - 1).take(pair_ids), nodes
        )

    def histograms(
        self, codes: np.ndarray, values: np.ndarray, n_bins: int
    ) -> list[np.ndarray]:
        """Build each level's histogram. Binary columns are bit-packed and scanned together."""
        columns = np.unique([level.columns for level in self.levels])
        binary_cols = [col for col in columns if codes[col].max() <= 1]
        other_cols = [col for col in columns if col not in binary_cols]
        binary_groups = list(batched(binary_cols, n_bins.bit_length() - 1))
        scan_codes = [codes[col] for col in other_cols]
        scan_codes += [
            sum(codes[col] * 2**bit for bit, col in enumerate(group))
            for group in binary_groups
        ]
        joint_hist = _histograms(
            scan_codes, values, self.combinations, self.nodes.shape[1], n_bins
        )

        sizes = [level.n_nodes for level in self.levels]
        node_masks = [
            np.arange(size)[:, None] == nodes for size, nodes in zip(sizes, self.nodes)
        ]
        by_node = (np.vstack(node_masks, dtype=float) @ joint_hist.view(float)).view(
            complex
        )
        hist = np.zeros((len(codes), sum(sizes), n_bins), complex)
        hist[other_cols] = by_node[: len(other_cols)]
        for group, packed_hist in zip(binary_groups, by_node[len(other_cols) :]):
            for bit, col in enumerate(group):
                hist[col, :, :2] = packed_hist @ np.eye(2)[np.arange(n_bins) >> bit & 1]
        by_level = np.split(hist, np.cumsum(sizes)[:-1], axis=1)
        return [
            level_hist[level.columns]
            for level, level_hist in zip(self.levels, by_level)
        ]


def _combine_levels(levels: list[TreeLevel], max_combinations: int) -> list[_Joint]:
    groups = [_Joint.of(level) for level in levels[:1]]
    for level in levels[1:]:
        merged = groups[-1].including(level)
        if merged.nodes.shape[1] <= max_combinations:
            groups[-1] = merged
        else:
            groups.append(_Joint.of(level))
    return groups


def build_level_histograms(
    codes: np.ndarray, residuals: np.ndarray, levels: list[TreeLevel], n_bins: int
) -> Iterator[np.ndarray]:
    """Yield each level's histogram, indexed by column, node and bin.

    Multiple levels are aggregated in one scan, keyed by node combination, as long as that produces
    far fewer cells than rows. Consecutive trees have similar splits, so few combinations occur.
    """
    values, groups = residuals + 1j, [[]]
    if len(values) >= MANY_ROWS:
        for joint in _combine_levels(
            levels, min(MAX_JOINT_CELLS, len(values) // ROWS_PER_CELL) // n_bins
        ):
            yield from joint.histograms(codes, values, n_bins)
        return
    for level in levels:
        n_cells = n_bins * math.prod(
            member.n_nodes + 1 for member in (*groups[-1], level)
        )
        if n_cells > len(values) // 3:
            groups.append([])
        groups[-1].append(level)
    for group in filter(None, groups):
        shape = [level.n_nodes + 1 for level in group]
        axes = set(range(1, len(group) + 1))
        nodes = np.ravel_multi_index([level.nodes for level in group], shape)
        columns = np.unique([level.columns for level in group])
        joint_hist = _histograms(
            codes[columns], values, nodes, math.prod(shape), n_bins
        )
        for axis, level in enumerate(group, 1):
            hist = joint_hist.reshape(-1, *shape, n_bins).sum(tuple(axes - {axis}))
            yield hist[columns.searchsorted(level.columns), :-1]


@dataclass
class TreeBuilder:
    """Builds a tree level by level, splitting only on the features in ``columns``."""

    columns: np.ndarray
    l1: float
    l2: float

    def __post_init__(self):
        self.features = np.zeros(0, np.intp)
        self.cuts = np.zeros(0, np.uint8)
        self.gains = np.zeros(0)
        self._leaves = None

    @property
    def depth(self) -> int:
        return len(self.features).bit_length()

    def _shrunk(self, sums: np.ndarray) -> np.ndarray:
        return sums - np.clip(sums, -self.l1, self.l1) if self.l1 else sums

    def _score(self, stats: np.ndarray) -> np.ndarray:
        return np.square(self._shrunk(stats.real)) / (
            stats.imag + max(self.l2, EPSILON)
        )

    def grow(self, hist: np.ndarray) -> None:
        """Add a level, choosing the split that most reduces squared error at each leaf node."""
        left = hist.swapaxes(0, 1).cumsum(axis=2).reshape(hist.shape[1], -1)
        parent, nodes = left[:, -1], np.arange(len(left))
        right = parent[:, None] - left
        scores = (self._score(left) + self._score(right)) * (
            (left.imag > 0) & (right.imag > 0)
        )
        best_split = scores.argmax(axis=1)
        gains = scores[nodes, best_split] - self._score(parent)
        should_split = gains > EPSILON
        column, threshold = np.divmod(best_split, hist.shape[2])

        left_child = np.where(should_split, left[nodes, best_split], parent)
        self._leaves = np.stack([left_child, parent - left_child], axis=1).ravel()
        self.features = np.append(self.features, self.columns[column])
        self.cuts = np.append(
            self.cuts, np.where(should_split, threshold, NO_SPLIT).astype(np.uint8)
        )
        self.gains = np.append(self.gains, np.where(should_split, gains, 0))

    def leaf_values(self) -> np.ndarray:
        """Return regularised leaf values, fitted to the residuals used to grow the last level."""
        return self._shrunk(self._leaves.real) / np.maximum(
            self._leaves.imag + self.l2, 1
        )
