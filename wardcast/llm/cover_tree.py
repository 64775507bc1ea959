"""Construction and dual-tree traversal of the lower cover tree levels, per block of unit vectors.

A node is a ball centred on one of its points. Its children form an epsilon-net of those points,
with epsilon the next power of two below its radius: every point is within epsilon of a child's
centre, and the centres are more than epsilon apart.
See Beygelzimer, Kakade and Langford, ICML 2006.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wardcast.llm.arrays import PAIRS_PER_BLOCK, ragged_indices, slices_by_weight

# Exceeds the rounding error of a distance. Bounds are widened by it to keep them conservative.
TOLERANCE = 1e-6
# With at least this many child pairs, one matrix product is faster than a dot product per pair.
_WIDE_NODE_THRESHOLD = 512
# In that matrix product, nodes below this size are cheaper to brute-force than to traverse.
_SMALL_NODE_THRESHOLD = 16
# Fraction of the dimensions used to prefilter leaves, and the number of leaves per batch.
_PROJECTION_FRACTION = 0.3
_SCREEN_BATCH_SIZE = 128

NodePairs = tuple[np.ndarray, np.ndarray]


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_epsilon_net(points: np.ndarray, epsilon: float) -> np.ndarray:
    """Return the index of a centre within ``epsilon`` of each point.

    Centres are more than ``epsilon`` apart.
    """
    centres = np.full(len(points), -1)
    for index, point in enumerate(points):
        if centres[index] < 0:
            remaining = centres[index:]
            remaining[
                (points[index:] @ point >= 1 - epsilon**2 / 2) & (remaining < 0)
            ] = centres[index] = index
    return centres


class Balls(NamedTuple):
    centres: np.ndarray
    radii: np.ndarray

    def within_reach(self, other: "Balls", max_distance: float) -> np.ndarray:
        """Return a pairwise mask of the balls that may have points within ``max_distance``.

        The bound on the centres' squared distance expands into three extra dot product terms.
        """

        def augment_centres(balls: Balls, direction: int) -> np.ndarray:
            padded_radii = balls.radii + max_distance / 2 + TOLERANCE
            bias_terms = [padded_radii**2 / 2, np.ones(len(padded_radii))][::direction]
            return np.column_stack([balls.centres, padded_radii, *bias_terms])

        return augment_centres(self, 1) @ augment_centres(other, -1).T >= 1


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0.

    Each node spans ``size`` points from offset ``start``, with its centre first. ``ids`` holds the
    point ids. A leaf contains one point and has itself as its only child.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        order = np.arange(len(ids))
        ranges = [(0, len(ids))]
        nodes = []
        for node, (start, size) in enumerate(ranges):
            if size == 1:
                nodes.append((start, size, 0.0, node, 1))
                continue
            members = order[start : start + size]
            node_points = points[members]
            radius = cosine_to_distance((node_points @ node_points[0]).min())
            centres = np.arange(size)
            if radius > TOLERANCE:
                centres = build_epsilon_net(
                    node_points, 2.0 ** math.floor(math.log2(radius - TOLERANCE / 2))
                )
            members[:] = members[np.argsort(centres, kind="stable")]
            child_sizes = np.unique(centres, return_counts=True)[1]
            nodes.append((start, size, radius, len(ranges), len(child_sizes)))
            ranges += zip(start + np.cumsum(child_sizes) - child_sizes, child_sizes)
        return cls(ids[order], points[order], *map(np.array, zip(*nodes)))

    def balls(self, nodes: np.ndarray) -> Balls:
        return Balls(self.points[self.start[nodes]], self.radius[nodes])

    def children(self, node: int) -> np.ndarray:
        return self.first_child[node] + np.arange(self.n_children[node])

    def branches_and_leaves(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the node's large children and the leaves under its small children."""
        children = self.children(node)
        leaves = np.flatnonzero(self.size == 1)
        leaf_by_point = np.empty(len(self.ids), np.intp)
        leaf_by_point[self.start[leaves]] = leaves
        is_small = self.size[children] < _SMALL_NODE_THRESHOLD
        child_idx, offsets = ragged_indices(self.size[children] * is_small)
        return (
            children[~is_small],
            leaf_by_point[self.start[children[child_idx]] + offsets],
        )

    def shadows(self, leaves: np.ndarray) -> np.ndarray:
        """Project points to their leading coordinates plus the residual norm, as float32.

        By the Cauchy-Schwarz inequality, the dot product of two projections is an upper bound on
        the cosine similarity of the original points.
        """
        prefix = self.points[
            self.start[leaves], : int(_PROJECTION_FRACTION * self.points.shape[1])
        ]
        residual_norm = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", prefix, prefix), 0)
        )
        return np.hstack([prefix, residual_norm[:, None]], dtype=np.float32)


def _screen_leaves(
    left: CoverTree,
    right: CoverTree,
    left_leaves: np.ndarray,
    right_leaves: np.ndarray,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep leaves whose projection is within ``max_distance`` of any on the other side."""
    left_proj = left.shadows(left_leaves)
    right_proj = right.shadows(right_leaves).T
    min_cosine = 1 - max_distance**2 / 2 - TOLERANCE * len(right_proj)
    left_mask = np.zeros(len(left_leaves), bool)
    right_mask = np.zeros(len(right_leaves), bool)
    for start in range(0, len(left_leaves), _SCREEN_BATCH_SIZE):
        batch = slice(start, start + _SCREEN_BATCH_SIZE)
        upper_bounds = left_proj[batch] @ right_proj
        left_mask[batch] = upper_bounds.max(1, initial=-1) >= min_cosine
        right_mask |= (upper_bounds[left_mask[batch]] >= min_cosine).any(0)
    return left_leaves[left_mask], right_leaves[right_mask]


def _candidate_node_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[NodePairs]:
    """Yield batches of left-right node pairs that may have points within ``max_distance``."""
    if not (len(left_nodes) and len(right_nodes)):
        return
    right_balls = right.balls(right_nodes)
    batch_size = max(_WIDE_NODE_THRESHOLD, _WIDE_NODE_THRESHOLD**2 // len(right_nodes))
    for left_batch in np.array_split(
        left_nodes, math.ceil(len(left_nodes) / batch_size)
    ):
        candidates = np.flatnonzero(
            left.balls(left_batch).within_reach(right_balls, max_distance)
        )
        for start in range(0, len(candidates), PAIRS_PER_BLOCK):
            i, j = np.divmod(
                candidates[start : start + PAIRS_PER_BLOCK], len(right_nodes)
            )
            yield left_batch[i], right_nodes[j]


def _child_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[NodePairs]:
    """Expand node pairs into batches of child pairs, pruning some beyond ``max_distance``.

    For pairs with high fan-out, small children are replaced by their leaves.
    """
    n_pairs = left.n_children[left_nodes] * right.n_children[right_nodes]
    for wide_idx in np.flatnonzero(n_pairs >= _WIDE_NODE_THRESHOLD):
        left_branches, left_leaves = left.branches_and_leaves(left_nodes[wide_idx])
        right_branches, right_leaves = right.branches_and_leaves(right_nodes[wide_idx])
        for left_batch, right_batch in (
            (left_branches, np.concatenate([right_branches, right_leaves])),
            (left_leaves, right_branches),
            _screen_leaves(left, right, left_leaves, right_leaves, max_distance),
        ):
            yield from _candidate_node_pairs(
                left, right, left_batch, right_batch, max_distance
            )
    n_pairs[n_pairs >= _WIDE_NODE_THRESHOLD] = 0
    for chunk in slices_by_weight(n_pairs, PAIRS_PER_BLOCK):
        pair_idx, offsets = ragged_indices(n_pairs[chunk])
        left_batch = left_nodes[chunk][pair_idx]
        right_batch = right_nodes[chunk][pair_idx]
        i, j = np.divmod(offsets, right.n_children[right_batch])
        yield left.first_child[left_batch] + i, right.first_child[right_batch] + j


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[NodePairs]:
    """Yield node pairs covering each point pair with cosine >= ``threshold`` exactly once.

    A node pair is pruned if its distance bounds show that no points can match, and is emitted
    without expansion if they show that all points match. Otherwise both sides descend a level.
    """
    max_distance = float(cosine_to_distance(threshold))

    def traverse(
        left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[NodePairs]:
        left_balls = left.balls(left_nodes)
        right_balls = right.balls(right_nodes)
        cosine = np.einsum("ij,ij->i", left_balls.centres, right_balls.centres)
        distance = cosine_to_distance(cosine)
        radius_sum = left_balls.radii + right_balls.radii + TOLERANCE
        is_leaf_pair = (left.size[left_nodes] == 1) & (right.size[right_nodes] == 1)
        is_linked = np.where(
            is_leaf_pair, cosine >= threshold, distance + radius_sum <= max_distance
        )
        yield left_nodes[is_linked], right_nodes[is_linked]
        should_expand = (
            ~is_leaf_pair & ~is_linked & (distance - radius_sum <= max_distance)
        )
        for children in _child_pairs(
            left,
            right,
            left_nodes[should_expand],
            right_nodes[should_expand],
            max_distance,
        ):
            yield from traverse(*children)

    return traverse(np.array([0]), np.array([0]))
