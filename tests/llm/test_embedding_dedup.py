import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    row_multiset,
    reference_components,
    records,
    with_clashing_columns,
)
from wardcast.llm.cover_tree import Balls, CoverTree, find_linked_nodes
from wardcast.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    _assign_bundles,
    find_embedding_duplicates,
)
from wardcast.session import create_small_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_clustered_vectors(seed: int, n_dims: int) -> np.ndarray:
    """Generate duplicates, a tight cluster, near-threshold clusters and scattered points."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=n_dims) + spread * rng.normal(size=(size, n_dims))
        for size, spread in ((40, 0), (200, 0.02), (60, 0.2), (60, 0.3), (140, 50))
    ]
    return rng.permutation(np.vstack(clusters))


def test_nodes_cover_their_points_with_halving_radii():
    tree = CoverTree.build(np.arange(500), unit(make_clustered_vectors(1, 5)))
    assert sorted(tree.ids) == list(range(500))
    for node in np.flatnonzero(tree.radius > 1e-5):
        node_points = tree.points[tree.start[node] :][: tree.size[node]]
        children = tree.children(node)
        scale = 2.0 ** math.floor(math.log2(tree.radius[node] - 1e-6))
        assert (
            np.linalg.norm(node_points - node_points[0], axis=1).max()
            <= tree.radius[node] + 1e-6
        )
        assert tree.radius[children].max() <= scale + 1e-6
        assert tree.size[children].sum() == len(node_points)
        assert tree.start[children[0]] == tree.start[node]


@pytest.mark.parametrize(
    ("n_dims", "threshold"), [(2, 0.999), (6, 0.95), (64, 0.95), (64, 0.2)]
)
def test_traversal_yields_each_pair_above_threshold_once(n_dims, threshold):
    points = unit(make_clustered_vectors(n_dims, n_dims))
    left, right = (
        CoverTree.build(np.arange(250), half) for half in np.split(points, 2)
    )
    pair_counts = np.zeros((250, 250), int)
    n_node_pairs = 0
    for a, b in find_linked_nodes(left, right, threshold):
        n_node_pairs += len(a)
        for i, m, j, n in zip(
            left.start[a], left.size[a], right.start[b], right.size[b]
        ):
            pair_counts[i : i + m, j : j + n] += 1
    assert np.array_equal(pair_counts, left.points @ right.points.T >= threshold)
    assert n_node_pairs < pair_counts.sum()


def test_pruning_skips_most_comparisons_without_losing_matches(monkeypatch):
    rng = np.random.default_rng(3)
    left_points, right_points = unit(rng.normal(size=(4000, 64))).reshape(2, 2000, 64)
    # Place 50 pairs just above the similarity threshold and 50 just below it.
    cosines = 0.95 + np.repeat([[1e-12], [-1e-12]], 50, axis=0)
    orthogonal = unit(
        right_points - (left_points * right_points).sum(1, keepdims=True) * left_points
    )
    right_points[:100] = (
        cosines * left_points[:100] + np.sqrt(1 - cosines**2) * orthogonal[:100]
    )
    comparison_counts = []
    original_within_reach = Balls.within_reach

    def spy_within_reach(
        left_balls: Balls, right_balls: Balls, max_distance: float
    ) -> np.ndarray:
        comparison_counts.append(len(left_balls.radii) * len(right_balls.radii))
        return original_within_reach(left_balls, right_balls, max_distance)

    monkeypatch.setattr(Balls, "within_reach", spy_within_reach)
    left, right = (
        CoverTree.build(np.arange(2000), points)
        for points in (left_points, right_points)
    )
    a, b = map(np.concatenate, zip(*find_linked_nodes(left, right, 0.95)))
    edges = sorted(zip(left.ids[left.start[a]], right.ids[right.start[b]]))
    assert edges == [(n, n) for n in range(50)]
    assert sum(comparison_counts) < 2000**2 / 50


def test_balls_are_pruned_by_radius():
    left_balls = Balls(np.eye(2)[:1], np.array([0.5]))
    right_balls = Balls(np.eye(2)[[1, 1]], np.array([0.6, 0.7]))
    assert left_balls.within_reach(right_balls, 0.3).tolist() == [[False, True]]


def test_bundles_respect_byte_and_block_limits():
    singletons = [1] * 200
    cells = pa.table(
        {
            "size": [8000, *singletons],
            "n_dims": [64] * 201,
            "n_blocks": [80, *singletons],
        }
    )
    bundle_ids = _assign_bundles(cells, bundle_bytes=4 * 100 * 64 * 8, n_cores=1)
    assert np.bincount(bundle_ids).tolist() == [*[4] * 20, 64, 64, 64, 8]
    assert len(set(_assign_bundles(cells, bundle_bytes=1 << 30, n_cores=6))) >= 6


@pytest.mark.parametrize(
    "rules",
    [
        EmbeddingDedupConfig(),
        EmbeddingDedupConfig(block_rows=40),
        EmbeddingDedupConfig(block_rows=40, bundle_bytes=1),
    ],
)
def test_edges_and_components_match_brute_force(spark, rules):
    points = make_clustered_vectors(2, 8)
    adjacency = unit(points) @ unit(points).T >= 0.95
    components = reference_components(range(500), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(500)
    ]
    rows = list(enumerate(points.tolist()))

    prefix = rows[0][1][:7]
    unmatched_vectors = [
        None,
        [],
        [0.0] * 8,
        [*prefix, None],
        [*prefix, math.nan],
        [*prefix, math.inf],
        prefix,
    ]
    rows += enumerate(unmatched_vectors, 600)
    expected += [(n, 0, n, True) for n in range(600, 607)]
    rows += [
        (None, [1e-200, 2e-200]),
        (701, [1e200, 2e200]),
        (700, [1, 2]),
        (700, [1, 2]),
    ]
    expected += [
        (None, 3, 700, False),
        (701, 3, 700, False),
        *[(700, 3, 700, True)] * 2,
    ]

    vectors_df = create_small_dataframe(
        spark, [{"vec_id": n, "embedding": x} for n, x in rows], SCHEMA
    )
    result = find_embedding_duplicates(with_clashing_columns(vectors_df), rules)
    assert row_multiset(records(result), *result.columns) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [{"vec_id": 1, "embedding": None}]])
def test_handles_input_without_valid_vectors(spark, rows):
    result = find_embedding_duplicates(create_small_dataframe(spark, rows, SCHEMA))
    assert result.collect() == [(1, 0, 1, True)] * len(rows)
