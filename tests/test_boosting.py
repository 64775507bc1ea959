from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from wardcast.models import boosting, trees
from wardcast.models.boosting import BoostedModel, BoostingConfig, fit_boosted
from wardcast.models.trees import (
    TreeLevel,
    bin_features,
    build_level_histograms,
    get_node_indices,
)
from wardcast.session import create_small_dataframe

FAST_SETTINGS = BoostingConfig(max_trees=20, max_depth=3)
FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def data() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    x = rng.integers(0, 8, (600, 3)).astype(float)
    signal = 10 * (x[:, 0] > 3) * x[:, 1] + rng.normal(size=600)
    return x, np.column_stack([signal, rng.normal(size=600)])


@pytest.fixture(scope="module")
def rows(spark, data):
    columns = [*FEATURES, "signal", "noise"]
    records = [
        {"row_id": n, **dict(zip(columns, row))}
        for n, row in enumerate(np.hstack(data))
    ]
    return create_small_dataframe(
        spark, records, f"row_id bigint, {' double, '.join(columns)} double"
    )


def predictions(model: BoostedModel, df) -> np.ndarray:
    return np.array([row.predictions for row in sorted(model.predict(df).collect())])


def fit_greedy_tree(x: np.ndarray, residuals: np.ndarray, depth: int) -> np.ndarray:
    """Return the fitted values of an exact greedy tree with an L2 leaf penalty of 1."""

    def score(node_residuals: np.ndarray) -> float:
        return node_residuals.sum() ** 2 / (len(node_residuals) + 1)

    def gain(left_mask: np.ndarray) -> float:
        return (
            score(residuals[left_mask])
            + score(residuals[~left_mask])
            - score(residuals)
        )

    fitted = np.full(len(x), residuals.sum() / (len(x) + 1))
    splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    if depth and splits and gain(left_mask := max(splits, key=gain)) > 0:
        for mask in (left_mask, ~left_mask):
            fitted[mask] = fit_greedy_tree(x[mask], residuals[mask], depth - 1)
    return fitted


def test_boosting_without_overlap_matches_exact_greedy_trees(rows, data):
    config = BoostingConfig(3, 3, 0.5, row_share=1, column_share=1, overlap=False)
    x, y = data
    expected = np.full(600, y[:, 0].mean())
    for _ in range(3):
        expected += 0.5 * fit_greedy_tree(x, y[:, 0] - expected, depth=3)
    model = fit_boosted(rows, FEATURES, ["signal"], config)
    np.testing.assert_allclose(predictions(model, rows)[:, 0], expected, atol=1e-9)


def test_each_tree_fits_residuals_of_all_previous_trees(rows, data):
    model = fit_boosted(
        rows, FEATURES, ["signal"], replace(FAST_SETTINGS, max_trees=12, row_share=1)
    )
    bins = bin_features(data[0].T, model.cuts)
    residuals = data[1][:, 0] - data[1][:, 0].mean()
    assert len(model.trees) == 12
    for tree in model.trees:
        nodes = get_node_indices(
            bins, np.array(tree["features"]), np.array(tree["cuts"])
        )
        means = np.bincount(nodes, residuals, 8) / (np.bincount(nodes, minlength=8) + 1)
        np.testing.assert_allclose(tree["leaves"], 0.05 * means, atol=1e-9)
        residuals = residuals - 0.05 * means[nodes]


def test_batched_histograms_match_per_level_histograms():
    rng = np.random.default_rng(1)
    bins = rng.integers(4, size=(5, 3000), dtype=np.uint8)
    residuals = rng.normal(size=3000)
    levels = [
        TreeLevel(
            np.sort(rng.permutation(5)[:3]),
            rng.integers(n_nodes + 1, size=3000),
            n_nodes,
        )
        for n_nodes in (16, 8, 4, 2, 1)
    ]
    for level, hist in zip(
        levels, build_level_histograms(bins, residuals, levels, 4), strict=True
    ):
        np.testing.assert_allclose(
            hist, *build_level_histograms(bins, residuals, [level], 4)
        )


@pytest.mark.parametrize(
    ("n_rows", "depth"), [(20_000, 6), (2000, 6), (20_000, 8), (10, 0)]
)
def test_node_indices_use_smallest_integer_dtype(n_rows, depth):
    rng = np.random.default_rng(2)
    n_splits = 2**depth - 1
    bins = rng.integers(32, size=(5, n_rows), dtype=np.uint8)
    features = rng.integers(5, size=n_splits)
    thresholds = rng.integers(32, size=n_splits)
    expected = np.zeros(n_rows, int)
    for _ in range(depth):
        goes_right = bins[features[expected], np.arange(n_rows)] > thresholds[expected]
        expected = 2 * expected + 1 + goes_right
    nodes = get_node_indices(bins, features, thresholds)
    assert np.array_equal(nodes, expected - n_splits) and nodes.itemsize == 1 + (
        depth > 7
    )


@pytest.mark.parametrize(("alike", "n_scans"), [(True, 1), (False, 2)])
def test_levels_with_correlated_splits_share_one_scan(alike, n_scans, monkeypatch):
    rng = np.random.default_rng(3)
    n_rows = 30_000
    scans = []
    histograms = trees._histograms
    bins = rng.integers(4, size=(5, n_rows), dtype=np.uint8)
    residuals = rng.random(n_rows)
    positions, levels = rng.random(n_rows), []
    for n_nodes in (16, 8, 4, 2, 1):
        nodes = ((positions if alike else rng.random(n_rows)) * n_nodes).astype(
            np.uint8
        )
        nodes[rng.random(n_rows) < 0.2] = n_nodes
        levels.append(TreeLevel(np.sort(rng.permutation(5)[:3]), nodes, n_nodes))
    monkeypatch.setattr(
        trees, "_histograms", lambda *args: scans.append(1) or histograms(*args)
    )
    for level, hist in zip(
        levels, build_level_histograms(bins, residuals, levels, 4), strict=True
    ):
        expected = np.zeros((3, level.n_nodes + 1, 4), complex)
        np.add.at(
            expected,
            ([[0], [1], [2]], level.nodes, bins[level.columns]),
            residuals + 1j,
        )
        np.testing.assert_allclose(hist, expected[:, :-1])
    assert len(scans) == n_scans


@pytest.mark.parametrize(("n_bins", "n_scanned"), [(32, 3), (255, 3), (5, 6)])
def test_binary_features_are_bundled_for_scanning(n_bins, n_scanned, monkeypatch):
    rng = np.random.default_rng(4)
    n_rows = 30_000
    scanned = []
    histograms = trees._histograms
    bins = rng.integers([[n_bins], *[[2]] * 10], size=(11, n_rows), dtype=np.uint8)
    level = TreeLevel(np.arange(11), rng.integers(5, size=n_rows), 4)
    residuals = rng.random(n_rows)
    monkeypatch.setattr(
        trees, "_histograms", lambda *args: scanned.extend(args[0]) or histograms(*args)
    )
    (hist,) = build_level_histograms(bins, residuals, [level], n_bins)
    expected = np.zeros((11, 5, n_bins), complex)
    np.add.at(expected, (level.columns[:, None], level.nodes, bins), residuals + 1j)
    np.testing.assert_allclose(hist, expected[:, :-1])
    assert len(scanned) == n_scanned


def test_bin_edges_are_computed_from_all_rows(spark):
    df = spark.range(30_000).selectExpr(
        "id as row_id", "int(id = 12345) as a", "id as b"
    )
    sparse_edges, quantiles = boosting._bin_cuts(df, ["a", "b"], max_bins=4)
    assert sparse_edges == [0] and quantiles == pytest.approx(
        [4393, 15_000, 25_607], rel=0.01
    )


def test_model_depends_on_seed_but_not_partitioning(rows, monkeypatch):
    targets = ["signal", "noise"]
    config = replace(FAST_SETTINGS, max_trees=6, max_depth=2)
    baseline = predictions(fit_boosted(rows, FEATURES, targets, config), rows)
    reseeded = predictions(
        fit_boosted(rows, FEATURES, targets, replace(config, seed=1)), rows
    )
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 60)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 60)
    monkeypatch.setattr(boosting, "PASSES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 4)
    repartitioned = predictions(fit_boosted(rows, FEATURES, targets, config), rows)
    np.testing.assert_allclose(repartitioned, baseline, atol=1e-9)
    assert not np.allclose(reseeded, baseline)


@pytest.mark.parametrize("n_waves", [1, 2])
def test_large_table_partition_count_is_a_multiple_of_parallelism(spark, rows, n_waves):
    n_tasks = n_waves * max(spark.sparkContext.defaultParallelism, 2)
    model = BoostedModel(FEATURES, [0.0], [[1.0]] * 3, trees=[])
    blocks = boosting._binned_blocks(
        rows, n_tasks * 1_500_000, model, ["signal"], "false"
    )
    assert blocks.getNumPartitions() == n_tasks
    assert blocks.map(lambda block: len(block["tickets"])).sum() == 600


def test_cache_eviction_does_not_change_predictions(spark, rows, monkeypatch):
    config = replace(FAST_SETTINGS, max_trees=5, max_depth=1)
    baseline = fit_boosted(rows, FEATURES, ["signal"], config)
    aggregate = boosting.add_up

    def evict_and_aggregate(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return aggregate(*args)

    monkeypatch.setattr(boosting, "PASSES_PER_CACHE", 3)
    monkeypatch.setattr(boosting, "add_up", evict_and_aggregate)
    with_eviction = fit_boosted(rows, FEATURES, ["signal"], config)
    np.testing.assert_allclose(
        predictions(with_eviction, rows), predictions(baseline, rows)
    )


def test_early_stopping_triggers_only_for_noise_target(rows):
    config = replace(FAST_SETTINGS, max_trees=40, patience=10, column_share=1)
    model = fit_boosted(
        rows, FEATURES, ["signal", "noise"], config, held_out="row_id >= 400"
    )
    tree_counts = Counter(tree["target"] for tree in model.trees)
    assert tree_counts[0] == 40 and tree_counts[1] <= 20


def test_model_round_trips_through_save_and_load(spark, rows, out):
    model = fit_boosted(
        rows, FEATURES, ["signal"], replace(FAST_SETTINGS, max_trees=5, column_share=1)
    )
    model.save(spark, out)
    assert BoostedModel.load(spark, out) == model
    assert (
        sum(model.importances.values()) == pytest.approx(1)
        and model.importances["c"] < 0.01
    )


@pytest.fixture(scope="module")
def sample_split(sample_dir):
    return brute_force.date_split(brute_force.build_training_table(sample_dir))
