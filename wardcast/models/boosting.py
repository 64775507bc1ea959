"""Gradient-boosted trees with squared error loss, one ensemble per horizon.

Each ensemble starts from the training mean and adds one tree per round, with leaves fitted to the
residuals of all earlier trees. Rows stay in their partitions, binned to one byte per value. Only
histograms are transferred, and their size is independent of the row count.

Each tree level requires a pass over the training data. Spark ML's booster trains one tree for one
target at a time, which takes 21,000 passes with the default settings. Here all horizons share each
pass, and the pass that completes a tree also grows the next few trees by one level.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import batched, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wardcast.models.batches import add_up, map_matrices, matrix_column
from wardcast.models.linear import imputed_feature_exprs, require_columns
from wardcast.models.trees import (
    NO_SPLIT,
    TreeLevel,
    TreeBuilder,
    bin_features,
    build_level_histograms,
    get_node_indices,
    predict_tree,
)
from wardcast.session import collect_records, get_shared_folder, create_small_dataframe
from wardcast.sources.store import Table

# A task's histograms are as large as this many binned rows, so avoid much smaller partitions.
ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 1_600_000
BATCHES_PER_BLOCK = 40
HISTOGRAMS_COLLECTED = 8

# Tasks recompute residuals from the last cached values and the trees completed since then.
PASSES_PER_CACHE, PASSES_PER_CHECKPOINT = 10, 100

# Values are rounded to this many significant bits when computing candidate split thresholds.
CUT_BITS = 8

# Sampling hashes only the row ID, so it is deterministic across task retries and repeated fits.
_SAMPLING_HASH = "shiftrightunsigned(xxhash64(row_id), 11)"

_TREE_ORDER = itemgetter("target", "tree_no")
_TREE_SCHEMA = (
    "target int, tree_no int, features array<int>, cuts array<int>, "
    "gains array<double>, leaves array<double>"
)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. A horizon stops early after ``patience`` rounds without improvement
    in validation error; if ``patience`` is unset, it trains all ``max_trees``.

    With ``overlap``, training is pipelined: a tree's upper splits are chosen while preceding trees
    are still growing, so a round takes one pass. Without it, a round takes one pass per level.
    """

    max_trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    column_share: float = 0.8
    seed: int = 42
    patience: int | None = 50
    l1: float = 0.0
    l2: float = 1.0
    max_bins: int = 32
    overlap: bool = True

    def __post_init__(self):
        if not 2 <= self.max_bins <= NO_SPLIT:
            raise ValueError(f"max_bins must be between 2 and {NO_SPLIT}")
        if self.max_depth < 1:
            raise ValueError("max_depth must be at least 1")


@dataclass(frozen=True)
class BoostedModel:
    """A fitted model that predicts each target as its training mean plus its tree outputs."""

    features: list[str]
    means: list[float]
    cuts: list[list[float]]
    trees: list[dict]
    fill_values: dict[str, float] = field(default_factory=dict)

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's fraction of the total split gain, averaged over the targets."""
        gains = np.zeros((len(self.means), len(self.features)))
        for tree in self.trees:
            np.add.at(gains[tree["target"]], tree["features"], tree["gains"])
        nonzero = gains[gains.sum(axis=1) > 0]
        importances = (nonzero / nonzero.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(nonzero), 1
        )
        return dict(zip(self.features, importances.tolist()))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predictions`` array column with one unclamped value per target."""
        require_columns(df, self.features)
        bin_edges = self.cuts
        means = np.array(self.means)[:, None]
        trees = [_tree_to_arrays(tree) for tree in self.trees]

        def predict_batch(matrix: np.ndarray) -> np.ndarray:
            codes = bin_features(matrix, bin_edges)
            predictions = means.repeat(matrix.shape[1], axis=1)
            for target, features, tree_cuts, leaves in trees:
                predictions[target] += predict_tree(codes, features, tree_cuts, leaves)
            return predictions

        input_exprs = imputed_feature_exprs(self.features, self.fill_values)
        return df.withColumn("predictions", matrix_column(input_exprs, predict_batch))

    def save(
        self, spark: SparkSession, path: str, notes: Mapping | None = None
    ) -> None:
        header = asdict(replace(self, trees=[]))
        metadata = {"model": header, "importances": self.importances, "notes": notes}
        Table(spark, path).replace(
            create_small_dataframe(spark, self.trees, _TREE_SCHEMA), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        table = Table(spark, path)
        trees = sorted(collect_records(table.read()), key=_TREE_ORDER)
        return replace(cls(**table.notes()["model"]), trees=trees)


def _tree_to_arrays(tree: dict) -> tuple:
    features = np.array(tree["features"], np.intp)
    cuts = np.array(tree["cuts"], np.uint8)
    return tree["target"], features, cuts, np.array(tree["leaves"])


def _bin_cuts(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> list[list[float]]:
    """Compute candidate split thresholds as quantiles of all rows, spaced more densely in the tails.

    Values are rounded up first, which limits a feature's cardinality per power of two it spans.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, column in enumerate(batch.columns):
                mantissa, exponent = np.frexp(column.to_numpy())
                rounded = np.ldexp(
                    np.ceil(np.ldexp(mantissa, CUT_BITS)), exponent - CUT_BITS
                )
                values, counts = np.unique(rounded, return_counts=True)
                feature_ids = np.full(len(values), index)
                yield pa.record_batch(
                    {"feature": feature_ids, "value": values, "n": counts}
                )

    features_df = df.selectExpr(*(f"double({name})" for name in features))
    counts_df = features_df.mapInArrow(
        count_values, "feature long, value double, n long"
    )
    table = counts_df.groupBy("feature", "value").sum("n").toArrow().sort_by("value")
    feature_ids, all_values, counts = (column.to_numpy() for column in table.columns)
    probabilities = (1 - np.cos(np.linspace(0, np.pi, max_bins + 1)[1:-1])) / 2
    bin_edges = []
    for index in range(len(features)):
        values, cum_counts = (
            all_values[feature_ids == index],
            counts[feature_ids == index].cumsum(),
        )
        quantiles = np.unique(
            values[cum_counts.searchsorted(probabilities * cum_counts[-1])]
        )
        bin_edges.append(
            (values[:-1] if len(values) <= max_bins else quantiles).tolist()
        )
    return bin_edges


def _choose_partition_count(n_rows: int, n_cores: int) -> int:
    """Choose the partition count. Every task emits a full set of histograms, so once all cores are
    busy, partitions grow up to a size limit and are then added in multiples of the core count.
    """
    max_partitions = n_cores * math.ceil(n_rows / (n_cores * MAX_ROWS_PER_TASK))
    return max(min(math.ceil(n_rows / ROWS_PER_TASK), max_partitions), 2)


def _binned_blocks(
    df: DataFrame,
    n_rows: int,
    model: BoostedModel,
    targets: Sequence[str],
    held_out: str,
) -> RDD:
    """Convert rows to blocks of bin codes, per-target residuals and sampling hashes.

    Data is always partitioned by row. If that leaves cores idle, it is also parallelised by target.
    """
    bin_edges = model.cuts
    means = np.array(model.means)[:, None]
    sc = df.sparkSession.sparkContext
    n_partitions = _choose_partition_count(n_rows, sc.defaultParallelism)
    n_groups = min(max(sc.defaultParallelism // n_partitions, 1), len(targets))

    def bin_batch(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        non_features, feature_values = np.split(matrix, [2 + len(targets)])
        return non_features.copy(), bin_features(feature_values, bin_edges)

    def build_blocks(matrices: Iterator[np.ndarray]) -> Iterator[dict]:
        for batches in batched(map(bin_batch, matrices), BATCHES_PER_BLOCK):
            matrix, codes = map(np.hstack, zip(*batches))
            for is_held_out in np.unique(matrix[0]):
                mask = matrix[0] == is_held_out
                subset = matrix.compress(mask, axis=1)
                yield {
                    "held_out": bool(is_held_out),
                    "tickets": subset[1].astype(np.uint64),
                    "residuals": dict(enumerate(subset[2:] - means)),
                    "codes": codes.compress(mask, axis=1),
                }

    def select_targets(group: int, block: dict) -> dict:
        return {
            **block,
            "residuals": dict(list(block["residuals"].items())[group::n_groups]),
        }

    columns = [held_out, _SAMPLING_HASH, *targets, *model.features]
    blocks = map_matrices(df.repartition(n_partitions, "row_id"), columns, build_blocks)
    return sc.union(
        [blocks.map(partial(select_targets, group)) for group in range(n_groups)]
    )


def _update_residuals(block: dict, trees: list[tuple]) -> dict:
    residuals = dict(block["residuals"])
    for target, *tree in trees:
        if target in residuals:
            residuals[target] = residuals[target] - predict_tree(block["codes"], *tree)
    return {**block, "residuals": residuals}


def _compute_block_stats(
    block: dict, recent: list[tuple], fronts: dict[int, list], settings: BoostingConfig
) -> Iterator[tuple]:
    """Yield a validation block's squared errors, or a training block's histograms per growing tree."""
    codes = block["codes"]
    residuals = _update_residuals(block, recent)["residuals"]
    for target in residuals.keys() & fronts.keys():
        if block["held_out"]:
            yield (target, "error"), np.square(residuals[target]).sum()
            continue
        levels = {}
        for tree_no, hash_multiplier, columns, features, cuts in fronts[target]:
            out_of_bag = (
                block["tickets"] * hash_multiplier
                >= math.ceil(settings.row_share * 2**32) << 32
            )
            nodes = get_node_indices(codes, features, cuts)
            nodes = np.maximum(nodes, out_of_bag * nodes.dtype.type(len(cuts) + 1))
            levels[target, tree_no] = TreeLevel(columns, nodes, len(cuts) + 1)
        histograms = build_level_histograms(
            codes, residuals[target], [*levels.values()], settings.max_bins
        )
        yield from zip(levels, histograms)


@dataclass
class _Ensemble:
    """Training state for one target: completed and growing trees, and validation error by tree count."""

    target: int
    n_features: int
    settings: BoostingConfig
    trees: list[dict] = field(default_factory=list)
    growing: dict[int, tuple[np.uint64, TreeBuilder]] = field(default_factory=dict)
    errors: dict[int, float] = field(default_factory=dict)

    @property
    def best_size(self) -> int:
        return min(self.errors, key=self.errors.get, default=len(self.trees))

    @property
    def is_done(self) -> bool:
        early_stop_size = self.best_size + (self.settings.patience or math.inf)
        n_evaluated = max(self.errors, default=len(self.trees))
        return n_evaluated >= min(self.settings.max_trees, early_stop_size)

    def next_fronts(self) -> list[tuple]:
        """Start the next tree if it is due, and return the state tasks need for each growing tree."""
        settings = self.settings
        tree_no = len(self.trees) + len(self.growing)
        if tree_no < settings.max_trees and (settings.overlap or not self.growing):
            rng = np.random.default_rng([settings.seed, self.target, tree_no])
            n_columns = max(round(settings.column_share * self.n_features), 1)
            columns = np.sort(rng.permutation(self.n_features)[:n_columns])
            hash_multiplier = rng.integers(2**64, dtype=np.uint64) | 1
            self.growing[tree_no] = hash_multiplier, TreeBuilder(
                columns, settings.l1, settings.l2
            )
        return [
            (tree_no, hash_multiplier, tree.columns, tree.features, tree.cuts)
            for tree_no, (hash_multiplier, tree) in self.growing.items()
        ]

    def advance(self, stats: dict) -> list[dict]:
        """Apply the aggregated statistics from one pass and return any newly completed tree."""
        n_completed = len(self.trees)
        if (self.target, "error") in stats:
            self.errors[n_completed] = stats[self.target, "error"]
        for tree_no, (_, tree) in list(self.growing.items()):
            tree.grow(stats[self.target, tree_no])
            if tree.depth == self.settings.max_depth:
                del self.growing[tree_no]
                self.trees.append(
                    {
                        "target": self.target,
                        "tree_no": tree_no,
                        "features": tree.features.tolist(),
                        "cuts": tree.cuts.tolist(),
                        "gains": tree.gains.tolist(),
                        "leaves": (
                            self.settings.learning_rate * tree.leaf_values()
                        ).tolist(),
                    }
                )
        return self.trees[n_completed:]


def _grow_ensembles(
    blocks: RDD, ensembles: list[_Ensemble], settings: BoostingConfig
) -> None:
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    recent_trees = []
    try:
        for pass_no in count(1):
            if not (
                active := [ensemble for ensemble in ensembles if not ensemble.is_done]
            ):
                return
            if pass_no % PASSES_PER_CACHE == 0:
                blocks, recent_trees = (
                    blocks.map(partial(_update_residuals, trees=recent_trees)),
                    [],
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                if pass_no % PASSES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            frontiers = {ensemble.target: ensemble.next_fronts() for ensemble in active}
            compute_stats = partial(
                _compute_block_stats,
                recent=recent_trees,
                fronts=frontiers,
                settings=settings,
            )
            stats = add_up(blocks.flatMap(compute_stats), HISTOGRAMS_COLLECTED)
            completed = [
                tree for ensemble in active for tree in ensemble.advance(stats)
            ]
            recent_trees = [*recent_trees, *map(_tree_to_arrays, completed)]
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def fit_boosted(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    settings: BoostingConfig = BoostingConfig(),
    held_out: str = "false",
) -> BoostedModel:
    """Fit a boosted model. ``df`` must have a ``row_id`` column and no null features or targets.

    Rows matching the ``held_out`` predicate form the validation set: they are excluded from
    training and determine how many trees each target keeps.
    """
    get_shared_folder(df.sparkSession)
    train_df = df.where(f"not ({held_out})")
    n_rows, *means = train_df.selectExpr(
        "count(1)", *(f"avg({name})" for name in targets)
    ).first()
    if not n_rows:
        raise ValueError("There are no rows to train on")
    bin_edges = _bin_cuts(train_df, features, settings.max_bins)
    model = BoostedModel(list(features), means, bin_edges, trees=[])
    ensembles = [
        _Ensemble(target, len(features), settings) for target in range(len(targets))
    ]
    _grow_ensembles(
        _binned_blocks(df, n_rows, model, targets, held_out), ensembles, settings
    )
    selected_trees = [
        tree for ensemble in ensembles for tree in ensemble.trees[: ensemble.best_size]
    ]
    return replace(model, trees=selected_trees)
