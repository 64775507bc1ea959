"""Exact search for near-duplicate embeddings by dual-tree traversal of a distributed cover tree.

The top level is an epsilon-net of pivots. Each vector is assigned to a cell of its nearest pivot,
and each cell's covering radius is computed over all of its rows. Cells are partitioned into blocks,
and the lower levels are built independently per block. Cell pairs that are too far apart to match
are pruned before the shuffle; blocks of the remaining cells are traversed pairwise. A task handles
all candidate pairs between two bundles of blocks, so a tree is shuffled once per bundle that needs
it rather than once per pair.

Pruning effectiveness depends on the data. For uniformly distributed high-dimensional vectors, no
cell pairs are pruned and the cost is quadratic in the number of vectors.
"""

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.arrays import ragged_indices
from wardcast.llm.components import connected_components
from wardcast.llm.cover_tree import (
    TOLERANCE,
    Balls,
    CoverTree,
    cosine_to_distance,
    find_linked_nodes,
    build_epsilon_net,
)
from wardcast.llm.frames import column, join_lookup, materialise_stage

_CELL_KEY = ("pivot", "n_dims", "core")
_MIN_PIVOTS = 4
_MAX_BUNDLE_BLOCKS = 64
_TASKS_PER_CORE = 3
_ASSIGNMENT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Deduplication settings. Vectors are linked if their cosine similarity is >= ``threshold``.

    The other settings only affect performance: ``block_rows`` is the approximate maximum block
    size, each task holds two bundles of about ``bundle_bytes``, and ``max_pivots`` caps the
    broadcast size.
    """

    threshold: float = 0.95
    block_rows: int = 8192
    max_pivots: int = 8192
    bundle_bytes: int = 32 << 20

    def __post_init__(self):
        if not -1 < self.threshold < 1:
            raise ValueError("threshold must lie between -1 and 1")


def _unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix of L2-normalised vectors, zero-padding the shorter ones."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=1)))
    matrix[ragged_indices(sizes)] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_pivots(valid_df: DataFrame, rules: EmbeddingDedupConfig) -> np.ndarray:
    """Sample pivots by hash, then deduplicate them so that no two are linked."""
    sample_size = min(
        max(2 * valid_df.count() // rules.block_rows, _MIN_PIVOTS), rules.max_pivots
    )
    sample = (
        valid_df.orderBy(F.xxhash64("node"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    points = _unit_vectors(sample["vector"].combine_chunks())
    return points[
        np.unique(build_epsilon_net(points, cosine_to_distance(rules.threshold)))
    ]


def _assign_cells(
    valid_df: DataFrame, pivots: np.ndarray, rules: EmbeddingDedupConfig
) -> DataFrame:
    """Assign each vector to a cell of its nearest pivot.

    Vectors in a ``core`` cell are close enough to the pivot that they are all linked to each other.
    """
    broadcast_pivots = valid_df.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("pivot long, gap double")
    def find_nearest_pivot(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _ASSIGNMENT_BATCH_SIZE):
                points = _unit_vectors(vectors[start : start + _ASSIGNMENT_BATCH_SIZE])
                n_dims = min(points.shape[1], broadcast_pivots.value.shape[1])
                cosines = points[:, :n_dims] @ broadcast_pivots.value[:, :n_dims].T
                columns = [cosines.argmax(1), cosine_to_distance(cosines.max(1))]
                yield pa.StructArray.from_arrays(columns, ["pivot", "gap"])

    is_core = F.col("gap") <= float(cosine_to_distance(rules.threshold)) / 2 - TOLERANCE
    assigned_df = valid_df.withColumn("nearest", find_nearest_pivot("vector")).select(
        "node", "vector", "nearest.*"
    )
    return materialise_stage(
        assigned_df.withColumns({"n_dims": F.size("vector"), "core": is_core})
    )


def _summarise_cells(assigned_df: DataFrame, block_rows: int) -> pa.Table:
    """Collect statistics per cell; there are at most two cells per pivot and dimensionality."""
    summary_df = assigned_df.groupBy(*_CELL_KEY).agg(
        F.count("*").alias("size"),
        F.max("gap").alias("radius"),
        F.min("node").alias("least"),
        F.ceil(F.count("*") / block_rows).alias("n_blocks"),
    )
    cells = summary_df.toArrow()
    n_blocks = cells["n_blocks"].to_numpy()
    return cells.append_column("first_block", pa.array(np.cumsum(n_blocks) - n_blocks))


def _assign_bundles(cells: pa.Table, bundle_bytes: int, n_cores: int) -> np.ndarray:
    """Assign each block to a bundle, shrinking bundles if too few pairs would leave cores idle."""
    size, n_dims, n_blocks = (
        cells[name].to_numpy() for name in ("size", "n_dims", "n_blocks")
    )
    block_bytes = np.repeat(8 * size * n_dims / n_blocks, n_blocks)
    target_bytes = min(
        bundle_bytes, block_bytes.sum() / math.sqrt(2 * _TASKS_PER_CORE * n_cores)
    )
    weights = np.maximum(block_bytes, target_bytes / _MAX_BUNDLE_BLOCKS)
    return np.unique(
        (np.cumsum(weights) - weights) // target_bytes, return_inverse=True
    )[1]


def _plan_block_pairs(
    spark: SparkSession,
    cells: pa.Table,
    pivots: np.ndarray,
    rules: EmbeddingDedupConfig,
) -> DataFrame:
    """Return ``task, block, partners`` for the block pairs remaining after cell-level pruning.

    Each pair is listed under its first block.
    """
    pivot_idx, radius, n_dims, is_core, n_blocks = (
        cells[name].to_numpy()
        for name in ("pivot", "radius", "n_dims", "core", "n_blocks")
    )
    broadcast_pivots = spark.sparkContext.broadcast(pivots)
    max_distance = float(cosine_to_distance(rules.threshold))
    bundle_ids = _assign_bundles(
        cells, rules.bundle_bytes, spark.sparkContext.defaultParallelism
    )

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = broadcast_pivots.value[pivot_idx]
        cell_by_block = ragged_indices(n_blocks)[0]
        for block in (block for batch in batches for block in batch["id"].to_pylist()):
            cell = cell_by_block[block]
            cell_ball = Balls(centres[[cell]], radius[[cell]])
            is_candidate = cell_ball.within_reach(Balls(centres, radius), max_distance)[
                0
            ] & (n_dims == n_dims[cell])
            is_candidate[cell] = not is_core[cell]
            partners = block + np.flatnonzero(is_candidate[cell_by_block[block:]])
            columns = [
                bundle_ids[block] << 32 | bundle_ids[partners],
                np.full(len(partners), block),
                partners,
            ]
            yield pa.record_batch(columns, ["task", "one", "other"])

    pairs_df = spark.range(len(bundle_ids)).mapInArrow(
        generate_pairs, "task long, one long, other long"
    )
    task_blocks_df = pairs_df.selectExpr(
        "task", "stack(2, one, other, other, null) as (block, partner)"
    )
    return task_blocks_df.groupBy("task", "block").agg(
        F.collect_list("partner").alias("partners")
    )


def _build_cover_tree(block: pa.Table) -> pa.Table:
    points = _unit_vectors(block["vector"].combine_chunks())
    buffer = io.BytesIO()
    np.savez(buffer, **CoverTree.build(block["node"].to_numpy(), points)._asdict())
    return pa.table({"block": block["block"][:1], "tree": [buffer.getvalue()]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a, b`` pair in place; ``roots`` maps items to their set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _traverse(trees: list[CoverTree], threshold: float) -> pa.Table:
    """Return ``node, n_links, parent`` for the links within one tree or between two trees.

    Each vector's links are aggregated into a count and a component representative, so the output
    never has more rows than the input blocks.
    """
    left, right = trees[0], trees[-1]
    ids = np.concatenate([tree.ids for tree in trees])
    roots = np.arange(len(ids))
    # Both are difference arrays, so updating a node's whole range touches only two entries.
    n_links, merge_with_previous = np.zeros((2, len(ids) + 1), np.int64)
    for left_nodes, right_nodes in find_linked_nodes(left, right, threshold):
        starts = left.start[left_nodes], right.start[right_nodes] + len(ids) - len(
            right.ids
        )
        sizes = left.size[left_nodes], right.size[right_nodes]
        _union_sets(roots, *starts)
        for side in range(len(trees)):
            start = starts[side]
            stop = starts[side] + sizes[side]
            n_matches = sizes[1 - side]
            for diffs, range_start, delta in (
                (n_links, start, n_matches),
                (merge_with_previous, start + 1, 1),
            ):
                np.add.at(diffs, range_start, delta)
                np.subtract.at(diffs, stop, delta)
    merge_idx = np.flatnonzero(np.cumsum(merge_with_previous))
    _union_sets(roots, merge_idx, merge_idx - 1)
    n_links = np.cumsum(n_links)[:-1] - (left is right)
    return pa.table({"node": ids, "n_links": n_links, "parent": ids[roots]}).filter(
        n_links > 0
    )


def _traverse_all(task: pa.Table, threshold: float) -> pa.Table:
    """Find links between each block and its partners, skipping empty blocks, which have no tree."""
    blocks = task["block"].to_pylist()
    deserialised = (
        CoverTree(**np.load(io.BytesIO(payload.as_buffer())))
        for payload in task["tree"]
    )
    trees = dict(zip(blocks, deserialised))
    link_tables = [
        _traverse([trees[block_id] for block_id in sorted({block, partner})], threshold)
        for block, partners in zip(blocks, task["partners"].to_pylist())
        for partner in trees.keys() & partners
    ]
    return pa.concat_tables(link_tables) if link_tables else pa.table({})


def _find_links(valid_df: DataFrame, rules: EmbeddingDedupConfig) -> DataFrame:
    """Return partial ``node, n_links, parent`` results, with zero or more rows per node."""
    spark = valid_df.sparkSession
    pivots = _select_pivots(valid_df, rules)
    assigned_df = _assign_cells(valid_df, pivots, rules)
    cells = _summarise_cells(assigned_df, rules.block_rows)
    block_id = F.col("first_block") + F.pmod(F.xxhash64("node"), "n_blocks")
    assigned_df = assigned_df.join(
        F.broadcast(spark.createDataFrame(cells)), list(_CELL_KEY)
    )
    block_groups = assigned_df.select(
        block_id.alias("block"), "node", "vector"
    ).groupBy("block")
    trees_df = block_groups.applyInArrow(_build_cover_tree, "block long, tree binary")

    def traverse(task: pa.Table) -> pa.Table:
        return _traverse_all(task, rules.threshold)

    task_trees_df = _plan_block_pairs(spark, cells, pivots, rules).join(
        trees_df.hint("merge"), "block"
    )
    links_df = task_trees_df.groupBy("task").applyInArrow(
        traverse, "node long, n_links long, parent long"
    )
    return materialise_stage(
        links_df.union(
            assigned_df.where("core").selectExpr("node", "size - 1", "least")
        )
    )


def find_embedding_duplicates(
    df: DataFrame,
    rules: EmbeddingDedupConfig = EmbeddingDedupConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id, n_links, component_id, kept`` per input row.

    ``n_links`` counts the other rows linked directly by double-precision cosine similarity.
    ``component_id`` is the smallest id in the connected component (nulls last), and rows with that
    id are marked ``kept``. Vectors that are null, empty or zero, or contain a null or non-finite
    value, are never linked, nor are vectors of different dimensionality. Duplicate rows are linked
    to each other and get the same result. Other columns are ignored, and empty input produces
    empty output.
    """
    vector = column(vector_col).cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    nodes_df = materialise_stage(
        df.select(
            F.monotonically_increasing_id().alias("node"),
            column(id_col).alias("vec_id"),
            F.when(is_valid, vector).alias("vector"),
        )
    )
    links_df = _find_links(nodes_df.where("vector is not null"), rules)
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members_df = (
        nodes_df.join(
            connected_components(links_df.select("node", "parent")), "node", "left"
        )
        .join(link_counts_df, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids_df = members_df.groupBy("component").agg(
        F.min("vec_id").alias("name")
    )
    return join_lookup(
        members_df, F.col("component"), component_ids_df, "component_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) as n_links",
        "component_id",
        "vec_id <=> component_id as kept",
    )
