"""Pairwise comparison within groups of any size, using tiles of bounded size.

Input rows have integer ``group`` and ``member`` columns. Tiling adds a ``tile`` id and two flags:
within a tile, probe-side rows (``seeks``) are compared with build-side rows (``hosts``).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardcast.operators.keyed import lookup


def _n_parts(n_rows: Column, tile_rows: int) -> Column:
    return F.ceil(n_rows / tile_rows)


def _hash_partition_id(n_parts_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "member"), F.col(n_parts_col))


def count_group_partitions(members: DataFrame, tile_rows: int) -> DataFrame:
    """Return ``group, n_parts``: the number of tiles needed for each group of two or more rows."""
    sizes = members.groupBy("group").count().where("count > 1")
    return sizes.select("group", _n_parts(F.col("count"), tile_rows).alias("n_parts"))


def assign_tiles(members: DataFrame, partition_counts: DataFrame) -> DataFrame:
    """Assign each member to one tile. In a split group, pairs across tiles are not compared."""
    tile = F.xxhash64("group", _hash_partition_id("n_parts"))
    flags = {"seeks": F.lit(True), "hosts": F.lit(True)}
    return lookup(members, partition_counts, ["group"]).withColumns(
        {"tile": tile, **flags}
    )


def replicate_across_tiles(
    members: DataFrame, is_probe: Column, tile_rows: int
) -> DataFrame:
    """Replicate members so that each row matching ``is_probe`` is compared with its whole group."""
    members = members.withColumn("seeks", is_probe)
    grid = members.groupBy("group").agg(
        _n_parts(F.count_if("seeks"), tile_rows).alias("n_across"),
        _n_parts(F.count("*"), tile_rows).alias("n_down"),
    )
    is_probe = F.col("seeks")
    replica_idx = F.col("other")
    probe_flags = F.when(is_probe, F.lit([True, False])).otherwise(F.lit([False]))
    n_replicas = F.when(is_probe, F.col("n_down")).otherwise(F.col("n_across"))
    tile = F.when(
        is_probe, F.xxhash64("group", _hash_partition_id("n_across"), replica_idx)
    ).otherwise(F.xxhash64("group", replica_idx, _hash_partition_id("n_down")))
    return (
        lookup(members, grid.where("n_across > 0"), ["group"])
        .withColumn("seeks", F.explode(probe_flags))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumns({"tile": tile, "hosts": ~is_probe})
        .drop("n_across", "n_down", "other")
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def map_tiles(
    tiled: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, sorted by tile and then by ``order``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from func(batch)

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", *order)
        .mapInArrow(process_partition, schema)
    )
