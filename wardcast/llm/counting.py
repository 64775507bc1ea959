"""Count hashed features across a corpus in a fixed-size table."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardcast.llm.arrays import list_array, split_text_batches

_N_BLOCKS = 256
_BLOCK_SCHEMA = "block long, slots array<int>, counts array<long>"


def _pack_blocks(slot_counts: np.ndarray) -> pa.RecordBatch:
    """Pack non-zero slots into one row per block, which shuffles far faster than one per slot."""
    slots = np.flatnonzero(slot_counts)
    block_ids, sizes = np.unique(
        slots * _N_BLOCKS // len(slot_counts), return_counts=True
    )
    columns = (
        block_ids,
        list_array(slots.astype(np.int32), sizes),
        list_array(slot_counts[slots], sizes),
    )
    return pa.record_batch(list(columns), ["block", "slots", "counts"])


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield batch["slots"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()


def count_slots(
    df: DataFrame, slot_fn: Callable[[pa.RecordBatch], np.ndarray], n_slots: int
) -> np.ndarray:
    """Count how often ``slot_fn`` returns each slot over ``df``, which needs a ``text`` column.

    Each task computes partial counts for its partition, which are shuffled by block and summed.
    No count table ever has more than ``n_slots`` entries.
    """

    def sum_counts(
        entries: Iterable[tuple[np.ndarray, np.ndarray | int]],
    ) -> np.ndarray:
        slot_counts = np.zeros(n_slots, np.int64)
        for slots, counts in entries:
            np.add.at(slot_counts, slots, counts)
        return slot_counts

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_blocks(
            sum_counts((slot_fn(batch), 1) for batch in split_text_batches(batches))
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_blocks(sum_counts(_unpack_blocks(batches)))

    counts_df = (
        df.mapInArrow(count_partition, _BLOCK_SCHEMA)
        .repartition("block")
        .mapInArrow(merge_counts, _BLOCK_SCHEMA)
    )
    return sum_counts(_unpack_blocks(counts_df.toArrow().to_batches()))
