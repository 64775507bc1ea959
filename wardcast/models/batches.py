"""Apply NumPy functions to partitions and aggregate their fixed-size results across the cluster."""

import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.sql import array

# Maximum number of partial results merged in one step of the tree aggregation.
FAN_IN = 32


def map_matrices(
    df: DataFrame,
    columns: Sequence[str],
    func: Callable[[Iterator[np.ndarray]], Iterable],
) -> RDD:
    """Apply ``func`` to each partition, passed as batches of shape ``(n_columns, n_rows)``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            for batch in batches
            if batch.num_rows
        )
        for result in func(matrices):
            yield pa.record_batch({"result": [pickle.dumps(result)]})

    numeric_df = df.selectExpr(
        *(f"double({expr}) as c{index}" for index, expr in enumerate(columns))
    )
    return numeric_df.mapInArrow(process_partition, "result binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def matrix_column(
    columns: Sequence[str], func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Build an array column; ``func`` maps ``(n_columns, n_rows)`` to ``(array_length, n_rows)``."""

    @F.arrow_udf("array<double>")
    def apply_model(inputs: pa.Array) -> pa.Array:
        matrix = (
            inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(columns)).T
        )
        results = func(matrix)
        offsets = np.arange(len(inputs) + 1, dtype=np.int32) * len(results)
        return pa.ListArray.from_arrays(offsets, results.T.ravel())

    return apply_model(F.expr(f"cast({array(columns)} as array<double>)"))


def sum_by_key(pairs: Iterable[tuple[Hashable, np.ndarray]]) -> dict:
    totals = {}
    for key, value in pairs:
        totals[key] = totals[key] + value if key in totals else value
    return totals


def add_up(pairs: RDD, collect_from: int = FAN_IN) -> dict:
    """Sum arrays by key, for a fixed set of keys, and return the totals to the driver.

    Partition sums are tree-reduced until at most ``collect_from`` remain per key, then collected.
    """
    n_cores = pairs.context.defaultParallelism
    n_partials = pairs.getNumPartitions()
    partial_sums = pairs.mapPartitionsWithIndex(
        lambda index, items: (
            ((key, index), value) for key, value in sum_by_key(items).items()
        )
    )
    while n_partials > collect_from:
        n_reducers = max(min(n_cores, n_partials), n_partials // FAN_IN)
        rekeyed = partial_sums.map(
            lambda item: ((item[0][0], item[0][1] // FAN_IN), item[1])
        )
        partial_sums, n_partials = rekeyed.reduceByKey(operator.add, n_reducers), -(
            -n_partials // FAN_IN
        )
    return sum_by_key((key, value) for (key, _), value in partial_sums.collect())
