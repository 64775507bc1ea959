"""Run streaming queries that write to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardcast.session import create_small_dataframe
from wardcast.sources.inputs import stream_table
from wardcast.sources.store import Table


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process the available data and stop, unless ``every_seconds`` is set."""

    files_per_batch: int | None = None
    every_seconds: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        return stream_table(spark, data_dir, table_name, self.files_per_batch)

    @property
    def trigger(self) -> dict:
        if self.every_seconds:
            return {"processingTime": f"{self.every_seconds} seconds"}
        return {"availableNow": True}


def run_stream_to_table(
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
) -> DataFrame:
    """Call ``process_batch`` with each micro-batch and its id, then return the rows of ``table``.

    The checkpoint is stored under the table's path, so a restart resumes where it stopped. The
    last batch may then be replayed, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(process_batch).trigger(
        **trigger_config.trigger
    )
    query = writer.option("checkpointLocation", f"{table.path}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No data has arrived yet; process an empty batch to create the table with its schema.
        process_batch(create_small_dataframe(table.spark, [], stream.schema), None)
    return table.read()
