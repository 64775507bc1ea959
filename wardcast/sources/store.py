"""Output tables with atomic updates on plain files.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite corrupts the table.
Each write therefore goes to a new folder, and a manifest written last lists the folders that make
up the table. Readers always see a complete snapshot, never a partial write. No files are deleted.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast.functions.sql import derive
from wardcast.operators.keyed import latest, lookup
from wardcast.session import create_small_dataframe
from wardcast.sources.files import VersionedDocument, Folder

PERIOD_SETTING = "spark.wardcast.partitionPeriod"

# These options preserve whitespace, quotes and line breaks in values on a CSV round trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_OPTIONS, "lineSep": "\n", "quoteAll": "true"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}
_PARTITION_COLUMN = "part"
_SINGLE_PARTITION = "all"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def by_period(spark: SparkSession, date_expr: str) -> str:
    """Return a date partition expression: by 'week', unless the session sets 'day' or 'month'."""
    period = spark.conf.get(PERIOD_SETTING, "week")
    if period not in ("day", "week", "month"):
        raise ValueError(f"{PERIOD_SETTING} must be day, week or month")
    return date_expr if period == "day" else f"trunc({date_expr}, '{period}')"


def _is_batch_committed(manifest: dict, batch_id: int | None) -> bool:
    return batch_id is not None and batch_id <= manifest.get("batch_id", -1)


class Table:
    """A file-backed table that supports one writer at a time.

    ``partition_by`` is a low-cardinality SQL expression over the table's columns, such as a week
    or a pull id. It must be the same for all rows of a key, because updates rewrite only the
    affected partitions. Rows are rebalanced by partition before writing, unless they are already
    ``clustered``, that is, each task holds only a few partitions. With a ``schema``, writes may
    omit some of its columns, which are then read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        clustered: bool = False,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._partition = partition_by
        self._clustered = clustered
        self._format = file_format
        self._schema = schema
        self._manifest = VersionedDocument(spark, f"{self.path}/manifest")

    def exists(self) -> bool:
        return self._manifest.latest()[0] > 0

    def is_complete(self) -> bool:
        """Return whether the table exists and each folder's file count matches the manifest."""
        version, manifest = self._manifest.latest()
        root = Folder(self.spark, self.path)
        return version > 0 and all(
            len(root.names(folder)) == n_files
            for folders in manifest["partitions"].values()
            for folder, n_files in folders.items()
        )

    def notes(self) -> Any:
        """Return the metadata stored by the most recent write that supplied ``notes``."""
        return self._manifest.read()["notes"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        manifest = self._manifest.read()
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            f"{self.path}/{folder}"
            for partition, folders in manifest["partitions"].items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.load(
            paths, manifest["format"], schema, **_FORMAT_OPTIONS[manifest["format"]]
        )

    def added_to(self, df: DataFrame) -> DataFrame:
        """Return the union of ``df`` and this table, or just ``df`` if the table does not exist."""
        return df.unionByName(self.read()) if self.exists() else df

    def partitions(self) -> list[str]:
        """Return the stored partition names, or an empty list if the table does not exist."""
        return list(self._current()[1]["partitions"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        if not self._partition:
            return [_SINGLE_PARTITION]
        values = df.selectExpr(self._partition).distinct().collect()
        return [_NULL_PARTITION if value is None else str(value) for (value,) in values]

    def without_known(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti-join ``df`` against the stored keys, scanning only the partitions it belongs to."""
        if not self.exists():
            return df
        return lookup(
            df, self.read(self.partitions_of(df)).select(*keys), keys, "left_anti"
        )

    def replace(self, df: DataFrame, notes: Any = None) -> "Table":
        """Overwrite the whole table with ``df``."""
        version, _ = self._manifest.latest()
        return self._commit(version, {"partitions": {}}, df, notes=notes)

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> "Table":
        """Overwrite ``partitions`` with ``df``; any that receive no rows become empty."""
        version, manifest = self._current()
        return self._commit(version, manifest, df, dropped=partitions)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        notes: Any = None,
    ) -> "Table":
        """Rewrite the partitions affected by ``df`` as ``merge_fn(stored rows, df)``.

        Additive merges are not idempotent: pass the stream's ``batch_id``, which is committed
        with the rows, so that a replay of that batch is skipped.
        """
        version, manifest = self._current()
        if _is_batch_committed(manifest, batch_id):
            return self
        affected_partitions = self.partitions_of(df) if manifest["partitions"] else []
        stored = self.read(affected_partitions) if affected_partitions else df.limit(0)
        return self._commit(
            version,
            manifest,
            merge_fn(stored, df),
            affected_partitions,
            batch_id,
            notes,
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Table":
        """Keep the latest row per key by ``order_by``, so duplicate and late rows are harmless."""
        return self.merge(
            df,
            lambda stored, incoming: latest(
                stored.unionByName(incoming), keys, order_by
            ),
        )

    def retract(
        self,
        condition: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        versions: DataFrame,
    ) -> "Table":
        """Undo upserts: replace rows matching ``condition`` with their key's latest version.

        Keys absent from ``versions`` are deleted. Columns absent from it keep their stored values.
        """
        if not self.exists() or (stale := self.read().where(condition)).isEmpty():
            return self
        preserved_values = stale.drop(
            *(name for name in versions.columns if name not in keys)
        )
        restored = latest(lookup(versions, preserved_values, keys), keys, order_by)
        keep_filter = f"({condition}) is not true"
        return self.merge(
            stale, lambda stored, _: stored.where(keep_filter).unionByName(restored)
        )

    def overwrite_keys(
        self, df: DataFrame, keys: Sequence[str], notes: Any = None
    ) -> "Table":
        """Overwrite all stored rows for the keys present in ``df``."""

        def replace_matching(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            return incoming.unionByName(
                lookup(stored, incoming.select(*keys), keys, "left_anti")
            )

        return self.merge(df, replace_matching, notes=notes)

    def append(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Append ``df`` as new files, unless ``batch_id`` has already been committed."""
        version, manifest = self._current()
        if _is_batch_committed(manifest, batch_id):
            return self
        return self._commit(version, manifest, df, batch_id=batch_id)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> "Table":
        """Append the rows whose key is not stored yet. Existing files are never rewritten."""
        return self.append(self.without_known(df, keys))

    def _current(self) -> tuple[int, dict]:
        version, manifest = self._manifest.latest()
        if manifest and manifest["partition_by"] != self._partition:
            raise ValueError(
                f"{self.path} is partitioned by {manifest['partition_by']}"
            )
        return version, manifest or {"partitions": {}}

    def _commit(
        self,
        version: int,
        manifest: dict,
        df: DataFrame,
        dropped: Collection[str] = (),
        batch_id: int | None = None,
        notes: Any = None,
    ) -> "Table":
        """Commit the version after ``version``: remove ``dropped`` partitions and add ``df``."""
        partitions = {
            name: folders
            for name, folders in manifest["partitions"].items()
            if name not in dropped
        }
        for name, folders in self._write_files(df).items():
            partitions[name] = {**partitions.get(name, {}), **folders}
        new_manifest = {
            "format": self._format,
            "schema": (self._schema or df.schema).jsonValue(),
            "partition_by": self._partition,
            "partitions": partitions,
            "batch_id": manifest.get("batch_id", -1) if batch_id is None else batch_id,
            "notes": manifest.get("notes") if notes is None else notes,
        }
        self._manifest.write(new_manifest, after=version)
        return self

    def _write_files(self, df: DataFrame) -> dict[str, dict[str, int]]:
        """Write ``df`` to a new folder and return each partition's subfolder and file count."""
        root = Folder(self.spark, self.path)
        folder = f"data/{uuid.uuid4().hex}"
        if self._partition:
            df = derive(df, {_PARTITION_COLUMN: self._partition})
            # Rebalancing merges small partitions into few files and splits large ones over tasks.
            df = df if self._clustered else df.hint("rebalance", _PARTITION_COLUMN)
        df.write.save(
            f"{self.path}/{folder}",
            self._format,
            partitionBy=_PARTITION_COLUMN if self._partition else None,
            **_FORMAT_OPTIONS[self._format],
        )
        partition_paths = {_SINGLE_PARTITION: folder}
        if self._partition:
            names = root.names(folder)
            partition_paths = {
                unquote(name.partition("=")[2]): f"{folder}/{name}" for name in names
            }
        return {
            name: {path: len(root.names(path))}
            for name, path in partition_paths.items()
        }
