"""Read and write small files (manifests, models, reports) on Spark's configured file system."""

import json
import math
import uuid
from datetime import UTC, date, datetime, timedelta
from functools import cache, partial
from typing import Any

from pyspark.sql import SparkSession


def utc_now() -> datetime:
    return datetime.now(UTC)


def build_report_filename(report_type: str, timestamp: datetime) -> str:
    return f"{report_type}_{timestamp:%Y%m%dT%H%M%S}.json"


def _to_json_safe(value: Any) -> Any:
    """Convert dates, timestamps (in UTC) and non-finite floats to strings for strict JSON."""
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_to_json_safe(item) for item in value]
    if isinstance(value, datetime):
        timestamp = (
            value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        )
        return timestamp.isoformat(timespec="seconds")
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._java = cache(partial(getattr, spark._jvm))
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._locate("").getFileSystem(self._settings)

    def _locate(self, name: str):
        return self._java("org.apache.hadoop.fs.Path")(f"{self.path}/{name}")

    def has(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._locate(name))

    def new_scratch_folder(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(name))
        self._system.deleteOnExit(self._locate(name))
        return f"{self.path}/{name}"

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in sorted order, skipping hidden and marker files as Spark does."""
        if not self.has(subfolder):
            return []
        statuses = self._system.listStatus(self._locate(subfolder))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching every name."""
        matches = self._system.globStatus(self._locate(pattern))
        return matches[-1].getPath().getName() if matches else None

    def first_line(self, name: str) -> str:
        """Read the first line of a text file, which may use any compression codec Spark supports."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(self._locate(name))
        stream = self._system.open(self._locate(name))
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine() or ""
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> str:
        """Write JSON to a hidden temporary file and rename it, so readers never see partial data."""
        temp_path = self._locate(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(
                json.dumps(
                    _to_json_safe(document), indent=2, ensure_ascii=False
                ).encode()
            )
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"Another writer has made {self.path}/{name}")
        return f"{self.path}/{name}"

    def write_report(
        self, report_type: str, document: Any, timestamp: datetime | None = None
    ) -> str:
        """Write ``<report_type>_yyyyMMddTHHmmss.json``, adding a second on each name collision."""
        timestamp = timestamp or utc_now()
        while self.has(name := build_report_filename(report_type, timestamp)):
            timestamp += timedelta(seconds=1)
        return self.write_json(name, document)


class VersionedDocument:
    """A JSON document stored as numbered versions in one folder; the highest number is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, Any]:
        """Return the latest version number and content, or ``(0, None)`` if no version exists."""
        name = self._folder.last_name("[0-9]*.json")
        if name is None:
            return 0, None
        return int(name.removesuffix(".json")), self._folder.read_json(name)

    def read(self) -> Any:
        version, content = self.latest()
        if not version:
            raise FileNotFoundError(f"Nothing is stored at {self._folder.path}")
        return content

    def write(self, content: Any, after: int | None = None) -> str:
        """Write a new version.

        Pass ``after`` for optimistic concurrency: the write fails if that version is superseded.
        """
        version = self.latest()[0] if after is None else after
        return self._folder.write_json(f"{version + 1:010d}.json", content)
