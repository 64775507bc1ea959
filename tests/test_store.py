from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from wardcast.session import (
    CHECKPOINT_SETTING,
    materialize,
    resolve_output_folder,
    get_shared_folder,
    create_small_dataframe,
)
from wardcast.sources.files import VersionedDocument, Folder
from wardcast.sources.store import Table


@pytest.fixture
def rows(spark):
    def build_df(*values):
        records = [dict(zip(("shelf", "key", "version"), row)) for row in values]
        return create_small_dataframe(
            spark, records, "shelf string, key int, version int"
        )

    return build_df


@pytest.fixture
def table(spark, out) -> Table:
    return Table(spark, out, "shelf")


def content(table: Table) -> set[tuple]:
    records = table.read().collect()
    assert len(records) == len(set(records))
    return set(map(tuple, records))


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.upsert(
        rows(("a", 1, 5), ("b/:", 2, 5), (None, 3, 5), ("b/:", 4, 5)),
        ["key"],
        ["version"],
    )
    files_before = table.read(["a"]).inputFiles()
    table.upsert(rows(("b/:", 2, 6), (None, 3, 4), ("c", 5, 1)), ["key"], ["version"])
    assert content(table) == {
        ("a", 1, 5),
        ("b/:", 2, 6),
        (None, 3, 5),
        ("b/:", 4, 5),
        ("c", 5, 1),
    }
    assert table.read(["a"]).inputFiles() == files_before


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(("a", 1, 1)))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "'a' as shelf", "int(id) as key", "int(1 div (7 - id)) as version"
    )
    with pytest.raises(PySparkException):
        Table(spark, table.path, "shelf", clustered=True).replace(failing_df)
    assert content(table) == {("a", 1, 1)} and table.is_complete()


def test_reader_keeps_snapshot_after_table_is_replaced(table, rows):
    snapshot_df = table.replace(rows(("a", 1, 1))).read()
    table.replace(rows(("b", 2, 2)))
    assert snapshot_df.collect() == [("a", 1, 1)] and content(table) == {("b", 2, 2)}


def test_replacing_partition_with_empty_dataframe_clears_it(table, rows):
    table.replace(rows(("a", 1, 1), ("b", 2, 1))).replace_partitions(rows(), ["a"])
    assert content(table) == {("b", 2, 1)}


def test_writes_skip_replayed_batches_and_existing_keys(table, rows):
    table.append(rows(("a", 1, 1)), batch_id=0).append(rows(("a", 1, 1)), batch_id=0)
    table.append_new(rows(("a", 1, 2), ("a", 2, 2)), ["key"])
    table.merge(
        rows(("a", 3, 3)),
        lambda existing_df, new_df: existing_df.union(new_df),
        batch_id=0,
    )
    assert content(table) == {("a", 1, 1), ("a", 2, 2)}


def test_upsert_rejects_mismatched_partitioning(spark, table, rows):
    table.replace(rows(("a", 1, 1)))
    with pytest.raises(ValueError, match="partitioned by shelf"):
        Table(spark, table.path).upsert(rows(("a", 1, 2)), ["key"], ["version"])


def test_conflicting_write_to_same_version_fails(spark, out):
    document = VersionedDocument(spark, out)
    document.write("first")
    with pytest.raises(FileExistsError):
        document.write("second", after=0)
    assert document.read() == "first"


def test_reports_written_in_same_second_get_unique_paths(spark, out):
    paths = {Folder(spark, out).write_report("note", number) for number in range(3)}
    assert sorted(Path(path).read_text() for path in paths) == ["0", "1", "2"]


def test_output_defaults_to_configured_shared_folder(spark):
    assert resolve_output_folder(spark).startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    files_before = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    df = materialize(spark.range(0, 9, 1, 3))
    assert (
        len(set(checkpoint_dir.glob("*/rdd-*/part-*")) - files_before) == 3
        and df.count() == 9
    )


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
