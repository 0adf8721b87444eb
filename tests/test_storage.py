"""Tests that writes are idempotent, readers see only committed data, and a run deletes only its own files."""

import os

import pytest

from tallywire.storage import folders
from tallywire.storage.tables import (
    AppendTable,
    VersionedTable,
    publish,
    read_published,
)
from tests.support import snapshot_files, collect_sorted_tuples

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def test_append_is_idempotent_per_batch_id(spark, root, rows):
    table = AppendTable(spark, root, SCHEMA)
    assert table.read().isEmpty()
    for batch_id, value in [(0, 1), (1, 2), (1, 99)]:
        table.append_batch(rows(("a", value)), batch_id)
    assert (
        collect_sorted_tuples(table.read(), "*")
        == collect_sorted_tuples(spark.read.parquet(root), "key", "value")
        == [("a", 1), ("a", 2)]
    )


def test_uncommitted_append_is_not_visible_to_readers(spark, root, rows):
    def fail_before_commit(batch_df):
        raise RuntimeError(f"stopped with {batch_df.count()} written")

    AppendTable(spark, root, SCHEMA).append_batch(rows(("a", 1)), 0)
    with pytest.raises(RuntimeError, match="1 written"):
        AppendTable(spark, root, SCHEMA, fail_before_commit).append_batch(
            rows(("b", 2)), 1
        )
    assert sum(path.endswith(".parquet") for path in snapshot_files(root)) == 2
    assert collect_sorted_tuples(spark.read.parquet(root), "key") == [("a",)]


def test_upsert_is_null_safe_and_idempotent(spark, root, rows):
    table = VersionedTable(spark, root, SCHEMA, ["key"])
    table.upsert(rows((None, 1), ("a", 1), ("b", 1)), 0)
    table.upsert(rows((None, 2), ("a", 2)), 1)
    table.upsert(rows(("a", None), ("c", 3)), 2)
    table.upsert(rows((None, 2), ("a", 2)), 1)
    assert collect_sorted_tuples(table.read(), "*") == [
        (None, 2),
        ("a", None),
        ("b", 1),
        ("c", 3),
    ]
    assert collect_sorted_tuples(table.read(before=2), "*") == [
        (None, 2),
        ("a", 2),
        ("b", 1),
    ]
    assert collect_sorted_tuples(
        table.read(matching=rows((None, 0), (None, 0), ("b", 0))), "*"
    ) == [(None, 2), ("b", 1)]


def test_compaction_preserves_rows_and_versions_needed_for_replay(spark, root, rows):
    VersionedTable(spark, root, SCHEMA).replace(rows(("old", 0)), 0)
    previous_run_files = snapshot_files(root)
    table = VersionedTable(spark, root, SCHEMA, ["key"], compact_every=2)
    for version in range(1, 9):
        table.upsert(rows(("a", version), (f"k{version % 2}", version)), version)
    assert collect_sorted_tuples(table.read(), "*") == [
        ("a", 8),
        ("k0", 8),
        ("k1", 7),
        ("old", 0),
    ]
    assert collect_sorted_tuples(table.read(before=8), "*") == [
        ("a", 7),
        ("k0", 6),
        ("k1", 7),
        ("old", 0),
    ]
    assert table.versions() == [0, 6, 7, 8]
    assert previous_run_files.items() <= snapshot_files(root).items()


def test_republishing_overwrites_existing_rows(spark, root, rows):
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    publish(rows(("a", 1), ("b", 1)), root)
    assert (
        collect_sorted_tuples(publish(rows(("a", 2)), root), "*")
        == collect_sorted_tuples(read_published(spark, root), "*")
        == [("a", 2)]
    )


def test_scratch_dirs_use_checkpoint_dir_and_scoped_dirs_are_deleted_on_exit(spark):
    unscoped_dir = folders.scratch_folder(spark, "lasting")
    with folders.short_lived_scratch(spark):
        scoped_dir = folders.scratch_folder(spark, "brief")
        assert os.path.isdir(scoped_dir)
    assert os.path.dirname(unscoped_dir) == spark.conf.get(folders.CHECKPOINT_DIR_CONF)
    assert os.path.isdir(unscoped_dir) and not os.path.exists(scoped_dir)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(folders, "is_local", lambda session: False)
    monkeypatch.setattr(folders, "_shared_folder", lambda session: None)
    with pytest.raises(ValueError, match=folders.CHECKPOINT_DIR_CONF):
        folders.scratch_folder(spark, "stage")
