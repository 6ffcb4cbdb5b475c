"""Tests for table storage, version commits and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from paytally.operators.rows import create_report_df
from paytally.sources import tables
from paytally.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_scratch,
    unsorted_writes,
)
from paytally.sources.tables import Table
from paytally.sources.versions import Versions
from tests.support.tables import assert_rows, settings


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def frame(spark):
    return lambda *rows: create_report_df(spark, rows, "key string, value int")


def test_failed_write_preserves_previous_rows(table, frame):
    table.replace(frame(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            frame(("b", 2))
            .repartition(2)
            .selectExpr("key", "int(raise_error('stopped')) AS value")
        )
    assert_rows(table.read(), [("a", 1)])


def test_reads_have_snapshot_isolation(table, frame):
    snapshot_df = table.replace(frame(("a", 1))).read()
    assert_rows(table.replace(frame(("b", 2))).read(), [("b", 2)])
    assert_rows(snapshot_df, [("a", 1)])


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replayed_batch_is_ignored(table, frame):
    for batch_id in (0, 0, 1, 1, 0):
        table.append(frame(("a", batch_id)), batch_id)
    assert_rows(table.read(), [("a", 0), ("a", 1)])


def test_append_supports_schema_evolution(table, frame):
    table.append(frame(("a", 1))).append(
        frame(("b", 2)).selectExpr("'new' AS note", "key")
    )
    assert_rows(table.read(), [("a", 1, None), ("b", None, "new")])


def test_appends_are_compacted_into_fewer_folders(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDED_FOLDERS", 3)
    for i in range(8):
        table.append(frame(("a", i)))
    assert_rows(table.read(), [("a", i) for i in range(8)])
    assert_rows(table.last_appended(), [("a", 7)])
    assert len(table.folders_in_use()) == 4


def test_upsert_replaces_inserts_and_deletes_rows_by_key(table, frame):
    table.replace(
        frame(
            ("kept", 1),
            ("kept", 1),
            ("changed", 1),
            ("changed", 2),
            ("gone", 1),
            (None, 1),
        )
    )
    affected_keys_df = frame(("changed", 0), ("gone", 0), ("never there", 0))
    table.upsert(
        frame(("changed", 3), ("new", 1), ("new", 2)), ["key"], affected_keys_df
    )
    table.upsert(frame((None, 2), ("new", 3)), ["key"])
    expected = [("kept", 1), ("kept", 1), ("changed", 3), ("new", 3), (None, 2)]
    assert_rows(table.read(), expected)
    assert_rows(table.compact().read(), expected)
    assert len(table.folders_in_use()) == 1


def test_upserts_are_compacted_without_rewriting_base_files(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 2)
    (base_folder,) = table.replace(frame(("gone", 0), ("kept", 0))).folders_in_use()
    table.upsert(frame(), ["key"], touched=frame(("gone", 0)))
    for i in range(4):
        table.upsert(frame((f"k{i % 3}", i)), ["key"])
    assert_rows(table.read(), [("kept", 0), ("k0", 3), ("k1", 1), ("k2", 2)])
    assert table.folders_in_use()[0] == base_folder and len(table.folders_in_use()) == 4


def test_each_change_is_compacted_at_most_once(spark, table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 2)
    table.replace(frame())
    for i in range(10):
        table.upsert(frame((f"k{i}", i)), ["key"])
    assert table.read().count() == 10
    assert spark.read.parquet(f"{table.location}/v*").count() < 2 * 10


def test_replace_where_overwrites_or_clears_only_matching_partitions(table, frame):
    table.replace(frame(("a", 1), ("b", 1), ("c", 1), (None, 1)), partition_by="key")
    table.replace_where(frame(("b", 2), ("a", 9)), "key >= 'b'")
    assert_rows(table.read(), [("a", 1), ("b", 2), (None, 1)])
    table.replace_where(frame(("c", 3)), "key >= 'b'").replace_where(
        frame(), "key = 'a'"
    )
    assert_rows(table.read(), [("c", 3), (None, 1)])


def test_latest_version_is_found_after_each_commit(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    for version_number in range(35):
        assert versions.latest()["number"] == version_number
        versions.publish(versions.latest())


def test_second_commit_from_same_base_version_fails(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    base_version = versions.latest()
    versions.publish(base_version, folder="first")
    with pytest.raises(FileExistsError):
        versions.publish(base_version, folder="second")
    assert versions.latest()["folder"] == "first"


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    (file_uri,) = materialize(frame(("a", 1))).inputFiles()
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark, frame):
    retained_df = materialize(frame(("a", 1)))
    with short_lived_scratch(spark):
        (file_uri,) = materialize(retained_df).inputFiles()
    assert not Path(file_uri.removeprefix("file:")).exists()
    assert_rows(materialize(retained_df), [("a", 1)])


def test_unsorted_writes_restores_config_and_respects_explicit_writer_limit(
    spark, tmp_path
):
    def plan_has_sort():
        (plan,) = spark.sql(
            "EXPLAIN INSERT INTO halves SELECT id, id % 2 FROM range(9)"
        ).first()
        return "Sort [" in plan

    spark.sql(
        f"CREATE TABLE halves (id bigint) USING parquet PARTITIONED BY (half bigint) LOCATION '{tmp_path}'"
    )
    with unsorted_writes(spark, 2):
        assert not plan_has_sort()
    assert plan_has_sort()
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    ), unsorted_writes(spark, 2):
        assert plan_has_sort()
    spark.sql("DROP TABLE halves")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")
