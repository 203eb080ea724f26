from pathlib import Path

import pytest

from skylag.files import SharedPath
from skylag.scratch import materialize, get_shared_folder, temporary_scratch
from skylag.session import overridden
from skylag.sinks import tables
from skylag.sinks.retention import GRACE_SETTING
from skylag.sinks.tables import (
    BatchId,
    DatePartitionedTable,
    KeyedTable,
    ScopeOverwriteTable,
    Table,
)
from tests.compare import collect_sorted_rows
from tests.made_up import create_df

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


def test_batch_replay_is_idempotent(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(rows(("a", 1)), BatchId("stream", 0))
    reopened = Table(spark, str(tmp_path), SCHEMA)
    reopened.append(rows(("a", 1)), BatchId("stream", 0))
    reopened.append(rows(("b", 2)), BatchId("other stream", 0))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            rows(("b", 2)).selectExpr("key", "raise_error('made up') AS value")
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_replace_preserves_reader_snapshot(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )
    assert table.unused_folders() == [f"{tmp_path}/table_version=1"]


def test_last_write_wins_and_deletes_persist(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_GENERATION", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for i, (upsert_key, delete_key) in enumerate(
        ["ax", "bx", "ca", "bx", "dc", "ax", "ed"]
    ):
        table.upsert(rows((upsert_key, -i)), delete=rows((delete_key, None)))
        expected[upsert_key] = -i
        expected.pop(delete_key, None)
        assert dict(collect_sorted_rows(table.read())) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_writer_cleans_up_only_its_own_files_and_tombstones(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_GENERATION", 2)

    def open_table():
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])

    open_table().upsert(rows(("a", 1), ("b", 1)))
    reader, writer = open_table(), open_table()
    with overridden(spark, {GRACE_SETTING: "0"}):
        for value in (2, 3, 4):
            writer.upsert(rows(("a", value)), delete=rows(("b", None)))
            assert collect_sorted_rows(reader.read()) == [("a", value)]
    assert {path.name[-1] for path in tmp_path.glob("table_version=*")} == {"1", "7"}
    assert {path.name for path in tmp_path.glob("_manifests/[0-9]*")} == {"1", "7"}
    assert spark.read.parquet(f"{tmp_path}/table_version=7").count() == 1
    assert reader.unused_folders() == [f"{tmp_path}/table_version=1"]


def test_totals_accumulate_across_upserts(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_GENERATION", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], totals=["value"])
    for _ in range(3):
        table.upsert(rows(("a", 1), ("a", 2), ("", 5)))
    assert collect_sorted_rows(table.read()) == [("", 15), ("a", 9)]
    assert collect_sorted_rows(table.read(rows(("a", None)).select("key"))) == [
        ("a", 9)
    ]
    with pytest.raises(ValueError, match="last write wins"):
        table.upsert(rows(), delete=rows(("a", None)))


def test_append_overwrites_entire_scope(spark, tmp_path, rows):
    table = ScopeOverwriteTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.append(rows(("a", 1), ("a", 2), ("b", 3)))
    table.append(rows(("a", 4), ("a", 4)))
    assert collect_sorted_rows(table.read()) == [("a", 4), ("a", 4), ("b", 3)]


def test_date_partitioned_table_is_readable_after_empty_write(spark, tmp_path):
    schema = "key string, day date"
    table = DatePartitionedTable(spark, str(tmp_path), schema, day="day")
    table.append(create_df(spark, [], schema))
    assert collect_sorted_rows(table.read()) == []


def test_control_file_cannot_be_overwritten(spark, tmp_path):
    file = SharedPath(spark, str(tmp_path / "note"))
    file.create_json({"a": "ü"})
    with pytest.raises(FileExistsError):
        file.create_json({})
    assert file.read_json() == {"a": "ü"}


def test_temporary_scratch_removes_only_its_own_tables(spark, rows):
    outer_table = materialize(rows(("a", 1)))
    with temporary_scratch(spark):
        inner_files = materialize(rows(("b", 2))).rows.inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in inner_files[0]
    assert not SharedPath(spark, inner_files[0]).exists()
    assert collect_sorted_rows(outer_table.rows) == [("a", 1)]
