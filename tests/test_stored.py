"""Tests that writes to stored tables are atomic."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crossfoot.session import scoped_settings
from crossfoot.sources import stored
from crossfoot.sources.files import Folder
from crossfoot.sources.scratch import get_checkpoint_folder, create_scratch_folder
from tests.support import (
    Stopped,
    collect_sorted_column,
    date_at_offset,
    make_dataframe,
    collect_sorted_rows,
)

SCHEMA = "n bigint, on date"


@pytest.fixture
def table(workspace):
    table = workspace.table("dated", date_column="on")
    table.create(
        make_dataframe(
            SCHEMA, [(1, date_at_offset(0)), (2, date_at_offset(1)), (3, None)]
        )
    )
    return table


def test_read_by_date_prunes_partitions(table):
    df = table.read([date_at_offset(1), None])
    assert collect_sorted_rows(df) == [(2, date_at_offset(1)), (3, None)]
    assert len(df.inputFiles()) == 2


def test_create_is_noop_when_table_exists(table):
    table.create(make_dataframe(SCHEMA, [(9, date_at_offset(0))]))
    table.create_empty(SCHEMA)
    assert collect_sorted_column(table.read(), "n") == [1, 2, 3]


def test_replace_dates_overwrites_or_clears_only_target_partitions(table):
    unchanged_files = table.read([date_at_offset(1)]).inputFiles()
    table.replace_dates(
        table.read([date_at_offset(0)]).withColumn("n", F.col("n") + 10),
        [date_at_offset(0), None],
    )
    assert collect_sorted_rows(table.read()) == [
        (2, date_at_offset(1)),
        (11, date_at_offset(0)),
    ]
    assert table.read([date_at_offset(1)]).inputFiles() == unchanged_files


def test_replace_dates_rejects_rows_outside_target_partitions(table):
    with pytest.raises(ValueError, match="outside"):
        table.replace_dates(
            make_dataframe(SCHEMA, [(9, date_at_offset(5))]), [date_at_offset(0)]
        )
    assert collect_sorted_column(table.read(), "n") == [1, 2, 3]


def test_append_aligns_to_table_schema_and_rejects_missing_columns(table):
    table.append(make_dataframe("on date, n int", [(date_at_offset(0), 4)]))
    assert collect_sorted_column(table.read([date_at_offset(0)]), "n") == [1, 4]
    with pytest.raises(ValueError, match="columns"):
        table.append(make_dataframe("on date", [(date_at_offset(0),)]))


def test_failed_write_commits_no_rows(spark, workspace):
    table = workspace.table("plain")
    table.create(spark.range(3))
    failing_expr = F.when(F.col("id") == 99, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(100, numPartitions=20).select(failing_expr.alias("id"))
        )
    assert collect_sorted_column(table.read(), "id") == [0, 1, 2]


def test_replaced_and_uncommitted_folders_are_listed_but_not_deleted(
    table, stop_at_write
):
    snapshot_df = table.read()
    table.replace_dates(make_dataframe(SCHEMA, []), [date_at_offset(0)])
    stop_at_write(1)
    with pytest.raises(Stopped):
        table.append(make_dataframe(SCHEMA, [(9, date_at_offset(7))]))
    unused_folders = sorted(Path(folder).name for folder in table.unused_folders())
    assert unused_folders == [f"on={date_at_offset(0)}", f"on={date_at_offset(7)}"]
    assert collect_sorted_column(table.read(), "n") == [2, 3]
    assert collect_sorted_column(snapshot_df, "n") == [1, 2, 3]


def test_micro_batch_append_is_idempotent_after_compaction(table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 1)
    batch_df = make_dataframe(SCHEMA, [(4, date_at_offset(0))])
    assert table.append(batch_df, batch_id=0)
    table.compact()
    assert not table.append(batch_df, batch_id=0)
    assert collect_sorted_column(table.read(), "n") == [1, 2, 3, 4]
    assert len(table.version().folders) == 3


def test_micro_batch_append_raises_after_checkpoint_loss(table):
    batch_df = make_dataframe(SCHEMA, [(4, date_at_offset(0))])
    table.append(batch_df, batch_id=5)
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(batch_df, batch_id=0)


def test_reader_finds_latest_version_from_any_writer(workspace):
    reader = workspace.table("busy")
    schema = make_dataframe(SCHEMA, []).schema
    for expected_version in range(1, 20):
        workspace.table("busy").clear(schema)
        assert (
            reader.version().number
            == workspace.table("busy").version().number
            == expected_version
        )


def test_version_cannot_be_published_twice(spark, tmp_path):
    versions_folder = Folder(spark, str(tmp_path))
    versions_folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        versions_folder.publish_text("1.json", "second")
    assert versions_folder.read_text("1.json") == "first"


def test_reading_nonexistent_table_raises(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.ledger.read()


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first_path = create_scratch_folder(spark)
    second_path = create_scratch_folder(spark)
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_folder(spark)
    )


def test_checkpoint_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scoped_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.example.unset": "x"}
    with pytest.raises(Stopped), scoped_settings(spark, settings):
        raise Stopped
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
