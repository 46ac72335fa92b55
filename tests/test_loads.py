"""Tests for target table loads and repairs: written rows, rejected rows and rerun behavior."""

from __future__ import annotations

import pytest

from crossfoot.plans import loads
from crossfoot.presets import ACTORS, STRICT_ACTOR_CONSTRAINTS
from tests.support import (
    RUN_TIME,
    Stopped,
    timestamp_at_offset,
    collect_sorted_column,
    date_at_offset,
    make_dataframe,
    collect_sorted_rows,
)

PAST_TIMESTAMP = timestamp_at_offset(days=-9)
VALID_ROWS = [
    (30, "Cleo", "", None),
    (10, "Ada", "Moss", PAST_TIMESTAMP),
    (20, "Ben", "𠮷" * 45, PAST_TIMESTAMP),
]
INVALID_ROWS = [
    (40, None, "x" * 46, PAST_TIMESTAMP),
    (-1, "Dev", "Quinn", PAST_TIMESTAMP),
]


@pytest.fixture
def source():
    return make_dataframe("actor", VALID_ROWS + INVALID_ROWS)


@pytest.fixture
def target(workspace):
    target = loads.Target(workspace, "copy", ACTORS)
    name_rows = [(10, "ADA", "Moss"), (40, "Eve", "Roy"), (50, "Fay", "Stone")]
    rows = [(*row, PAST_TIMESTAMP) for row in name_rows]
    target.table.create(make_dataframe("actor", rows))
    return target


def get_quarantined_rows(target) -> list[tuple]:
    return collect_sorted_rows(target.quarantine.read(), "actor_id", "reasons")


def test_initialize_tables_loads_once_and_preserves_existing_data(workspace, source):
    target = loads.Target(workspace, "copy", ACTORS)
    loads.initialize_tables(workspace, target, source, RUN_TIME)
    workspace.ledger.insert(
        make_dataframe("failure_message string", [("Check",)]), RUN_TIME
    )
    loads.initialize_tables(workspace, target, source, timestamp_at_offset(days=1))

    row_with_defaults = (1, "Check", None, None, "Unresolved", RUN_TIME, None)
    assert collect_sorted_rows(workspace.ledger.read()) == [row_with_defaults]
    assert collect_sorted_rows(
        target.table.read(), "actor_id", "first_name", "last_update"
    ) == [
        (1, "Dev", PAST_TIMESTAMP),
        (2, "Ada", PAST_TIMESTAMP),
        (3, "Ben", PAST_TIMESTAMP),
        (4, "Cleo", RUN_TIME),
    ]
    assert get_quarantined_rows(target) == [
        (40, ["first_name_null", "last_name_length"])
    ]


def test_remove_surplus_deduplicates_repeated_full_load(source, target):
    assert target.append_all(source, RUN_TIME) == 50
    rows_after_first_load = collect_sorted_rows(target.table.read())
    assert target.append_all(source, RUN_TIME) == 54
    assert collect_sorted_rows(target.remove_surplus(source)) == [
        (55, 51),
        (56, 52),
        (57, 53),
        (58, 54),
    ]
    assert collect_sorted_rows(target.table.read()) == rows_after_first_load
    assert target.remove_surplus(source).isEmpty()


def test_restore_missing_is_idempotent(source, target):
    assert collect_sorted_column(
        target.restore_missing(source, RUN_TIME), "actor_id"
    ) == [20, 30]
    assert target.restore_missing(source, RUN_TIME).isEmpty()
    assert collect_sorted_column(target.table.read(), "first_name") == [
        "ADA",
        "Ben",
        "Cleo",
        "Eve",
        "Fay",
    ]
    assert get_quarantined_rows(target) == [(-1, ["key_negative"])]


def test_sync_is_idempotent(source, target):
    actions = collect_sorted_rows(target.sync(source, RUN_TIME), "actor_id", "action")
    assert actions == [(10, "update"), (20, "insert"), (30, "insert"), (50, "delete")]
    assert collect_sorted_column(target.table.read(), "first_name") == [
        "Ada",
        "Ben",
        "Cleo",
        "Eve",
    ]
    assert [key for key, _ in get_quarantined_rows(target)] == [-1, 40]
    assert target.sync(source, timestamp_at_offset(days=1)).isEmpty()


def test_merging_same_batch_again_preserves_timestamps(target):
    changes = [
        (1, "update", 10, "Ada", "Moss"),
        (2, "update", 10, None, "Moss"),
        (3, "update", 40, "Eve", "Roy"),
        (4, "delete", 50),
        (5, "delete", 99),
    ]
    for run_time in (RUN_TIME, timestamp_at_offset(days=1)):
        target.merge_changes(make_dataframe("actor_changes", changes), run_time)
        target_rows = collect_sorted_rows(target.table.read())
        assert target_rows == [
            (10, "Ada", "Moss", RUN_TIME),
            (40, "Eve", "Roy", PAST_TIMESTAMP),
        ]
    assert get_quarantined_rows(target) == [(10, ["first_name_null"])]


@pytest.mark.parametrize("load", ["append_all", "restore_missing", "sync", "rebuild"])
def test_interrupted_load_leaves_target_unchanged(source, target, stop_at_write, load):
    rows_before = collect_sorted_rows(target.table.read())
    stop_at_write(2)
    with pytest.raises(Stopped):
        getattr(target, load)(source, RUN_TIME)
    assert collect_sorted_rows(target.table.read()) == rows_before


def test_merge_rewrites_only_file_containing_changed_key(spark, workspace):
    columns = [
        "id AS actor_id",
        "'Ada' first_name",
        "'Moss' last_name",
        "now() last_update",
    ]
    target = loads.Target(workspace, "copy", ACTORS)
    target.table.create(spark.range(600, numPartitions=6).selectExpr(*columns))
    original_files = set(target.table.read().inputFiles())
    changes = [
        (1, "update", 5, "Eve", "Roy"),
        (2, "delete", 250),
        (3, "insert", 900, "Fay", "Roy"),
    ]
    for change, unchanged_file_count in zip(changes, [5, 4, 4]):
        target.merge_changes(make_dataframe("actor_changes", [change]), RUN_TIME)
        assert (
            len(original_files & set(target.table.read().inputFiles()))
            == unchanged_file_count
        )

    target_df = target.table.read()
    assert collect_sorted_column(target_df, "actor_id") == [
        *range(250),
        *range(251, 600),
        900,
    ]
    assert collect_sorted_column(target_df.filter("last_name = 'Roy'"), "actor_id") == [
        5,
        900,
    ]
    unused_paths = {f"file://{path}" for path in target.table.unused_folders()}
    assert unused_paths == original_files - set(target_df.inputFiles())


def test_rebuild_keeps_only_valid_source_rows(source, target):
    target.rebuild(source, RUN_TIME)
    assert collect_sorted_column(target.table.read(), "actor_id") == [10, 20, 30]
    assert [key for key, _ in get_quarantined_rows(target)] == [-1, 40]


def test_validate_load_accepts_or_rejects_entire_batch(workspace):
    def validate_rows(rows):
        batch_df = make_dataframe("actor", rows)
        result = loads.validate_load(
            workspace, batch_df, "actor_id", STRICT_ACTOR_CONSTRAINTS
        )
        return result.accepted, workspace.table("load_verdict").read().first().verdict

    assert validate_rows([(65_535, "a", "b", PAST_TIMESTAMP)]) == (True, "accept")
    assert validate_rows(
        [(1, "a", "b", PAST_TIMESTAMP)] * 2 + [(65_536, "a", "b", None)]
    ) == (False, "refuse")
    violations = collect_sorted_rows(
        workspace.table("load_offenders").read(), "actor_id", "reasons"
    )
    assert violations == [
        (1, ["key_repeated"]),
        (65_536, ["key_too_large", "last_update_null"]),
    ]


def test_reload_rewrites_only_mismatched_date_partitions(workspace):
    schema = "on date, n int"
    source_df = make_dataframe(
        schema,
        [
            (date_at_offset(0), 1),
            (date_at_offset(1), 2),
            (date_at_offset(1), 2),
            (date_at_offset(3), 4),
            (None, 5),
        ],
    )
    target_table = workspace.table("copy", date_column="on")
    target_table.create(
        make_dataframe(
            schema,
            [
                (date_at_offset(0), 1),
                (date_at_offset(1), 2),
                (date_at_offset(2), 3),
                (None, None),
            ],
        )
    )
    unchanged_files = target_table.read([date_at_offset(0)]).inputFiles()

    assert collect_sorted_rows(
        loads.reload_differing_dates(target_table, source_df, ["n"])
    ) == [
        (None, "reloaded", 1, 1),
        (date_at_offset(0), "kept", 1, 1),
        (date_at_offset(1), "reloaded", 1, 2),
        (date_at_offset(2), "dropped", 1, 0),
        (date_at_offset(3), "reloaded", 0, 1),
    ]
    assert collect_sorted_rows(target_table.read()) == collect_sorted_rows(source_df)
    assert target_table.read([date_at_offset(0)]).inputFiles() == unchanged_files
    assert (
        collect_sorted_column(
            loads.reload_differing_dates(target_table, source_df, ["n"]), "action"
        )
        == ["kept"] * 4
    )
