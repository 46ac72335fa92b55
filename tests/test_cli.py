"""End-to-end CLI tests, from workspace initialization to reporting."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from crossfoot.cli import main
from crossfoot.queries.registry import QUERIES
from tests.support import (
    RUN_TIME,
    make_arrow_table,
    collect_sorted_column,
    date_at_offset,
    failure,
    make_ledger_df,
    make_receipt_row,
    collect_sorted_rows,
    write_tables,
)

DAILY_TABLES = ["actor", "sub_actor", "search_responses", "create_receipts"]
RUN_TIME_OPTION = "--run-time=2024-01-09T06:00"


def build_table_options(folder: str, names: list[str]) -> list[str]:
    return [f"--table={name}={folder}/{name}.parquet" for name in names]


def write_tables_and_build_options(folder, **tables) -> list[str]:
    tables = {"search_responses": [], "create_receipts": []} | tables
    write_tables(
        folder, {name: make_arrow_table(name, rows) for name, rows in tables.items()}
    )
    return build_table_options(str(folder), [*tables])


def test_target_sync_resolves_failures_in_next_cycle(workspace, tmp_path, capsys):
    table_options = write_tables_and_build_options(
        tmp_path, actor=[(key, "Ada", f"Moss {key}") for key in (7, 8, 9)]
    )
    table_options.append(f"--table=sub_actor={workspace.path('sub_actor')}")
    main(["init", workspace.root])
    main(["target", workspace.root, "create"])
    main(["target", workspace.root, "append-all", *table_options])
    main(["daily", workspace.root, RUN_TIME_OPTION, *table_options])
    assert (
        collect_sorted_column(workspace.ledger.read(), "status") == ["Unresolved"] * 2
    )

    superseded_files = workspace.table("sub_actor").read().inputFiles()
    main(["target", workspace.root, "sync", *table_options])
    main(["daily", workspace.root, "--run-time=2024-01-10T06:00", *table_options])
    assert (
        collect_sorted_rows(workspace.ledger.read(), "cycle_date", "status")
        == [(date_at_offset(0), "Resolved")] * 2
    )

    capsys.readouterr()
    main(["unused", workspace.root])
    unused_paths = capsys.readouterr().out.splitlines()
    active_files = (
        workspace.table("sub_actor").read().inputFiles()
        + workspace.ledger.read().inputFiles()
    )
    assert {
        file
        for file in superseded_files + active_files
        if any(path in file for path in unused_paths)
    } == {*superseded_files}


def test_daily_runs_script_and_processes_tickets(workspace, tmp_path):
    insert_prefix = "INSERT INTO reconciliation_failures (failure_message, failure_details, cycle_date) "
    statements = [
        f"{insert_prefix}SELECT '{name}', 'bad', CURRENT_DATE"
        for name in ("Lost", "Late")
    ]
    script = tmp_path / "checks.sql"
    script.write_text(";".join(["DELETE FROM reconciliation_failures", *statements]))
    receipts = [
        make_receipt_row(1, f"{date_at_offset(0)} - Lost", "K-1"),
        (2, f"{date_at_offset(0)} - Late", 503),
    ]
    table_options = write_tables_and_build_options(tmp_path, create_receipts=receipts)
    main(["init", workspace.root])
    for _ in range(2):
        main(
            [
                "daily",
                workspace.root,
                RUN_TIME_OPTION,
                f"--script={script}",
                *table_options,
            ]
        )

    ledger_rows = collect_sorted_rows(
        workspace.ledger.read(), "failure_message", "ticket"
    )
    assert ledger_rows == [("Late", None), ("Lost", "K-1")]
    (comment,) = collect_sorted_column(workspace.comment_outbox.read(), "payload")
    assert statements[0] in comment
    main(
        [
            "outbox",
            workspace.root,
            "tickets",
            f"--output={tmp_path}/due",
            *table_options,
        ]
    )
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "due"), "rule_text", "attempt"
    ) == [(statements[1], 2)]


def test_daily_accepts_sql_rules(workspace, tmp_path):
    rules = [(1, "Nameless", "SELECT * FROM actor WHERE first_name IS NULL", None, 0)]
    main(["init", workspace.root])
    main(
        [
            "daily",
            workspace.root,
            *write_tables_and_build_options(tmp_path, actor=[(1,)], sql_rules=rules),
        ]
    )
    assert collect_sorted_column(workspace.ledger.read(), "failure_details") == [
        "1 row(s)"
    ]


def test_report_output_includes_all_rows(workspace, tmp_path):
    workspace.ledger.create(make_ledger_df(*map(failure, range(120))))
    main(["report", workspace.root, RUN_TIME_OPTION, f"--output={tmp_path}/report"])
    assert len(pq.read_table(tmp_path / "report")) == 120


def test_first_cycle_end_to_end(workspace, awkward_folder, tmp_path, capsys):
    script = tmp_path / "ignore.sql"
    script.write_text(
        "UPDATE reconciliation_failures SET status = 'Ignored' WHERE id = 2;"
    )
    main(["init", workspace.root])
    main(
        [
            "daily",
            workspace.root,
            RUN_TIME_OPTION,
            *build_table_options(awkward_folder, DAILY_TABLES),
        ]
    )
    main(["script", workspace.root, str(script)])
    main(["report", workspace.root, RUN_TIME_OPTION])

    ledger_rows = collect_sorted_rows(
        workspace.ledger.read(), "id", "cycle_date", "status", "created_at"
    )
    assert ledger_rows == [
        (1, date_at_offset(0), "Unresolved", RUN_TIME),
        (2, date_at_offset(0), "Ignored", RUN_TIME),
    ]
    assert "Ignored" in capsys.readouterr().out


def test_init_imports_exported_ledger(spark, workspace, awkward_folder):
    export_path = f"{awkward_folder}/reconciliation_failures.parquet"
    main(["init", workspace.root, "--ledger", export_path])
    assert collect_sorted_rows(workspace.ledger.read()) == collect_sorted_rows(
        spark.read.parquet(export_path)
    )


def test_daily_rejects_invalid_rules(workspace, awkward_folder):
    table_options = build_table_options(awkward_folder, [*DAILY_TABLES, "check_rules"])
    with pytest.raises(SystemExit, match="unknown table"):
        main(["daily", workspace.root, *table_options])


def test_lists_queries_and_writes_query_output(spark, awkward_folder, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(
        ["query", "cycle_report", awkward_folder, "--output", str(tmp_path / "report")]
    )
    assert set(
        collect_sorted_column(
            spark.read.parquet(str(tmp_path / "report")), "cycle_date"
        )
    ) == {date_at_offset(0)}
