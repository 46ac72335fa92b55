"""Tests for the failure lifecycle in a persisted ledger."""

from __future__ import annotations

import datetime as dt

import pytest

from crossfoot.cycle import Cycle
from crossfoot.operators.rules import SqlRule, evaluate_rules, read_rules
from crossfoot.operators.triage import compute_rule_coverage
from crossfoot.plans import checks, upkeep
from crossfoot.presets import ACTORS, DAILY_CHECKS
from crossfoot.queries.context import Inputs
from tests.support import (
    TEST_CYCLE,
    Stopped,
    collect_sorted_column,
    date_at_offset,
    failure,
    make_dataframe,
    make_ledger_df,
    collect_sorted_rows,
)

OPEN, DONE = "Unresolved", "Resolved"
RULE = SqlRule(rule_id=1, message="Check", text="SELECT * FROM bad")


@pytest.fixture
def ledger(workspace):
    workspace.ledger.create_empty()
    return workspace.ledger


@pytest.fixture
def inputs(spark, awkward_folder):
    return Inputs(spark, awkward_folder)


def run(ledger, offset: int, bad_rows: int, **options) -> None:
    tables = {"bad": ledger.spark.range(bad_rows)}
    checks.run_cycle(ledger, [RULE], tables, TEST_CYCLE.shifted(offset), **options)


@pytest.mark.parametrize(
    ("runs", "expected"),
    [
        pytest.param([(0, 5), (1, 0)], [(1, 0, DONE)], id="fixed"),
        pytest.param([(0, 5), (1, 1)], [(1, 0, DONE)], id="one bad row is tolerated"),
        pytest.param([(0, 5), (1, 5)], [(1, 0, OPEN), (2, 1, OPEN)], id="unchanged"),
        pytest.param(
            [(0, 5), (1, 6)], [(1, 0, DONE), (2, 1, OPEN)], id="another count"
        ),
        pytest.param(
            [(0, 5), (1, 5), (2, 0)], [(1, 0, OPEN), (2, 1, DONE)], id="one day back"
        ),
        pytest.param([(0, 5), (2, 0)], [(1, 0, OPEN)], id="skipped day"),
        pytest.param(
            [(0, 5), (1, 0), (1, 5)], [(1, 0, DONE), (2, 1, OPEN)], id="no reopening"
        ),
        pytest.param([(0, 5), (0, 5)], [(2, 0, OPEN)], id="rerun"),
        pytest.param([(0, 5), (0, 0)], [], id="clean rerun"),
    ],
)
def test_failure_lifecycle(ledger, runs, expected):
    for offset, bad_rows in runs:
        run(ledger, offset, bad_rows)
    ledger_rows = collect_sorted_rows(ledger.read(), "id", "cycle_date", "status")
    assert ledger_rows == [
        (row_id, date_at_offset(offset), status) for row_id, offset, status in expected
    ]


def test_matching_on_message_keeps_failure_open_when_count_increases(ledger):
    run(ledger, 0, 5)
    run(ledger, 1, 6, match_on=["failure_message"])
    assert collect_sorted_column(ledger.read(), "status") == [OPEN, OPEN]


def test_interrupted_cycle_leaves_ledger_unchanged_and_succeeds_on_retry(
    ledger, stop_at_write
):
    existing_failures = [
        failure(n, on=offset, ticket="T") for n, offset in enumerate([None, -2, -1, 0])
    ]
    ledger.append(make_ledger_df(*existing_failures))
    rows_before = collect_sorted_rows(ledger.read())
    unaffected_files = set(ledger.read([None, date_at_offset(-2)]).inputFiles())
    stop_at_write(1)
    with pytest.raises(Stopped):
        run(ledger, 0, 9)
    assert collect_sorted_rows(ledger.read()) == rows_before

    run(ledger, 0, 9)
    expected = [(0, OPEN, "T"), (1, OPEN, "T"), (2, DONE, "T"), (4, OPEN, None)]
    assert collect_sorted_rows(ledger.read(), "id", "status", "ticket") == expected
    assert unaffected_files < set(ledger.read().inputFiles())


def test_cycle_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        Cycle(dt.datetime(2024, 1, 9))


def test_suite_appends_idempotently_in_rule_order_and_writes_catalog(
    spark, workspace, ledger
):
    ledger.append(make_ledger_df(failure(10, "Another suite's"), failure(11, None)))
    rules = [
        SqlRule(rule_id=7, message="Also isn't right", text="SELECT * FROM bad"),
        SqlRule(rule_id=3, message="Wrong", text="SELECT * FROM bad WHERE id > 0"),
        SqlRule(rule_id=5, message="Fine", text="SELECT * FROM bad WHERE id < 0"),
    ]
    for _ in range(2):
        checks.run_rules(workspace, "mine", rules, {"bad": spark.range(3)}, TEST_CYCLE)
    messages = [
        message
        for _, message in collect_sorted_rows(ledger.read(), "id", "failure_message")
    ]
    assert messages == ["Another suite's", None, "Wrong", "Also isn't right"]
    coverage_df = compute_rule_coverage(
        ledger.read(), workspace.table("mine_catalog").read()
    )
    assert collect_sorted_column(coverage_df, "ordinal") == [None, 3, 7]


@pytest.mark.parametrize("write", [3, 4])
def test_suite_preserves_failures_from_other_writers(
    spark, workspace, ledger, stop_at_write, write
):
    def run_suite(bad_rows: int) -> None:
        checks.run_rules(
            workspace, "mine", [RULE], {"bad": spark.range(bad_rows)}, TEST_CYCLE
        )

    external_failures = [
        failure(1, details="3 row(s)", ticket="K-1"),
        failure(2, ticket="K-2"),
    ]
    ledger.append(make_ledger_df(external_failures[0]))
    stop_at_write(write)
    with pytest.raises(Stopped):
        run_suite(3)
    ledger.append(make_ledger_df(external_failures[1]))
    run_suite(3)
    assert collect_sorted_rows(ledger.read()) == [
        *external_failures,
        failure(3, details="3 row(s)"),
    ]
    run_suite(0)
    assert collect_sorted_rows(ledger.read()) == external_failures


def test_violations_are_weighted_only_when_weight_column_is_set(spark):
    weighted_rule = SqlRule(
        rule_id=2, message="Sum", text=RULE.text, weight_column="bad_rows"
    )
    outcomes_df = evaluate_rules(
        spark,
        [RULE, weighted_rule],
        {"bad": make_dataframe("bad_rows int", [(0,)] * 3)},
    )
    assert collect_sorted_rows(outcomes_df, "rule_id", "bad_rows") == [(1, 3), (2, 0)]


def test_batched_suite_runs_as_one_cycle_and_handles_duplicate_keys(
    ledger, monkeypatch
):
    monkeypatch.setattr("crossfoot.operators.rules.RULES_PER_PLAN", 4)
    comparison_fields = (
        "",
        "actor",
        "sub_actor",
        ["actor_id"],
        ["first_name"],
        True,
        False,
        0,
    )
    rules_df = make_dataframe(
        "check_rules", [(n, f"Rule {n}", *comparison_fields) for n in range(9)]
    )
    tables = {
        "actor": make_dataframe("actor", [(1, "a")]),
        "sub_actor": make_dataframe("actor", [(1, "b")] * 3),
    }
    checks.run_cycle(ledger, read_rules(rules_df, tables)[0], tables, TEST_CYCLE)
    ledger_rows = collect_sorted_rows(
        ledger.read(), "id", "failure_message", "failure_details"
    )
    assert ledger_rows == [(n + 1, f"Rule {n}", "1") for n in range(9)]


def test_invalid_rule_is_reported_without_blocking_valid_rules(workspace, ledger):
    rule_rows = [
        (1, "Lost", " lost", "actor", "sub_actor", ["actor_id"], [], True, False, 0),
        (2, "Odd", " odd", "actor", "sub_actor", ["actor_id"], ["age"], True, False, 0),
    ]
    tables = {
        "actor": make_dataframe("actor", [(1,)]),
        "sub_actor": make_dataframe("actor", []),
    }
    checks.run_configured_rules(
        workspace, make_dataframe("check_rules", rule_rows), tables, TEST_CYCLE
    )
    assert collect_sorted_rows(ledger.read(), "failure_details", "status") == [
        ("1 lost", OPEN)
    ]
    problems = collect_sorted_column(workspace.table("invalid_rules").read(), "problem")
    assert problems == ["actor has no column age"]


def test_replay_cycles_is_idempotent(ledger, inputs):
    def replay():
        changes_df = inputs["actor_changes"]
        checks.replay_cycles(
            ledger, changes_df, ACTORS, DAILY_CHECKS, TEST_CYCLE.shifted(-4), cycles=5
        )
        return collect_sorted_rows(ledger.read().drop("id"))

    first_run_rows = replay()
    assert first_run_rows and replay() == first_run_rows


@pytest.mark.parametrize("job", ["stale", "tracker"])
def test_upkeep_updates_only_reported_statuses_and_is_idempotent(
    workspace, inputs, job
):
    def resolve_failures():
        if job == "stale":
            return upkeep.close_stale_failures(workspace.ledger)
        return upkeep.sync_ticket_status(workspace.ledger, inputs["search_responses"])

    workspace.ledger.create(inputs.ledger())
    resolved_ids = set(collect_sorted_column(resolve_failures(), "id"))
    assert resolved_ids and resolve_failures().isEmpty()
    assert collect_sorted_rows(workspace.ledger.read()) == [
        (*row[:4], DONE if row[0] in resolved_ids else row[4], *row[5:])
        for row in collect_sorted_rows(inputs.ledger())
    ]


def test_resolve_previous_cycle_persists_statuses_and_is_idempotent(ledger):
    previous_failures = [
        failure(2, on=-1),
        failure(3, details="9 row(s)", on=-1, status="Ignored"),
    ]
    ledger.append(
        make_ledger_df(failure(1, "Old", on=-2), *previous_failures, failure(4))
    )
    for _ in range(2):
        upkeep.resolve_previous_cycle(ledger, TEST_CYCLE)
        statuses = collect_sorted_rows(ledger.read(), "id", "status")
        assert statuses == [(1, OPEN), (2, OPEN), (3, DONE), (4, OPEN)]


@pytest.mark.parametrize("write", [1, 2])
def test_archive_retry_does_not_lose_or_duplicate_rows(
    workspace, ledger, stop_at_write, write
):
    archivable_failures = [
        failure(1, on=-91, status=DONE),
        failure(2, on=-150, status=DONE),
    ]
    retained_failures = [
        failure(3, on=-91),
        failure(4, on=-90, status=DONE),
        failure(5, on=None, status=DONE),
    ]
    ledger.append(make_ledger_df(*archivable_failures, *retained_failures))
    archive = workspace.table("archive", upkeep.ARCHIVE_MONTH)
    stop_at_write(write)
    with pytest.raises(Stopped):
        upkeep.archive_resolved(ledger, archive, date_at_offset(0))

    upkeep.archive_resolved(ledger, archive, date_at_offset(0))
    assert (
        collect_sorted_rows(archive.read().drop(upkeep.ARCHIVE_MONTH))
        == archivable_failures
    )
    assert collect_sorted_rows(ledger.read()) == retained_failures

    upkeep.archive_resolved(ledger, archive, date_at_offset(1))
    assert collect_sorted_column(archive.read(), "id") == [1, 2, 4]
    assert len(archive.version().folders) == 2
