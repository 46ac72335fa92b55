"""Tests that each failure gets exactly one ticket and one comment across crashes and reruns."""

from __future__ import annotations

import json
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import AnalysisException

from crossfoot.functions.documents import TicketTemplate
from crossfoot.operators import tracker
from crossfoot.plans import ticketing
from crossfoot.plans.daily import run_daily_job
from crossfoot.presets import DAILY_CHECKS
from crossfoot.queries.context import Inputs
from tests.support import (
    TEST_CYCLE,
    Stopped,
    make_arrow_table,
    collect_sorted_column,
    date_at_offset,
    failure,
    make_dataframe,
    make_ledger_df,
    get_physical_plan,
    make_receipt_row,
    collect_sorted_rows,
    make_search_response_row,
    write_tables,
)

MISSING, MISMATCHED = (f"{date_at_offset(0)} - {rule.message}" for rule in DAILY_CHECKS)


@pytest.fixture
def daily(spark, workspace, tmp_path_factory):
    """Return a daily job runner that takes tracker responses. Its input tables fail both checks."""
    workspace.ledger.create_empty()

    def run(pages=(), receipts=(), cycle=TEST_CYCLE, **location_overrides):
        rows_by_table = {"actor": [(1,), (2,)], "sub_actor": []}
        rows_by_table |= {"search_responses": pages, "create_receipts": receipts}
        tables = {
            name: make_arrow_table(name, rows) for name, rows in rows_by_table.items()
        }
        folder = write_tables(tmp_path_factory.mktemp("inputs"), tables)
        locations = {
            name: f"{folder}/{name}.parquet" for name in tables
        } | location_overrides
        result_df = run_daily_job(spark, locations, workspace.root, DAILY_CHECKS, cycle)
        return [
            (route, ticket)
            for _, route, ticket in collect_sorted_rows(
                result_df, "id", "route", "ticket"
            )
        ]

    return run


@pytest.fixture
def inputs(spark, awkward_folder, workspace):
    inputs = Inputs(spark, awkward_folder)
    workspace.ledger.create(inputs.ledger())
    return inputs


def test_ticket_is_requested_then_stored_then_relinked(daily, workspace):
    pages = [make_search_response_row(1, ("KAN-1", MISSING, "To Do"))]
    assert daily(pages) == [("link", "KAN-1"), ("create", None)]
    assert workspace.comment_outbox.read().isEmpty()

    receipts = [
        make_receipt_row(5, MISMATCHED, "KAN-2"),
        make_receipt_row(6, MISSING, "KAN-9"),
    ]
    assert daily(pages, receipts) == [("link", "KAN-1"), ("create", "KAN-2")]

    pages.append(make_search_response_row(2, ("KAN-2", MISMATCHED, "To Do")))
    assert daily(pages, receipts) == [("link", "KAN-1"), ("link", "KAN-2")]
    assert workspace.ledger.read().count() == 2
    assert collect_sorted_column(workspace.ticket_outbox.read(), "summary") == [
        MISMATCHED
    ]
    ((issue_key, payload),) = collect_sorted_rows(
        workspace.comment_outbox.read(), "issue_key", "payload"
    )
    quoted_text = json.loads(payload)["body"]["content"][2]["content"][0]["text"]
    assert issue_key == "KAN-2" and DAILY_CHECKS[1].text in quoted_text


def test_late_arriving_receipt_updates_original_cycle(daily, workspace):
    daily()
    daily(receipts=[make_receipt_row(1, MISSING, "KAN-1")], cycle=TEST_CYCLE.shifted(3))
    assert collect_sorted_rows(
        workspace.ledger.read().dropna(), "cycle_date", "ticket"
    ) == [(date_at_offset(0), "KAN-1")]
    assert collect_sorted_column(workspace.comment_outbox.read(), "issue_key") == [
        "KAN-1"
    ]


def test_completed_outbox_partitions_are_not_rescanned(daily, workspace):
    late_summary = f"{date_at_offset(1)} - {DAILY_CHECKS[0].message}"
    receipts = [
        make_receipt_row(1, MISSING, "KAN-1"),
        make_receipt_row(2, MISMATCHED, "KAN-2"),
    ]
    daily(receipts=receipts)
    for outbox in (workspace.ticket_outbox, workspace.comment_outbox):
        for file_uri in outbox.read().inputFiles():
            # Corrupt the file so that any job that reads it fails.
            Path(unquote(urlparse(file_uri).path)).write_text("not Parquet")

    daily(receipts=receipts, cycle=TEST_CYCLE.shifted(1))
    daily(
        receipts=[*receipts, make_receipt_row(3, late_summary, "KAN-3")],
        cycle=TEST_CYCLE.shifted(2),
    )
    assert collect_sorted_column(
        workspace.ledger.read([date_at_offset(1)]), "ticket"
    ) == [None, "KAN-3"]
    assert collect_sorted_column(
        workspace.comment_outbox.read([date_at_offset(1)]), "issue_key"
    ) == ["KAN-3"]


def test_receipts_for_other_dates_are_filtered_before_join(daily, monkeypatch):
    join_inputs = []
    original_lookup = ticketing.lookup

    def lookup_spy(df, *args):
        if "receipt_id" in df.columns:
            join_inputs.append(
                (collect_sorted_column(df, "receipt_id"), get_physical_plan(df))
            )
        return original_lookup(df, *args)

    monkeypatch.setattr(ticketing, "lookup", lookup_spy)
    past_receipts = [
        make_receipt_row(n, f"{date_at_offset(-n)} - Check", f"KAN-{n}")
        for n in range(1, 9)
    ]
    assert ("create", "KAN-9") in daily(
        receipts=[*past_receipts, make_receipt_row(9, MISSING, "KAN-9")]
    )
    ((receipt_ids, plan),) = join_inputs
    assert (
        receipt_ids == [9]
        and f"GreaterThanOrEqual(summary,{date_at_offset(0)})" in plan
    )


@pytest.mark.parametrize("write", range(1, 12))
def test_daily_job_restart_creates_no_duplicates(
    daily, workspace, stop_at_write, write
):
    responses = [make_search_response_row(1, ("KAN-1", MISSING, "To Do"))], [
        make_receipt_row(5, MISMATCHED, "KAN-2")
    ]
    stop_at_write(write)
    with pytest.raises(Stopped):
        daily(*responses)
    assert daily(*responses) == [("link", "KAN-1"), ("create", "KAN-2")]
    output_tables = (
        workspace.ledger,
        workspace.ticket_outbox,
        workspace.comment_outbox,
    )
    assert [table.read().count() for table in output_tables] == [2, 1, 1]


@pytest.mark.parametrize("table", ["sub_actor", "search_responses"])
def test_missing_input_fails_daily_job_before_any_write(
    daily, workspace, tmp_path, table
):
    with pytest.raises(AnalysisException):
        daily(**{table: str(tmp_path / "nowhere")})
    assert (
        workspace.ledger.version().number == 1 and not workspace.ticket_outbox.exists()
    )


def test_triage_stores_links_requests_once_and_records_skip_reasons(workspace):
    rows = [
        failure(1, "Linked", ticket="OLD-1"),
        failure(2, "New", details=""),
        failure(3, "New", details='3 "é"\n'),
        failure(4, "New", details=" "),
        failure(5, "No rule"),
        failure(6, "Linked", status="Resolved"),
    ]
    workspace.ledger.create(make_ledger_df(*rows))
    catalog_df = make_dataframe("rule_catalog", [(1, "-- Linked, New, NO RULE")])
    existing_issues = [
        ("KAN-1", f"{date_at_offset(0)} - Linked", "Done"),
        ("KAN-2", f"{date_at_offset(0)} - No rule", "To Do"),
    ]
    pages_df = make_dataframe(
        "search_responses", [make_search_response_row(1, *existing_issues), (2, 500)]
    )
    for _ in range(2):
        ticketing.triage_cycle(
            workspace,
            catalog_df,
            pages_df,
            date_at_offset(0),
            TicketTemplate("OPS", "Bug"),
        )

    assert collect_sorted_rows(workspace.ledger.read().dropna(), "id", "ticket") == [
        (1, "KAN-1")
    ]
    skipped = collect_sorted_rows(
        workspace.table("skipped_failures").read(), "id", "reason"
    )
    assert skipped == [(2, "skip_empty"), (5, "skip_no_rule")]
    assert collect_sorted_column(
        workspace.table("unreadable_pages").read(), "page_no"
    ) == [2]
    (payload,) = collect_sorted_column(workspace.ticket_outbox.read(), "payload")
    fields = json.loads(payload)["fields"]
    assert (fields["project"], fields["issuetype"]) == ({"key": "OPS"}, {"name": "Bug"})
    description = fields["description"]["content"][0]["content"][0]["text"]
    assert description == 'Failure Details: 3 "é"\n\n\nFailure Message: New'


def test_resume_triage_enqueues_only_pending_requests_and_is_idempotent(workspace):
    messages = ["finished", "uncommented", "keyless answer", "unsent"]
    finished, uncommented, keyless, unsent = (
        f"{date_at_offset(0)} - {message}" for message in messages
    )
    workspace.ledger.create(
        make_ledger_df(*[failure(*row) for row in enumerate(messages)])
    )
    receipts = [
        make_receipt_row(1, finished, "K-1"),
        make_receipt_row(2, uncommented, "K-2"),
    ]
    input_dfs = (
        make_dataframe("rule_catalog", [(1, " ".join(messages))]),
        make_dataframe("search_responses", []),
        make_dataframe(
            "create_receipts", receipts + [(3, keyless, 201, "{}"), (4, unsent, 500)]
        ),
        make_dataframe("comment_receipts", [(1, "K-1", 201), (2, "K-2", 429)]),
    )
    for num_keys_to_store in (2, 0):
        actions_df = ticketing.resume_triage(workspace, *input_dfs, date_at_offset(0))
        assert actions_df.filter("store_key").count() == num_keys_to_store
        assert collect_sorted_column(workspace.ledger.read(), "ticket") == [
            None,
            None,
            "K-1",
            "K-2",
        ]
        assert collect_sorted_column(workspace.ticket_outbox.read(), "summary") == [
            unsent
        ]
        assert collect_sorted_column(workspace.comment_outbox.read(), "issue_key") == [
            "K-2"
        ]


def test_apply_receipts_updates_only_ticket_column_and_is_idempotent(workspace, inputs):
    receipts_df = inputs["create_receipts"]
    tickets_by_id = dict(
        collect_sorted_rows(
            ticketing.apply_receipts(workspace, receipts_df), "id", "ticket"
        )
    )
    assert tickets_by_id and ticketing.apply_receipts(workspace, receipts_df).isEmpty()
    expected = [
        (*row[:6], tickets_by_id.get(row[0], row[6]))
        for row in collect_sorted_rows(inputs.ledger())
    ]
    assert collect_sorted_rows(workspace.ledger.read()) == expected
    reasons = set(
        collect_sorted_column(workspace.table("keyless_receipts").read(), "reason")
    )
    assert reasons == {"no_answer", "refused", "unreadable_body", "no_key"}


def test_outbox_writes_are_idempotent(workspace, inputs):
    ledger_df = inputs.ledger()
    catalog_df = inputs["rule_catalog"]
    empty_pages_df = make_dataframe("search_responses", [])
    receipt_dfs = inputs["create_receipts"], inputs["comment_receipts"]

    def populate_outboxes():
        ticketing.request_tickets(
            workspace, ledger_df, catalog_df, empty_pages_df, date_at_offset(0)
        )
        ticketing.request_comments(workspace, ledger_df, catalog_df, *receipt_dfs)
        ticketing.request_closures(workspace, ledger_df, inputs["search_responses"])
        outboxes = (
            workspace.ticket_outbox,
            workspace.comment_outbox,
            workspace.close_outbox,
        )
        return [collect_sorted_rows(outbox.read()) for outbox in outboxes]

    first_run_rows = populate_outboxes()
    assert all(first_run_rows) and populate_outboxes() == first_run_rows


def test_outbox_returns_new_and_retryable_requests(workspace):
    statuses_by_summary = {
        "new": [],
        "timed out": [None],
        "throttled": [400, 429],
        "outage": [503, 500, 503],
        "sent": [503, 201, 503],
        "refused": [503, 400],
        "listed after all": [None],
    }
    requests = [
        (summary, date_at_offset(0), f"for {summary}")
        for summary in statuses_by_summary
    ]
    workspace.ticket_outbox.add(
        make_dataframe("summary string, cycle_date date, payload string", requests)
    )
    responses = [
        (summary, status)
        for summary, statuses in statuses_by_summary.items()
        for status in statuses
    ]
    receipts_df = make_dataframe(
        "create_receipts", [(n, *response) for n, response in enumerate(responses)] * 2
    )
    existing_issues_df = make_dataframe("summary string", [("listed after all",)])
    assert collect_sorted_rows(
        workspace.ticket_outbox.unanswered(receipts_df, existing_issues_df),
        "attempt",
        "payload",
    ) == [
        (1, "for new"),
        (2, "for timed out"),
        (3, "for throttled"),
        (4, "for outage"),
    ]


def test_resend_is_idempotent_and_reports_rejected_requests(workspace):
    retryable_summary, rejected_summary = (
        f"{date_at_offset(-2)} - {message}" for message in ("Lost", "Refused")
    )
    input_dfs = (
        make_ledger_df(
            failure(1, "Lost", on=-2),
            failure(2, "Refused", on=-2),
            failure(3, "Unsent"),
        ),
        make_dataframe("rule_catalog", [(1, "Lost Refused Unsent")]),
        make_dataframe("search_responses", []),
        make_dataframe(
            "create_receipts", [(1, retryable_summary, 503), (2, rejected_summary, 403)]
        ),
    )
    for _ in range(2):
        retries_df = ticketing.resend_failed_creates(workspace, *input_dfs)
        assert collect_sorted_rows(retries_df, "summary", "attempt") == [
            (retryable_summary, 2)
        ]
    assert collect_sorted_rows(
        workspace.ticket_outbox.unanswered(input_dfs[-1])
    ) == collect_sorted_rows(retries_df)
    assert collect_sorted_column(
        workspace.table("refused_requests").read(), "summary"
    ) == [rejected_summary]


def test_ticket_key_must_be_string_in_single_valid_json_document():
    # These response bodies are synthetic, and most are intentionally malformed.
    expected_by_body = {
        '{"id":1,"id":2,"key":"K-0","key":"K-1"}': ("K-1", None),
        '{"key":"K-1"},0] junk': (None, "unreadable_body"),
        '{"a":1,"a":1,"key":"K-1"},0] junk': (None, "unreadable_body"),
        '{"a":1,"a":NaN,"key":"K-1"}': (None, "unreadable_body"),
        '{"key":[]}': (None, "no_key"),
        '{"key":{"a":1}}': (None, "no_key"),
        '{"a":1,"a":1,"key":[]}': (None, "no_key"),
        '{"key":"[]"}': ("[]", None),
    }
    receipts_df = make_dataframe(
        "create_receipts",
        [(n, "s", 201, body) for n, body in enumerate(expected_by_body)],
    )
    parsed_rows = collect_sorted_rows(
        tracker.parse_receipts(receipts_df), "receipt_id", "issue_key", "reason"
    )
    assert [row[1:] for row in parsed_rows] == [*expected_by_body.values()]


def test_search_response_allows_duplicate_json_keys():
    body = '{"total":1,"total":1,"issues":[{"key":"K-1","id":1,"id":1,"fields":{"summary":"s"}}]}'
    pages_df = make_dataframe("search_responses", [(1, 200, body)])
    assert collect_sorted_rows(tracker.parse_issue_snapshot(pages_df)) == [
        (1, 0, "K-1", "s", None)
    ]


def test_unreadable_pages_are_reported_and_excluded_from_snapshot(workspace):
    valid_body = '{"issues":[7,{"key":"K-\\u00e9","fields":"?"}]}'
    # These response bodies are synthetic and intentionally malformed.
    trailing_data_bodies = [
        valid_body + " x",
        f"{valid_body},{valid_body}",
        valid_body + "]",
        valid_body + ",0] junk",
    ]
    malformed_bodies = [
        valid_body[:-1],
        *trailing_data_bodies,
        valid_body.replace('"', "'"),
        "",
        None,
    ]
    responses = [
        (200, valid_body),
        (200, '{"issues":[]}'),
        (200, "{}"),
        (206, valid_body),
        (None, None),
    ]
    responses += [(200, body) for body in malformed_bodies]
    pages_df = make_dataframe(
        "search_responses",
        [(page_no, *response) for page_no, response in enumerate(responses)],
    )

    issues_df = ticketing.snapshot_issues(workspace, pages_df)
    assert collect_sorted_rows(issues_df, *tracker.LISTING_ORDER, "issue_key") == [
        (0, 0, None),
        (0, 1, "K-é"),
    ]
    expected_reasons = [
        "no_issue_list",
        "error_status",
        "no_answer",
        *["unreadable_body"] * len(malformed_bodies),
    ]
    unreadable_pages = collect_sorted_rows(
        workspace.table("unreadable_pages").read(), "page_no", "reason"
    )
    assert unreadable_pages == list(enumerate(expected_reasons, start=2))
