"""Query tests on small datasets with expected results calculated by hand, independently of SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from crossfoot.queries.registry import QUERIES
from crossfoot.sources.schemas import LEDGER_TABLE
from tests.support import (
    RUN_TIME,
    make_arrow_table,
    timestamp_at_offset,
    date_at_offset,
    failure,
    make_receipt_row,
    collect_sorted_rows,
    make_search_response_row,
    write_tables,
)

RESOLVED_STATUS = "Resolved"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables; `ledger` is the failure ledger."""

    def run_query(query_name: str, **tables) -> list[tuple]:
        tables[LEDGER_TABLE] = tables.pop("ledger", [])
        data_dir = write_tables(
            tmp_path,
            {name: make_arrow_table(name, rows) for name, rows in tables.items()},
        )
        return collect_sorted_rows(QUERIES[query_name](spark, data_dir))

    return run_query


def actor(key, first="Ada", last="Moss", stamp=RUN_TIME) -> tuple:
    return key, first, last, stamp


def fee(line, amount, currency="EUR", payee=1, note=None) -> tuple:
    return 1, line, payee, date_at_offset(0), amount and Decimal(amount), currency, note


def make_change_row(
    change_id, key, first, changed_day_offset, applied_day_offset, op="update"
) -> tuple:
    applied_at = (
        None
        if applied_day_offset is None
        else timestamp_at_offset(days=applied_day_offset)
    )
    return (
        change_id,
        op,
        key,
        first,
        "Moss",
        None,
        timestamp_at_offset(days=changed_day_offset),
        applied_at,
    )


def test_two_way_diff(run):
    source = [
        *map(actor, [None, None, 1, 2, 2, 3]),
        actor(4, last=None, stamp=timestamp_at_offset(days=1)),
    ]
    assert run("two_way_diff", actor=source, sub_actor=map(actor, [1, 2, 4, 5])) == [
        (None, "null_key", 2, None),
        (2, "source_repeated", 2, None),
        (3, "source_only", 1, None),
        (4, "changed", 1, "last_name,last_update"),
        (5, "target_only", 0, None),
    ]


def test_find_missing_key_ranges(run):
    source = map(actor, [-1, 2, 2, 6, 7, 9, None])
    target = map(actor, [4, 7])
    assert run("missing_key_runs", actor=source, sub_actor=target) == [
        (-1, 6, 3, 4),
        (9, 9, 1, 1),
    ]


def test_classify_mismatches(run):
    cases = {
        "null_value": (None, "Moss"),
        "swapped": ("Moss", "Ada"),
        "spaces": (" Ada", "Moss "),
        "case": ("ADA", "Moss"),
        "accents": ("Adá", "Möss"),
        "truncated": ("Adam", "Mossberg"),
        "other": (" ADA", "Moss"),
    }
    source = [actor(key, *names) for key, names in enumerate([*cases.values(), ()])]
    actual = run("mismatch_causes", actor=source, sub_actor=map(actor, range(8)))
    assert [(row[0], row[-1]) for row in actual] == [*enumerate(cases)]


def test_bisect_differences(run):
    source = map(actor, [-1, 5, 300, None])
    target = [actor(5), actor(300, "Eve")]
    expected = [(256**power, -(256**power), 1, 0) for power in range(7)]
    expected += [(1, 300, 1, 1), (256, 256, 1, 1)] + [
        (256**p, 0, 2, 2) for p in range(2, 7)
    ]
    assert run("bisect_differences", actor=source, sub_actor=target) == sorted(expected)


def test_keyless_row_diff(run):
    source = [fee(1, "5"), fee(1, "5"), fee(2, None), fee(3, "7")]
    target = [fee(1, "5"), fee(2, None), fee(3, "7", note="")]
    assert run("keyless_row_diff", fee_line=source, sub_fee_line=target) == [
        (*fee(1, "5"), 2, 1),
        (*fee(3, "7"), 1, 0),
        (*fee(3, "7", note=""), 0, 1),
    ]


def test_compute_control_totals(run):
    source = [fee(1, "5"), fee(2, None), fee(3, "2", None)]
    target = [fee(1, "5"), fee(3, "2", None), fee(4, "-3", "eur")]
    assert run("control_totals", fee_line=source, sub_fee_line=target) == [
        (date_at_offset(0), None, 1, 1, 2, 2, 0, True),
        (date_at_offset(0), "EUR", 2, 1, 5, 5, 0, False),
        (date_at_offset(0), "eur", 0, 1, 0, -3, -3, False),
    ]


def test_column_profile_compare(run):
    source = [fee(9, "-0.5"), fee(10, "3")]
    target = [fee(9, "-0.5", note=""), fee(10, None)]
    assert run("column_profile_compare", fee_line=source, sub_fee_line=target) == [
        ("actor_id", 0, 0, 1, 1, "1", "1", "1", "1", True),
        ("amount", 0, 1, 2, 1, "-0.50", "-0.50", "3.00", "-0.50", False),
        ("currency", 0, 0, 1, 1, "EUR", "EUR", "EUR", "EUR", True),
        ("line_no", 0, 0, 2, 2, "9", "9", "10", "10", True),
        ("note", 2, 1, 0, 1, None, "", None, "", False),
        ("production_id", 0, 0, 1, 1, "1", "1", "1", "1", True),
        ("work_date", 0, 0, 1, 1, *["2024-01-09"] * 4, True),
    ]


def test_summarize_amount_errors(run):
    amounts = ["2.50", None, "-2.50", "250", "3", "2.49", "9"]
    source = [fee(line, "2.50") for line in [*range(8), 7]]
    target = [*map(fee, range(8), [*amounts, "1"])]
    actual = run("amount_error_causes", fee_line=source, sub_fee_line=target)
    assert [
        (cause, line_count, str(net), str(gross))
        for _, cause, line_count, net, gross in actual
    ] == [
        ("factor_of_100", 1, "247.50", "247.50"),
        ("null_value", 1, "-2.50", "2.50"),
        ("off_by_cents", 1, "-0.01", "0.01"),
        ("other", 1, "6.50", "6.50"),
        ("sign_flipped", 1, "-5.00", "5.00"),
        ("whole_units", 1, "0.50", "0.50"),
    ]


def test_bad_row_impact(run):
    source = [actor(1), actor(2), actor(2), actor(3, "Eve"), actor(4, None)]
    fee_lines = [
        fee(n, "10", payee=payee) for n, payee in enumerate([1, 2, 2, 3, 4, 9, None])
    ]
    tables = {
        "sub_actor": map(actor, [1, 3, 4]),
        "fee_line": [*fee_lines, fee(8, "1", "USD")],
    }
    assert run("bad_row_impact", actor=source, **tables) == [(1, "EUR", 7, 3, 2, 30)]


def test_stale_row_diagnosis(run):
    change_log = [
        make_change_row(1, 2, "Old", -3, -3),
        make_change_row(2, 3, "Old", -3, -3),
        make_change_row(3, 3, "Ada", -2, None),
        make_change_row(4, 4, "Ada", -2, -2),
    ]
    target = [actor(2, "Old"), actor(3, "Old"), actor(4, "Odd"), actor(5)]
    actual = run(
        "stale_row_diagnosis",
        actor=map(actor, range(1, 6)),
        sub_actor=target,
        actor_changes=change_log,
    )
    assert actual == [
        (1, "no_changes", None, None),
        (2, "not_captured", 1, 1),
        (3, "not_applied", 3, 2),
        (4, "altered_in_target", 4, None),
    ]


def test_bad_key_turnover(run):
    change_log = [
        make_change_row(1, 1, "Ada", -3, -1),
        make_change_row(2, 2, "Ben", -2.5, None),
        make_change_row(3, 3, "Cy", -9, -9),
    ]
    inactive_days = [(date_at_offset(offset), 0, 0, 0) for offset in range(-29, -3)]
    active_days = [
        (date_at_offset(-3), 1, 0, 0),
        (date_at_offset(-2), 1, 1, 0),
        (date_at_offset(-1), 0, 1, 1),
        (date_at_offset(0), 0, 1, 0),
    ]
    assert (
        run("bad_key_turnover", actor_changes=change_log) == inactive_days + active_days
    )


def test_rekey_crosswalk(run):
    source = [
        *map(actor, [1, 2, 3, 4]),
        actor(5, "Ben"),
        actor(5, "Ben"),
        actor(6, None),
    ]
    target = [*map(actor, [2, 11, 12]), actor(13, "Ben")]
    pairs = run("rekey_crosswalk", actor=source, sub_actor=target)
    assert pairs == [(11, 1, True), (12, 3, True), (13, 5, False)]


# No run was recorded on day -3, so the first failure episode spans that gap.
FAILURE_ROWS = [
    failure(1, on=-5),
    failure(2, on=-4, ticket="K-1"),
    failure(3, on=-2, ticket="K-2"),
    failure(4, on=-2, ticket=""),
    failure(5, "Other", on=-1, status=RESOLVED_STATUS),
    failure(6, on=0),
    failure(7, on=None),
]


def test_find_failure_episodes(run):
    assert run("failure_episodes", ledger=FAILURE_ROWS) == [
        ("Check", date_at_offset(-5), date_at_offset(-2), 3, 4, 2, date_at_offset(-1)),
        ("Check", date_at_offset(0), date_at_offset(0), 1, 1, 0, None),
        ("Other", date_at_offset(-1), date_at_offset(-1), 1, 1, 0, date_at_offset(0)),
    ]


def test_carry_ticket_forward(run):
    assert run("carry_ticket_forward", ledger=FAILURE_ROWS) == [
        (1, date_at_offset(-5), None, False),
        (2, date_at_offset(-5), "K-1", False),
        (3, date_at_offset(-5), "K-1", True),
        (4, date_at_offset(-5), "K-1", False),
        (5, date_at_offset(-1), None, False),
        (6, date_at_offset(0), None, False),
    ]


def test_daily_ledger_summary(run):
    assert run("daily_ledger_summary", ledger=FAILURE_ROWS) == [
        (date_at_offset(-5), 1, 1, 0, 1, 1, 0, 1),
        (date_at_offset(-4), 1, 1, 0, 1, 0, 0, 2),
        (date_at_offset(-3), 0, 0, 0, 0, 0, 1, 2),
        (date_at_offset(-2), 2, 2, 0, 1, 1, 0, 4),
        (date_at_offset(-1), 1, 0, 1, 1, 1, 1, 4),
        (date_at_offset(0), 1, 1, 0, 1, 1, 1, 5),
    ]


def test_build_check_scorecard(run):
    december = dt.date(2023, 12, 1)
    january = dt.date(2024, 1, 1)
    ledger = [*FAILURE_ROWS, failure(8, "Other", on=-11), failure(9, on=-10)]
    assert run("check_scorecard", ledger=ledger) == [
        (december, "Check", 1, 0.5, 1, 1),
        (december, "Other", 1, 0.5, 1, 1),
        (january, "Check", 4, pytest.approx(0.2), 1, 1),
        (january, "Other", 1, pytest.approx(0.8), 1, 2),
    ]


def test_find_false_resolutions(run):
    details = ["5 row(s)", "9 row(s)", "20 row(s)", "5 line(s)", "no count"]
    ledger = [
        failure(n, details=text, on=-1, status=RESOLVED_STATUS)
        for n, text in enumerate(details)
    ]
    ledger += [
        failure(7, on=-1),
        failure(8, details="3 row(s)"),
        failure(9, details="9 row(s)"),
    ]
    assert run("false_resolutions", ledger=ledger) == [
        (0, date_at_offset(-1), 5, 9, "worse"),
        (1, date_at_offset(-1), 9, 9, "same"),
        (2, date_at_offset(-1), 20, 9, "better"),
    ]


def test_failure_count_spikes(run):
    counts = [
        (-29, 900),
        (-28, 1),
        (-5, 2),
        (-4, 3),
        (-3, 4),
        (-2, 9),
        (-1, 8),
        (0, 5),
        (0, 6),
    ]
    ledger = [
        failure(n, details=f"{bad_row_count} row(s)", on=offset)
        for n, (offset, bad_row_count) in enumerate(counts)
    ]
    assert run("failure_count_spikes", ledger=ledger) == [
        ("Check", date_at_offset(0), 11, 3.5, 6)
    ]


def test_open_backlog_aging(run):
    day_offsets = [1, -1, -2, -7, -8, -30, -31, None]
    ledger = [
        failure(n, on=offset, ticket=["", "K-1"][n % 2])
        for n, offset in enumerate(day_offsets)
    ]
    ledger += [failure(20, on=-99, status=RESOLVED_STATUS), failure(21, None, on=None)]
    assert run("open_backlog_aging", ledger=ledger) == [
        (None, 1, 0, 0, 0, 0, 1, 1, None),
        ("Check", 8, 2, 2, 2, 1, 1, 4, date_at_offset(-31)),
    ]


TICKET_SUMMARY = f"{date_at_offset(0)} - Check"
SEARCH_RESPONSE_ROWS = [
    make_search_response_row(
        1,
        ("K-9", TICKET_SUMMARY, "Done"),
        ("K-2", TICKET_SUMMARY, "To Do"),
        ("K-5", "Lunch", "To Do"),
    ),
    make_search_response_row(
        2,
        ("K-9", TICKET_SUMMARY, "Done"),
        ("K-3", TICKET_SUMMARY, "To Do"),
        ("K-6", "Lunch", "To Do"),
    ),
]


def test_find_duplicate_tickets(run):
    ledger = [
        failure(1, ticket="K-2"),
        failure(2, ticket="K-2"),
        failure(3, "Other", ticket="K-3"),
    ]
    actual = run(
        "duplicate_tickets", ledger=ledger, search_responses=SEARCH_RESPONSE_ROWS
    )
    assert actual == [
        (TICKET_SUMMARY, "K-2", "K-9", 2),
        (TICKET_SUMMARY, "K-3", "K-9", 0),
    ]


def test_ticket_link_audit(run):
    ledger = [failure(n, ticket=key) for n, key in enumerate(["K-2", "", "K-0", "K-5"])]
    ledger += [failure(4, "Other"), failure(5, "Other", status=RESOLVED_STATUS)]
    assert run(
        "ticket_link_audit", ledger=ledger, search_responses=SEARCH_RESPONSE_ROWS
    ) == [
        (1, "", "not_linked"),
        (2, "K-0", "unknown_key"),
        (3, "K-5", "wrong_summary"),
        (4, None, "no_ticket"),
    ]


def make_response_rows(*statuses: tuple[str, int | None]) -> list[tuple]:
    return [
        (n, subject, status, None, timestamp_at_offset(hours=n))
        for n, (subject, status) in enumerate(statuses)
    ]


def test_build_create_retry_queue(run):
    receipts = make_response_rows(
        ("a", 400), ("a", None), ("b", 503), ("b", 499), ("c", 201), ("c", 500)
    )
    receipts += [receipts[0], (9, TICKET_SUMMARY, 429, None, RUN_TIME)]
    assert run(
        "create_retry_queue",
        create_receipts=receipts,
        search_responses=SEARCH_RESPONSE_ROWS,
    ) == [
        ("a", 2, None, timestamp_at_offset(hours=1), "retry"),
        ("b", 2, 499, timestamp_at_offset(hours=3), "needs_attention"),
    ]


def test_comment_retry_queue(run):
    receipts = make_response_rows(
        ("K-1", 429), ("K-2", 404), ("K-3", 500), ("K-3", 201)
    )
    assert run("comment_retry_queue", comment_receipts=receipts * 2) == [
        ("K-1", 1, 429, timestamp_at_offset(hours=0), "retry"),
        ("K-2", 1, 404, timestamp_at_offset(hours=1), "needs_attention"),
    ]


def test_ticket_delivery_funnel(run):
    ledger = [failure(n, message) for n, message in enumerate("aabcd")] + [
        failure(9, on=-1)
    ]
    summary_a, summary_b, summary_c = (
        f"{date_at_offset(0)} - {message}" for message in "abc"
    )
    tables = {
        "create_receipts": [
            make_receipt_row(1, summary_a, "K-1"),
            make_receipt_row(2, summary_b, "K-2"),
            (3, summary_c, 503),
        ],
        "comment_receipts": make_response_rows(
            ("K-1", 201), ("K-1", 201), ("K-2", 500)
        ),
    }
    actual = run("ticket_delivery_funnel", ledger=ledger, **tables)
    assert actual == [(date_at_offset(-1), 1, 0, 0, 0), (date_at_offset(0), 4, 3, 2, 1)]
