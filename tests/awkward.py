"""Small, randomly generated test tables in which nearly every row is an edge case.

Values are drawn from small pools, so keys, contents and summaries collide frequently. The
malformed JSON and names are intentional.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pyarrow as pa

from crossfoot.presets import COMPLETENESS_CHECK, VALUE_CHECK
from tests.support import (
    RUN_TIME,
    make_arrow_table,
    timestamp_at_offset,
    date_at_offset,
)

VALID_NAMES = [
    "Ada",
    "ada",
    "Ada ",
    " Ada",
    "Ad",
    "Áda",
    "A\u0301da",
    "",
    "Moss",
    "𠮷" * 45,
]
NAMES = [*VALID_NAMES, None, "x" * 46]
KEYS = [*range(-3, 70), 255, 256, 65_535, 65_536, -257, 2**40, -(2**40)]
TIMESTAMPS = [
    timestamp_at_offset(days=-300),
    timestamp_at_offset(days=-1),
    timestamp_at_offset(days=-1, seconds=1),
    timestamp_at_offset(days=4000),
]

MESSAGES = [
    *(COMPLETENESS_CHECK.message, VALUE_CHECK.message),
    *(
        "Rows lost",
        "Rows lost in [a_%]",
        "ROWS LOST",
        'Says "é"\\\n𠮷',
        "Retired",
        " ",
        "",
        None,
    ),
]
DETAILS = [
    "2 row(s)",
    "2 row(s)",
    "90 row(s)",
    "007 a\nb",
    "1234567890123 x",
    "5",
    " ",
    "",
    None,
]
LEDGER_DAYS = [
    0,
    0,
    0,
    -1,
    -1,
    -1,
    -2,
    -4,
    *range(-22, -7),
    -31,
    -32,
    -33,
    -90,
    -91,
    None,
]
TICKETS = [f"KAN-{number}" for number in range(40)]

CATALOG = [
    "-- start afresh; no more\nDELETE FROM reconciliation_failures WHERE cycle_date = CURDATE()",
    *[
        "INSERT INTO reconciliation_failures (cycle_date, failure_message, failure_details)\n"
        f"SELECT CURRENT_DATE, '{rule.message}', n || '{rule.details_suffix}'\n"
        f"FROM (SELECT count(*) AS n FROM ({rule.text})) WHERE n > 1"
        for rule in (COMPLETENESS_CHECK, VALUE_CHECK)
    ],
    "-- Rows lost in [a_%]\nSELECT 1 FROM elsewhere",
    "SELECT 'Rows lost', 'Says \"é\"\\\n𠮷'\tFROM elsewhere",
    "UPDATE reconciliation_failures SET status = 'Resolved'\n"
    "WHERE id IN (SELECT id FROM cleared_yesterday)",
]


def make_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    """Generate every input table that the built-in queries read."""
    rng = random.Random(seed)
    actors = _make_actors(rng)
    fee_lines = _make_fee_lines(rng)
    rows_by_table = {
        "actor": actors,
        "sub_actor": _make_target_actors(rng, actors),
        "actor_changes": _with_duplicates(rng, _make_changes(rng)),
        "fee_line": fee_lines,
        "sub_fee_line": _make_target_fee_lines(rng, fee_lines),
        "reconciliation_failures": _ledger(rng),
        "rule_catalog": list(enumerate(CATALOG, start=1))[::-1],
        "check_rules": _make_check_rules(rng),
        "search_responses": [
            _make_search_page(rng, page) for page in rng.sample(range(60), 40)
        ],
        "create_receipts": _with_duplicates(rng, _make_create_receipts(rng)),
        "comment_receipts": _with_duplicates(rng, _make_comment_receipts(rng)),
    }
    return {
        name: make_arrow_table(name, rows) for name, rows in rows_by_table.items()
    } | _make_warehouse_tables(rng)


def _sample_rows(rng, count, *pools):
    return [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _make_actors(rng):
    rows = _sample_rows(rng, 45, [*KEYS, None, None], NAMES, NAMES, [*TIMESTAMPS, None])
    return _with_duplicates(
        rng, rows + _sample_rows(rng, 15, KEYS, ["Ada"], ["Moss", "Ad"], TIMESTAMPS[:2])
    )


def _make_target_actors(rng, actors):
    source_by_key = {
        row[0]: row[1:] for row in actors if None not in row and "x" * 46 not in row
    }
    rows = []
    for key in rng.sample(KEYS, 55):
        (common_values,) = _sample_rows(rng, 1, ["Ada"], ["Moss", "Ad"], TIMESTAMPS[:2])
        first_name, last_name, timestamp = original = source_by_key.get(
            key, common_values
        )
        swapped = (last_name, first_name, timestamp)
        renamed = (rng.choice(VALID_NAMES), last_name, timestamp)
        rows.append(
            (key, *rng.choice([original, original, swapped, renamed, common_values]))
        )
    return rows


def _make_changes(rng):
    rows = []
    for change_id in rng.sample(range(1000), 200):
        offset = rng.choice([-40, -29, -28, -9, -2, -1, 0, 1])
        changed_at = timestamp_at_offset(days=offset, seconds=rng.randint(-1, 1))
        lag = rng.choice([None, -5, 0, 0.5, 300, 300.9, 301, 86_400, 400_000])
        applied_at = None if lag is None else changed_at + dt.timedelta(seconds=lag)
        op = rng.choice(["insert", "update", "update", "delete"])
        names = None, None
        if op != "delete":
            names = rng.choice(NAMES), rng.choice(["Moss", None, "Ad"])
        timestamp = rng.choice([None, None, *TIMESTAMPS[:2]])
        rows.append(
            (
                change_id,
                op,
                rng.choice(KEYS[:50]),
                *names,
                timestamp,
                changed_at,
                applied_at,
            )
        )
    return rows


_FEE_POOLS = (
    [*range(6), None],
    [*range(14), None],
    [*KEYS[:20], None],
    [date_at_offset(-1), date_at_offset(-2), date_at_offset(-3), None],
    [*map(Decimal, ["0.00", "-0.50", "0.01", "0.02", "9999999999.99"]), None],
    ["EUR", "eur", None],
    ["", 'a,"b"\n', "𠮷", "～", None],
    [
        timestamp_at_offset(days=-2),
        timestamp_at_offset(days=-1, hours=-6),
        timestamp_at_offset(hours=-6, seconds=-1),
        None,
    ],
)


def _make_fee_lines(rng):
    low_volume_day_rows = [
        (9, 1, 1, date_at_offset(-20), Decimal(1)),
        (9, 2, 1, date_at_offset(-21), Decimal(1)),
    ]
    return (
        _with_duplicates(rng, _sample_rows(rng, 90, *_FEE_POOLS)) + low_volume_day_rows
    )


def _make_target_fee_lines(rng, source_lines):
    rows = [source_lines[-1], (9, 3, 1, dt.date(1970, 1, 1))]
    for line in rng.sample(source_lines[:-2], 80):
        values = list(line)
        changed_index = rng.randrange(2, 12)
        if changed_index < 7:
            values[changed_index] = rng.choice(_FEE_POOLS[changed_index])
        delay = rng.choice([-301, -300, -0.5, 0, 1.5, 86_400, 86_400.5])
        rows.append((*values[:7], line[7] and line[7] + dt.timedelta(seconds=delay)))
    return rows + rows[2:10]


def _ledger(rng):
    statuses = [
        "Unresolved",
        "Unresolved",
        "Unresolved",
        "Resolved",
        "Resolved",
        "resolved",
        None,
    ]
    timestamps = [
        timestamp_at_offset(hours=-2),
        timestamp_at_offset(hours=-1),
        RUN_TIME,
        None,
    ]
    tickets = TICKETS + [None, ""] * 15
    rows = _sample_rows(
        rng, 500, MESSAGES, DETAILS, LEDGER_DAYS, statuses, timestamps, tickets
    )
    return [
        (
            row_id,
            message,
            details,
            None if offset is None else date_at_offset(offset),
            *rest,
        )
        for row_id, (message, details, offset, *rest) in zip(
            rng.sample(range(2000), 500), rows
        )
    ]


def _make_summary(rng):
    return f"{date_at_offset(rng.choice([0, 0, *range(-25, 0)]))} - {rng.choice(MESSAGES[:-1])}"


def _make_check_rules(rng):
    duplicate_columns = ["actor_id", "last_name"] * 2
    actor_columns = [
        [],
        ["first_name"],
        ["last_name", "last_update"],
        duplicate_columns,
    ]
    fee_keys = [["production_id"], ["line_no", "production_id"]]
    option_pools = [True, False], [True, False], [-1, 1, 40]
    actor_tables = ["actor", "sub_actor"]
    fee_tables = ["fee_line", "sub_fee_line"]
    rules = [
        *_sample_rows(
            rng,
            7,
            actor_tables,
            actor_tables,
            [["actor_id"]],
            actor_columns,
            *option_pools,
        ),
        *_sample_rows(
            rng,
            7,
            fee_tables[:1],
            fee_tables[1:],
            fee_keys,
            [["note"], ["amount", "currency"]],
            *option_pools,
        ),
        ("actor", "agent", ["actor_id"], [], True, False, 1),
        ("actor", "sub_actor", ["ACTOR_ID"], [], True, False, 1),
        ("actor", "fee_line", ["actor_id"], ["note"], True, False, 1),
        ("actor", "sub_actor", [], [], True, False, 1),
        ("actor", "sub_actor", ["actor_id"], [None], True, False, 1),
        ("actor", "sub_actor", ["actor_id"], [], True, None, 1),
    ]
    return [
        (rule_id, f"Rule {rule_id}", " bad", *rule)
        for rule_id, rule in enumerate(rules)
    ][::-1]


def _make_search_page(rng, page_no):
    def make_issue():
        status = rng.choice(
            [{"name": "Done"}, {"name": "To Do"}, {"name": "done"}, None, "Done"]
        )
        fields = {
            "summary": rng.choice([_make_summary(rng)] * 8 + ["Lunch", None]),
            "status": status,
        }
        complete_issue = {"key": rng.choice(TICKETS[5:]), "fields": fields}
        keyless_issues = [
            {"fields": fields},
            {**complete_issue, "key": ""},
            {"Key": "K"},
        ]
        malformed_issues = [{"key": complete_issue["key"]}, *keyless_issues, None, 7]
        return rng.choice([complete_issue] * 18 + malformed_issues)

    body = json.dumps(
        {"issues": [make_issue() for _ in range(5)]}, ensure_ascii=rng.random() < 0.5
    )
    malformed_bodies = [body[:-1], body + "}", body + body, f"[{body}]"]
    edge_case_bodies = [*malformed_bodies, "{}", '{"issues":[]}', "<html>", None]
    return (
        page_no,
        rng.choice([200] * 9 + [206, None]),
        rng.choice([body] * 20 + edge_case_bodies),
        RUN_TIME,
    )


def _make_create_receipts(rng):
    rows = []
    for receipt_id in range(150):
        body = json.dumps({"key": rng.choice(TICKETS)}, indent=rng.choice([None, 1]))
        malformed_bodies = [
            body[:-1],
            body + " x",
            '{"key":""}',
            '{"a":{"key":"K"}}',
            "{'key':'K'}",
            None,
        ]
        status = rng.choice([201] * 6 + [200, 400, 429, 499, 500, None])
        received_at = timestamp_at_offset(
            hours=rng.randint(-3, 1), seconds=rng.choice([0, 0.5])
        )
        summary = _make_summary(rng)
        body = rng.choice([body] * 14 + malformed_bodies)
        rows.append((receipt_id, summary, status, body, received_at))
    return rows


def _make_comment_receipts(rng):
    responses = _sample_rows(
        rng,
        40,
        TICKETS,
        [201, 201, 400, 503, None],
        ["{}"],
        [RUN_TIME, timestamp_at_offset(hours=-1)],
    )
    return [(receipt_id, *response) for receipt_id, response in enumerate(responses)]


def _make_warehouse_tables(rng):
    keys = [*range(8), None]
    dates = [date_at_offset(0), date_at_offset(1), None]
    orders = [(key, rng.choice(keys), rng.choice(dates)) for key in range(2, 11)]
    lineitem_schema = "l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, l_shipdate date"
    return {
        "orders": make_arrow_table(
            "o_orderkey long, o_custkey long, o_orderdate date", orders
        ),
        "lineitem": make_arrow_table(
            lineitem_schema,
            _sample_rows(rng, 30, keys[:-1], [1, 2, None], keys, keys, dates),
        ),
        "customer": make_arrow_table("c_custkey long", zip(range(6))),
        "part": make_arrow_table("p_partkey long", zip(range(6))),
        "supplier": make_arrow_table("s_suppkey long", zip(range(6))),
    }
