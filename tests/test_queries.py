"""Test each built-in query against reference SQL, or brute force if there is no SQL equivalent."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from crossfoot.queries import (
    cycles,
    cycles_sql,
    differences,
    differences_sql,
    failures_sql,
    repairs,
    repairs_sql,
    steps_sql,
    streams_sql,
    tickets_sql,
)
from crossfoot.queries.registry import QUERIES
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    edit_distance,
    read_records,
    collect_sorted_rows,
)

SQL_MODULES = (
    cycles_sql,
    differences_sql,
    failures_sql,
    repairs_sql,
    steps_sql,
    streams_sql,
    tickets_sql,
)
EXPECTED_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(
        QUERIES[name](spark, folder).toArrow(), EXPECTED_SQL[name], folder
    )


def brute_force_rule_outcomes(folder):
    tables = {name: read_records(folder, name) for name in cycles.COMPARED_TABLES}
    outcomes = []
    for rule in read_records(folder, "check_rules"):
        outcome = "invalid", None, None
        if is_valid_rule(rule):
            violation_count = count_rule_violations(
                rule, tables[rule["source_table"]], tables[rule["target_table"]]
            )
            failed_outcome = (
                "failed",
                violation_count,
                f"{violation_count}{rule['details_suffix']}",
            )
            outcome = (
                failed_outcome
                if violation_count > rule["threshold"]
                else ("passed", violation_count, None)
            )
        outcomes.append((rule["rule_id"], rule["failure_message"], *outcome))
    return sorted(outcomes)


def is_valid_rule(rule):
    if None in rule.values() or not rule["key_columns"]:
        return False
    required_columns = set(rule["key_columns"] + rule["compare_columns"])
    return all(
        table in cycles.COMPARED_TABLES
        and required_columns <= set(make_arrow_table(table, []).column_names)
        for table in (rule["source_table"], rule["target_table"])
    )


def count_rule_violations(rule, source_rows, target_rows):
    def get_join_key(row):
        return tuple(row[name] for name in rule["key_columns"])

    def values_differ(source_value, target_value):
        return source_value != target_value and (
            rule["null_safe"] or None not in (source_value, target_value)
        )

    target_rows_by_key = defaultdict(list)
    for row in target_rows:
        if None not in get_join_key(row):
            target_rows_by_key[get_join_key(row)].append(row)

    def is_violation(row):
        if not (matches := target_rows_by_key[get_join_key(row)]):
            return rule["include_missing"]
        return any(
            values_differ(row[c], target_row[c])
            for target_row in matches
            for c in rule["compare_columns"]
        )

    return sum(map(is_violation, source_rows))


def test_rule_suite_matches_brute_force(spark, folder):
    assert collect_sorted_rows(
        cycles.rule_suite(spark, folder)
    ) == brute_force_rule_outcomes(folder)


def test_configured_daily_job_records_and_routes_each_failed_rule(spark, folder):
    failed_outcomes = [
        row for row in brute_force_rule_outcomes(folder) if row[2] == "failed"
    ]
    result = cycles.reconcile_and_triage(spark, folder).toArrow()
    assert collect_sorted_rows(result, "id", "failure_message", "failure_details") == [
        (row_id, message, details)
        for row_id, (_, message, _, _, details) in enumerate(failed_outcomes, 1)
    ]
    assert set(result["route"].to_pylist()) <= {"link", "create"}


def read_actor_name_rows(folder, table):
    rows = read_records(folder, table)
    return [(row["actor_id"], row["first_name"], row["last_name"]) for row in rows]


def test_range_checksums_match_if_and_only_if_rows_match(spark, folder):
    row_counts_by_range = defaultdict(lambda: (Counter(), Counter()))
    for side, table in enumerate(["actor", "sub_actor"]):
        for row in read_actor_name_rows(folder, table):
            row_counts_by_range[None if row[0] is None else row[0] // 100][side][
                row
            ] += 1

    result = differences.key_range_checksums(spark, folder).collect()
    assert Counter(row.range_no for row in result) == Counter(list(row_counts_by_range))
    for row in result:
        source_counts, target_counts = row_counts_by_range[row.range_no]
        assert (row.source_rows, row.target_rows) == (
            source_counts.total(),
            target_counts.total(),
        )
        assert (
            row.agrees
            == (source_counts == target_counts)
            == (row.source_checksum == row.target_checksum)
        )
        assert (row.source_checksum is None) == (not source_counts)
        assert (row.target_checksum is None) == (not target_counts)


def test_fuzzy_orphan_match_equals_brute_force_result(spark, folder):
    source_rows = read_actor_name_rows(folder, "actor")
    target_rows = read_actor_name_rows(folder, "sub_actor")
    source_keys = {row[0] for row in source_rows}
    target_keys = {row[0] for row in target_rows}
    orphan_rows = [row for row in target_rows if row[0] not in source_keys]
    expected = []
    for missing_row in {
        row for row in source_rows if None not in row and row[0] not in target_keys
    }:
        distances = [
            (sum(map(edit_distance, missing_row[1:], row[1:])), row[0])
            for row in orphan_rows
        ]
        distance, target_id = min(distances, default=(3, None))
        if distance <= 2:
            expected.append((*missing_row, target_id, distance))
    assert collect_sorted_rows(repairs.fuzzy_orphan_match(spark, folder)) == sorted(
        expected
    )
