"""Tests for mismatch detection under each comparison option."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from crossfoot.operators import causes, compare
from crossfoot.operators.compare import TablePair
from crossfoot.operators.rules import ComparisonRule, SqlRule, evaluate_rules, run_query
from crossfoot.plans import audits
from crossfoot.presets import ACTORS, VALUE_CHECK
from tests.support import (
    TEST_CYCLE,
    Stopped,
    timestamp_at_offset,
    collect_sorted_column,
    make_dataframe,
    collect_sorted_rows,
)


def actors(source_rows, target_rows) -> TablePair:
    return ACTORS.pair(
        make_dataframe("actor", source_rows), make_dataframe("actor", target_rows)
    )


@pytest.fixture
def pair():
    source_rows = [
        (1, "ADA"),
        (2, "BEN"),
        (4, "DEV"),
        (5, "JOSÉ"),
        (7, None),
        (8, "HAL"),
        (None, "KIM"),
    ]
    target_rows = [
        (1, "ADA"),
        (2, "BENNY"),
        (5, "jose"),
        (7, "GUS"),
        (8, "HAL "),
        (9, "IVY"),
    ]
    return actors(source_rows, target_rows)


@pytest.mark.parametrize(
    ("options", "keys"),
    [
        ({}, [None, 2, 4, 5, 8]),
        ({"include_missing": False}, [2, 5, 8]),
        ({"null_safe": True}, [None, 2, 4, 5, 7, 8]),
        ({"collation": "UNICODE_CI_AI"}, [None, 2, 4, 8]),
        ({"collation": "UNICODE_CI_AI_RTRIM"}, [None, 2, 4]),
    ],
)
def test_mismatch_options_apply_to_row_comparisons_and_rules(
    spark, pair, options, keys
):
    assert (
        collect_sorted_column(compare.find_mismatched_rows(pair, **options), "actor_id")
        == keys
    )
    tables = {"actor": pair.source, "sub_actor": pair.target}
    for unique_target in (True, False):
        rule = replace(VALUE_CHECK, unique_target=unique_target, **options)
        assert evaluate_rules(spark, [rule], tables).first().bad_rows == len(keys)


def test_normalization_ignores_only_case_diacritics_unicode_form_and_trailing_spaces():
    equivalent_pairs = [("José", "JOSÉ  "), ("İ", "i"), ("한", "한"), ("ガ", "カ")]
    mismatched_pairs = [
        ("Bjørn", "Bjorn"),
        ("Ada", " Ada"),
        ("Ada", "Ada\t"),
        ("ß", "ss"),
        ("ﬁ", "fi"),
    ]
    source_names, target_names = zip(*mismatched_pairs, *equivalent_pairs)
    mismatches_df = causes.find_normalized_mismatches(
        actors(enumerate(source_names), enumerate(target_names))
    )
    assert collect_sorted_column(mismatches_df, "actor_id") == list(
        range(len(mismatched_pairs))
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_comparison_rule_count_matches_generated_sql(spark, pair, null_safe):
    rule = ComparisonRule(
        rule_id=1,
        message="Names",
        source="one",
        target="other",
        keys=("actor_id",),
        columns=ACTORS.values,
        null_safe=null_safe,
    )
    tables = {"one": pair.source, "other": pair.target}
    sql_rule = SqlRule(rule_id=1, message="Names", text=rule.text)
    variants = [rule, replace(rule, unique_target=True), sql_rule]
    counts = [
        evaluate_rules(spark, [variant], tables).first().bad_rows
        for variant in variants
    ]
    assert counts == [5 + null_safe] * 3


def test_run_query_supports_braces_ctes_and_comments_without_leaking_views(spark, pair):
    query = "WITH a AS (SELECT * FROM Actor) SELECT * FROM a WHERE first_name RLIKE '^.{4}$' -- {x}"
    views_before = spark.catalog.listTables()
    assert collect_sorted_column(
        run_query(spark, query, {"actor": pair.source}), "actor_id"
    ) == [5]
    assert spark.catalog.listTables() == views_before


def test_checksums_detect_subtle_corruption_and_ignore_row_order(workspace):
    source_rows = [
        (0, "a", "b"),
        (1, "c", "d"),
        (100, "a", "b"),
        (200, "ab", "c"),
        (300, None, "a"),
    ]
    target_rows = [
        (1, "c", "d"),
        (0, "a", "b"),
        (100, "b", "a"),
        (200, "a", "bc"),
        (300, "a", None),
    ]
    source_rows += [(400, "", "a"), (-1, "a", "b"), (-1, "a", "b")]
    target_rows += [(400, None, "a"), (-1, "c", "d"), (-1, "c", "d")]
    ranges_df = audits.compare_key_ranges(workspace, actors(source_rows, target_rows))
    assert collect_sorted_rows(ranges_df, "range_no", "agrees") == [
        (n, n == 0) for n in range(-1, 5)
    ]
    assert workspace.table("source_checksums").read().count() == 6


def test_source_and_target_can_use_different_integer_types(workspace):
    rows = [(key, key) for key in range(300)]
    pair = TablePair(
        make_dataframe("k bigint, n int", rows),
        make_dataframe("k short, n bigint", rows),
        ["k"],
        ["n"],
    )
    assert (
        collect_sorted_column(audits.compare_key_ranges(workspace, pair), "agrees")
        == [True] * 3
    )
    assert audits.screen_missing_keys(workspace, pair).isEmpty()
    assert audits.audit_sample(workspace, pair).first().bad_rate == 0


def test_cell_diff_reports_unmatched_keys_separately(workspace):
    schema = "k int, amount decimal(5,2)"
    amount = Decimal("1.00")
    tolerance = Decimal("0.01")
    source_df = make_dataframe(
        schema,
        [
            (1, amount),
            (2, amount),
            (3, amount),
            (3, amount),
            (4, amount),
            (None, amount),
        ],
    )
    target_df = make_dataframe(
        schema,
        [
            (1, amount + tolerance),
            (2, amount + 2 * tolerance),
            (3, -amount),
            (5, amount),
        ],
    )
    pair = TablePair(source_df, target_df, ["k"], ["amount"])
    cell_diff_df = audits.compare_cells(workspace, pair, {"amount": tolerance})
    assert collect_sorted_rows(cell_diff_df) == [(2, "amount", "1.00", "1.02")]
    assert collect_sorted_rows(
        workspace.table("unpaired_keys").read(), "k", "problem"
    ) == [
        (None, "null_key"),
        (3, "repeated_key"),
        (4, "source_only"),
        (5, "target_only"),
    ]


def test_incremental_check_advances_watermark_only_after_writing_results(
    workspace, stop_at_write
):
    pair = actors(
        [
            (1, "a", "b", timestamp_at_offset(days=-5)),
            (2, "a", "b", timestamp_at_offset(hours=-1)),
        ],
        [],
    )
    check = audits.IncrementalCheck(workspace)
    check.start_from(timestamp_at_offset(days=-1))
    stop_at_write(1)
    with pytest.raises(Stopped):
        check.run(pair, "last_update", TEST_CYCLE)
    assert check.previous_run() == timestamp_at_offset(days=-1)

    for _ in range(2):
        assert collect_sorted_rows(check.run(pair, "last_update", TEST_CYCLE)) == [
            (2, "missing", "source")
        ]
    assert check.previous_run() == TEST_CYCLE.run_time
    assert check.run(pair, "last_update", TEST_CYCLE.shifted(1)).isEmpty()
