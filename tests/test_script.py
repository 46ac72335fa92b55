"""Tests that user SQL scripts are applied to the ledger atomically and in statement order."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from crossfoot.plans.script import run_script
from crossfoot.plans.workspace import Workspace
from tests.support import (
    RUN_TIME,
    TEST_CYCLE,
    date_at_offset,
    failure,
    make_dataframe,
    make_ledger_df,
    collect_sorted_rows,
)


@pytest.fixture
def ledger(workspace):
    past_failures = [
        failure(1, "Old", on=-5),
        failure(2, "Gone", on=-1),
        failure(3, on=-1),
    ]
    workspace.ledger.create(
        make_ledger_df(*past_failures, failure(4, on=None), failure(9, "Early run"))
    )
    return workspace.ledger


def run(ledger, script: str) -> None:
    workspace = Workspace(ledger.spark, ledger.path.rpartition("/")[0])
    run_script(
        workspace, script, {"bad": make_dataframe("n int", [(1,), (2,)])}, TEST_CYCLE
    )


def test_statements_read_earlier_writes_and_use_cycle_time(ledger):
    unchanged_files = set(ledger.read([date_at_offset(-5), None]).inputFiles())
    run(
        ledger,
        """
        delete from reconciliation_failures f where f.cycle_date = current_date;
        -- a comment; with 'one quote
        INSERT INTO reconciliation_failures(failure_details, `failure_message`, cycle_date)
        SELECT concat(count(*), ' row(s)'), 'Check', CURDATE() FROM bad HAVING count(*) > 1;
        CREATE TEMPORARY TABLE lapsed AS
        SELECT a.id, n FROM reconciliation_failures a JOIN bad ON n > 0
        WHERE a.cycle_date = date_sub(NOW(), 1) AND a.failure_message NOT IN (
            SELECT failure_message FROM reconciliation_failures WHERE cycle_date = CURRENT_DATE());
        UPDATE reconciliation_failures AS f INNER JOIN lapsed l ON l.id = f.id
        SET f.status = 'Resolved', ticket = concat('T,', l.n);
        DROP TEMPORARY TABLE lapsed; /* the end */
        """,
    )
    assert collect_sorted_rows(ledger.read()) == [
        failure(1, "Old", on=-5),
        failure(2, "Gone", on=-1, status="Resolved", ticket="T,1"),
        failure(3, on=-1),
        failure(4, on=None),
        failure(10),
    ]
    assert unchanged_files < set(ledger.read().inputFiles())


def test_supports_arbitrary_queries_and_common_syntax_variants(ledger, workspace):
    run(
        ledger,
        """
        # it's a comment; too
        CREATE TEMPORARY TABLE IF NOT EXISTS `picked` AS
        WITH dated AS (SELECT * FROM reconciliation_failures WHERE EXTRACT(DAY FROM cycle_date) = 8)
        SELECT id FROM dated WHERE failure_message IS DISTINCT FROM 'Gone';
        CREATE TEMPORARY TABLE IF NOT EXISTS picked SELECT 1 AS id;
        UPDATE `reconciliation_failures` `f` JOIN picked USING (id) SET `f`.`ticket` = '#1';
        DELETE FROM `reconciliation_failures` WHERE ticket IS NULL;
        DROP TABLE picked;
        DROP TEMPORARY TABLE IF EXISTS picked;
        """,
    )
    assert collect_sorted_rows(ledger.read(), "id", "ticket") == [(3, "#1")]
    outcomes = collect_sorted_rows(
        workspace.table("script_outcomes").read(), "ordinal", "outcome"
    )
    assert outcomes == [(ordinal, "committed") for ordinal in range(1, 7)]


def test_string_literals_are_preserved(ledger):
    text = "a; -- b) WHERE NOW() {c}, d = e"
    run(
        ledger,
        f"""INSERT INTO reconciliation_failures (failure_message) VALUES ('{text}'), ('it''s');
        UPDATE reconciliation_failures SET ticket = '{text}' WHERE failure_message = '{text}'""",
    )
    assert collect_sorted_rows(ledger.read().filter("id > 9")) == [
        (10, text, None, None, "Unresolved", RUN_TIME, text),
        (11, "it's", None, None, "Unresolved", RUN_TIME, None),
    ]


def test_update_moves_rows_between_date_partitions(ledger):
    run(
        ledger,
        "UPDATE reconciliation_failures SET cycle_date = '2024-01-10' WHERE id IN (1, 4)",
    )
    expected = [
        (1, date_at_offset(1)),
        (2, date_at_offset(-1)),
        (3, date_at_offset(-1)),
        (4, date_at_offset(1)),
        (9, date_at_offset(0)),
    ]
    assert collect_sorted_rows(ledger.read(), "id", "cycle_date") == expected


@pytest.mark.parametrize(
    ("statement", "error"),
    [
        (
            "DELETE FROM reconciliation_failures WHERE id IN (TABLE nowhere)",
            AnalysisException,
        ),
        ("DELETE FROM bad", ValueError),
        ("DROP TABLE reconciliation_failures", ValueError),
        ("UPDATE reconciliation_failures SET id = 1", ValueError),
    ],
)
def test_failed_statement_rolls_back_entire_script(ledger, workspace, statement, error):
    original_rows = collect_sorted_rows(ledger.read())
    with pytest.raises(error, match="statement 2"):
        run(
            ledger,
            f"DELETE FROM reconciliation_failures; {statement}; DROP TABLE IF EXISTS t",
        )
    assert collect_sorted_rows(ledger.read()) == original_rows
    first, second, third = collect_sorted_rows(
        workspace.table("script_outcomes").read()
    )
    assert (first[2:], third[2:]) == (("rolled_back", None), ("not_run", None))
    assert second[1:3] == (statement, "failed") and second[3]
