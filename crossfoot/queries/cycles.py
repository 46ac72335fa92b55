"""End-to-end reconciliation runs that execute checks and produce ledger rows and tickets."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.functions.documents import build_ticket_summary
from crossfoot.functions.logic import first_matching_label
from crossfoot.operators.ledger import CHECK_DAY_KEY, FAILURE_KEY, reported_count
from crossfoot.operators.rules import SqlRule, read_rules
from crossfoot.plans import checks
from crossfoot.plans.daily import run_daily_job, run_script_job
from crossfoot.plans.loads import Target
from crossfoot.plans.script import run_script
from crossfoot.presets import ACTORS, COMPLETENESS_CHECK, DAILY_CHECKS, PRIMARY_KEYS
from crossfoot.queries import scripts
from crossfoot.queries.context import CYCLE, Inputs, create_workspace_with_empty_ledger
from crossfoot.sources.frames import create_small_df
from crossfoot.sources.schemas import SCHEMAS
from crossfoot.sources.tables import Tables

log = logging.getLogger(__name__)

COMPARED_TABLES = ("actor", "sub_actor", "fee_line", "sub_fee_line")
TRACKER_TABLES = ("search_responses", "create_receipts")
REPLAYED_CYCLES = 30

WAREHOUSE_TABLES = ("orders", "lineitem", "customer", "part", "supplier")
WAREHOUSE_CHECKS = {
    "orders_without_lines": """
        SELECT * FROM orders
        ANTI JOIN (SELECT DISTINCT l_orderkey FROM lineitem) ON l_orderkey = o_orderkey""",
    "lines_without_order": """
        SELECT * FROM lineitem ANTI JOIN orders ON o_orderkey = l_orderkey""",
    "orders_without_customer": """
        SELECT * FROM orders ANTI JOIN customer ON c_custkey = o_custkey""",
    "lines_without_part_or_supplier": """
        SELECT lineitem.* FROM lineitem
        LEFT JOIN part ON p_partkey = l_partkey
        LEFT JOIN supplier ON s_suppkey = l_suppkey
        WHERE p_partkey IS NULL OR s_suppkey IS NULL""",
    "repeated_line_keys": """
        SELECT l_orderkey, l_linenumber, count(*) - 1 AS surplus FROM lineitem
        GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1""",
    "shipped_before_ordered": """
        SELECT lineitem.* FROM lineitem JOIN orders ON o_orderkey = l_orderkey
        WHERE l_shipdate < o_orderdate""",
}
WAREHOUSE_WEIGHTS = {"repeated_line_keys": "surplus"}


def daily_reconcile_and_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job with both built-in checks; return today's failures, routes and tickets."""
    inputs = Inputs(spark, sf_dir)
    root = inputs.workspace_with_ledger().root
    failures_df = run_daily_job(
        spark, inputs.tables.locations, root, DAILY_CHECKS, CYCLE
    )
    return failures_df.select(
        "id", *FAILURE_KEY, "cycle_date", "status", "route", "ticket"
    )


def reconcile_and_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job on an empty ledger with the user-configured comparison rules."""
    tables = Tables.in_folder(spark, sf_dir, COMPARED_TABLES)
    rules, _ = read_rules(Inputs(spark, sf_dir)["check_rules"], tables, PRIMARY_KEYS)
    locations = Tables.in_folder(
        spark, sf_dir, [*COMPARED_TABLES, *TRACKER_TABLES]
    ).locations
    return run_daily_job(
        spark, locations, create_workspace_with_empty_ledger(spark).root, rules, CYCLE
    )


def reconcile_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one cycle and return the ledger.

    The cycle overwrites today's partition and resolves yesterday's cleared failures.
    """
    inputs = Inputs(spark, sf_dir)
    ledger = inputs.workspace_with_ledger().ledger
    checks.run_cycle(ledger, DAILY_CHECKS, inputs.tables, CYCLE)
    return ledger.read()


def clean_same_day_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger after rerunning a cycle on corrected data, which empties its partition.

    Corrected data is simulated by comparing the target with itself.
    """
    inputs = Inputs(spark, sf_dir)
    ledger = inputs.workspace_with_ledger().ledger
    checks.run_cycle(ledger, DAILY_CHECKS, inputs.tables, CYCLE)
    corrected_tables = {"actor": inputs["sub_actor"], "sub_actor": inputs["sub_actor"]}
    checks.run_cycle(ledger, DAILY_CHECKS, corrected_tables, CYCLE)
    return ledger.read()


def fail_repair_resolve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a new ledger after three cycles, with the missing rows restored before the third."""
    inputs = Inputs(spark, sf_dir)
    workspace = create_workspace_with_empty_ledger(spark)
    source_df = inputs["actor"]
    target = inputs.target_copy(workspace)
    last_cycle = CYCLE.shifted(2)
    for cycle in (CYCLE, CYCLE.shifted(1), last_cycle):
        if cycle == last_cycle:
            target.restore_missing(source_df, cycle.run_time)
        tables = {"actor": source_df, "sub_actor": target.table.read()}
        checks.run_cycle(workspace.ledger, DAILY_CHECKS, tables, cycle)
    return workspace.ledger.read().select("cycle_date", *FAILURE_KEY, "status")


def recheck_repaired_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily job results for a new target when empty, fully loaded and then rebuilt."""
    workspace = create_workspace_with_empty_ledger(spark)
    source = Tables.in_folder(spark, sf_dir, ["actor"])
    target = Target(workspace, "sub_actor", ACTORS)
    for name in TRACKER_TABLES:
        workspace.table(name).create_empty(SCHEMAS[name])
    table_paths = {
        name: workspace.path(name) for name in ("sub_actor", *TRACKER_TABLES)
    }

    target.create_empty()
    row_counts = {}
    for day_offset, repair in enumerate([None, target.append_all, target.rebuild]):
        cycle = CYCLE.shifted(day_offset)
        if repair:
            repair(source["actor"], cycle.run_time)
        run_daily_job(
            spark, source.locations | table_paths, workspace.root, DAILY_CHECKS, cycle
        )
        row_counts[cycle.date] = target.table.read().count()

    columns = {"cycle_date": [*row_counts], "target_rows": [*row_counts.values()]}
    row_counts_df = create_small_df(
        spark, "cycle_date date, target_rows bigint", **columns
    )
    request_counts_df = workspace.ticket_outbox.read().groupBy("summary").count()
    return (
        workspace.check_outcomes.read()
        .withColumn("summary", build_ticket_summary())
        .join(row_counts_df, "cycle_date")
        .join(request_counts_df, "summary", "left")
        .join(workspace.ledger.read(), list(CHECK_DAY_KEY), "left")
        .select(
            "cycle_date",
            _check_name(),
            "target_rows",
            "bad_rows",
            F.coalesce("count", F.lit(0)).alias("ticket_requests"),
            "status",
        )
    )


def rule_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each configured rule passed, failed or is invalid for the tables."""
    rules_df = Inputs(spark, sf_dir)["check_rules"]
    tables = Tables.in_folder(spark, sf_dir, COMPARED_TABLES)
    workspace = create_workspace_with_empty_ledger(spark)
    return checks.run_configured_rules(workspace, rules_df, tables, CYCLE, PRIMARY_KEYS)


def sql_rule_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run six SQL integrity checks on an order warehouse and return their outcomes."""
    rules = [
        SqlRule(
            rule_id=rule_id,
            message=name,
            text=sql,
            weight_column=WAREHOUSE_WEIGHTS.get(name),
        )
        for rule_id, (name, sql) in enumerate(WAREHOUSE_CHECKS.items(), start=1)
    ]
    tables = Tables.in_folder(spark, sf_dir, WAREHOUSE_TABLES)
    workspace = create_workspace_with_empty_ledger(spark)
    outcomes_df = checks.run_rules(workspace, "warehouse", rules, tables, CYCLE)
    return outcomes_df.select(
        F.col("failure_message").alias("rule_name"),
        "bad_rows",
        (F.col("outcome") == "failed").alias("failed"),
        "failure_details",
    )


def run_user_script(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger after a full-cycle SQL script and a restore that fails and rolls back.

    `old_id` is null for the rows that the first script inserted.
    """
    workspace = Inputs(spark, sf_dir).workspace_with_ledger()
    tables = Tables.in_folder(spark, sf_dir, COMPARED_TABLES)
    old_id = F.when(F.col("id") <= workspace.ledger.last_id(), F.col("id")).alias(
        "old_id"
    )
    run_script(workspace, scripts.CHECK_AND_RESOLVE, tables, CYCLE)
    try:
        run_script(workspace, scripts.RESTORE_FROM_BACKUP, tables, CYCLE)
    except AnalysisException as error:
        log.warning(
            "nothing was restored: %s %s", error.getCondition(), *error.__notes__
        )
    ledger_df = workspace.ledger.read()
    return ledger_df.select("id", old_id, *ledger_df.columns[1:])


def script_to_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job from a SQL script; return its failures, quoted statements and tickets."""
    root = Inputs(spark, sf_dir).workspace_with_ledger().root
    locations = Tables.in_folder(
        spark, sf_dir, [*COMPARED_TABLES, *TRACKER_TABLES]
    ).locations
    failures_df = run_script_job(
        spark, locations, root, scripts.CHECK_FOR_TICKETS, CYCLE
    )
    quoted_statement = F.col("rule_ordinal").cast("int").alias("quoted_statement")
    return failures_df.select(*FAILURE_KEY, quoted_statement, "route", "ticket")


def replay_past_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the change log to find the failures the last month's cycles would have recorded."""
    ledger = create_workspace_with_empty_ledger(spark).ledger
    changes_df = Inputs(spark, sf_dir)["actor_changes"]
    first_cycle = CYCLE.shifted(1 - REPLAYED_CYCLES)
    checks.replay_cycles(
        ledger, changes_df, ACTORS, DAILY_CHECKS, first_cycle, REPLAYED_CYCLES
    )
    bad_rows = reported_count().alias("bad_rows")
    return ledger.read().select("cycle_date", _check_name(), bad_rows, "status")


def _check_name() -> Column:
    is_completeness_check = F.col("failure_message") == COMPLETENESS_CHECK.message
    return first_matching_label({"missing": is_completeness_check}, "mismatch").alias(
        "check_name"
    )
