"""Queries that run individual setup and daily job steps in isolation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.functions import documents
from crossfoot.operators import ledger, tracker, triage
from crossfoot.operators.changes import derive_merge_actions
from crossfoot.operators.constraints import count_violations, find_violations
from crossfoot.operators.joins import lookup
from crossfoot.operators.numbering import add_row_numbers
from crossfoot.operators.repair import DELETE, assign_surrogate_keys
from crossfoot.operators.rules import Rule, evaluate_rules, build_failure_records
from crossfoot.plans.loads import Target
from crossfoot.plans.workspace import Workspace
from crossfoot.presets import ACTORS, COMPLETENESS_CHECK, DAILY_CHECKS, VALUE_CHECK
from crossfoot.queries.context import CYCLE, Inputs, create_workspace_with_empty_ledger
from crossfoot.sources.schemas import LEDGER_TABLE


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and key range of the source, target and ledger tables."""
    inputs = Inputs(spark, sf_dir)
    key_columns = {"actor": ACTORS.key, "sub_actor": ACTORS.key, LEDGER_TABLE: "id"}
    table_stats = [
        inputs[table].agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(key).alias("lowest_key"),
            F.max(key).alias("highest_key"),
        )
        for table, key in key_columns.items()
    ]
    return reduce(DataFrame.unionByName, table_stats)


def ledger_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a ledger from messages, details and dates, using defaults for the other columns."""
    new_ledger = create_workspace_with_empty_ledger(spark).ledger
    failures_df = (
        Inputs(spark, sf_dir).ledger().select("cycle_date", *ledger.FAILURE_KEY)
    )
    new_ledger.insert(failures_df, CYCLE.run_time)
    return new_ledger.read()


def target_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a target from the source rows that satisfy its constraints, preserving their keys."""
    target = Target(Workspace.scratch(spark), "sub_actor", ACTORS)
    target.create_empty()
    target.restore_missing(Inputs(spark, sf_dir)["actor"], CYCLE.run_time)
    return target.table.read()


def constraint_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ledger rows that would violate each database key and length constraint."""
    violations_df = find_violations(
        Inputs(spark, sf_dir).ledger(), "id", ledger.LEDGER_CONSTRAINTS
    )
    return count_violations(violations_df, ledger.LEDGER_CONSTRAINTS)


def target_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that a full repair load would append to the target."""
    inputs = Inputs(spark, sf_dir)
    max_key = ledger.get_max_id(inputs["sub_actor"], ACTORS.key)
    return assign_surrogate_keys(inputs["actor"], ACTORS, max_key, CYCLE.run_time)


def surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a gapless `line_id` to the fee lines, whose natural key has nulls and duplicates."""
    fee_lines_df = Inputs(spark, sf_dir)["fee_line"]
    return add_row_numbers(fee_lines_df, fee_lines_df.columns, "line_id")


def touch_last_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new update timestamp for each row the change log would insert or update."""
    inputs = Inputs(spark, sf_dir)
    actions_df = derive_merge_actions(
        inputs["actor_changes"], inputs["sub_actor"], ACTORS, CYCLE.run_time
    )
    return actions_df.filter(F.col("action") != DELETE).select(
        ACTORS.key, "action", ACTORS.stamp
    )


def cycle_reset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger without today's rows, as at the start of a rerun."""
    return ledger.exclude_cycle(Inputs(spark, sf_dir).ledger(), CYCLE.date)


def completeness_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check for missing actors and return the bad row count and outcome."""
    return _outcomes(Inputs(spark, sf_dir), COMPLETENESS_CHECK)


def value_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check for missing actors or mismatched names and return the bad row count and outcome."""
    return _outcomes(Inputs(spark, sf_dir), VALUE_CHECK)


def failure_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the message, details and date for each failed daily check."""
    outcomes_df = _outcomes(Inputs(spark, sf_dir), *DAILY_CHECKS)
    return build_failure_records(outcomes_df, CYCLE.date).drop("position")


def ledger_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger after appending today's failed checks with new IDs."""
    inputs = Inputs(spark, sf_dir)
    ledger_df = inputs.ledger()
    failures_df = build_failure_records(_outcomes(inputs, *DAILY_CHECKS), CYCLE.date)
    return ledger_df.unionByName(
        ledger.build_ledger_entries(
            failures_df, ledger.get_max_id(ledger_df), CYCLE.run_time
        )
    )


def cleared_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return yesterday's failures that have no match in today's ledger rows."""
    return _get_cleared_failures(Inputs(spark, sf_dir).ledger()).select(
        "id", *ledger.FAILURE_KEY
    )


def mark_resolved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger with yesterday's cleared failures marked resolved."""
    ledger_df = Inputs(spark, sf_dir).ledger()
    return ledger.update_column_by_id(
        ledger_df, _get_cleared_failures(ledger_df), "status"
    )


def open_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return today's unresolved failures."""
    failures_df = ledger.get_open_failures(Inputs(spark, sf_dir).ledger(), CYCLE.date)
    return failures_df.select("id", *ledger.FAILURE_KEY, "cycle_date")


def actionable_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return today's unresolved failures that have both a message and details."""
    return open_failures(spark, sf_dir).filter(ledger.has_message_and_details())


def ticket_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the ticket summary (title) for each ledger row."""
    return (
        Inputs(spark, sf_dir)
        .ledger()
        .select("id", documents.build_ticket_summary().alias("summary"))
    )


def existing_ticket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the first ticket in the search results matching each ledger row's summary, if any."""
    inputs = Inputs(spark, sf_dir)
    issue_keys_df = tracker.get_first_listed_keys(inputs.issues())
    return lookup(ticket_summary(spark, sf_dir), issue_keys_df, ["summary"]).drop(
        "summary"
    )


def ticket_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the triage route for each unresolved failure across all cycles."""
    inputs = Inputs(spark, sf_dir)
    backlog_df = inputs.ledger().filter(ledger.is_open() & F.isnotnull("cycle_date"))
    issue_keys_df = tracker.get_first_listed_keys(inputs.issues())
    routed_df = triage.route_failures(backlog_df, inputs["rule_catalog"], issue_keys_df)
    return routed_df.select("id", "route", "rule_ordinal", "issue_key")


def ticket_writeback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger with ticket keys from the search results set on today's open failures."""
    inputs = Inputs(spark, sf_dir)
    ledger_df = inputs.ledger()
    catalog_df = inputs["rule_catalog"]
    responses_df = inputs["search_responses"]
    routed_df = triage.route_cycle(ledger_df, catalog_df, responses_df, CYCLE.date)
    ticket_updates_df = routed_df.select("id", F.col("issue_key").alias("ticket"))
    return ledger.update_column_by_id(ledger_df, ticket_updates_df, "ticket")


def ticket_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the ticket creation payload for each of today's actionable failures."""
    payload = documents.build_ticket_payload().alias("payload")
    return actionable_failures(spark, sf_dir).select("id", payload)


def comment_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the ticket comment payload for each ledger message that matches a rule."""
    inputs = Inputs(spark, sf_dir)
    catalog_df = inputs["rule_catalog"]
    rules_df = triage.with_rule_text(
        triage.match_rules_by_message(inputs.ledger(), catalog_df), catalog_df
    )
    payload = documents.build_comment_payload(F.col("rule_text")).alias("payload")
    return rules_df.select("failure_message", payload)


def ticket_receipts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated ticket creation receipts, each with its issue key or failure reason."""
    receipts_df = tracker.parse_receipts(Inputs(spark, sf_dir)["create_receipts"])
    return receipts_df.select("receipt_id", "summary", "issue_key", "reason").distinct()


def _outcomes(inputs: Inputs, *rules: Rule) -> DataFrame:
    return evaluate_rules(inputs.spark, rules, inputs.tables)


def _get_cleared_failures(rows: DataFrame) -> DataFrame:
    previous_cycle_df = ledger.filter_cycle(rows, CYCLE.shifted(-1).date)
    return ledger.resolve_cleared(
        previous_cycle_df, ledger.filter_cycle(rows, CYCLE.date)
    ).filter("cleared")
