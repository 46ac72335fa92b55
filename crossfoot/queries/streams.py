"""Streaming queries, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.plans.workspace import Workspace
from crossfoot.presets import ACTORS, FEE_ARRIVALS
from crossfoot.sources.schemas import LEDGER_TABLE
from crossfoot.sources.tables import Tables
from crossfoot.streaming import arrivals, failures, replication


def stream_apply_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the CDC stream and return the target with each row's last applied change ID."""
    tables = Tables.in_folder(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    changes = tables.stream("actor_changes")
    return replication.apply_changes(
        workspace, changes, tables["sub_actor"], ACTORS
    ).catch_up()


def stream_check_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the target reflects the latest change for each key in the CDC stream."""
    tables = Tables.in_folder(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    changes = tables.stream("actor_changes")
    return replication.check_changes(
        workspace, changes, tables["sub_actor"], ACTORS
    ).catch_up()


def stream_lag_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly replication lag, flagging windows with too many slow or unapplied changes."""
    tables = Tables.in_folder(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    return replication.monitor_lag(workspace, tables.stream("actor_changes")).catch_up()


def stream_match_fee_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each fee line reached the target unchanged within a day."""
    tables = Tables.in_folder(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    source = tables.stream("fee_line")
    target = tables.stream("sub_fee_line")
    return arrivals.match_arrivals(workspace, source, target, FEE_ARRIVALS).catch_up()


def stream_ticket_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the create requests generated from the failure stream, deduplicated by summary."""
    tables = Tables.in_folder(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    job = failures.request_tickets(
        workspace,
        tables.stream(LEDGER_TABLE),
        tables["rule_catalog"],
        tables["search_responses"],
    )
    return job.catch_up().select("summary", "cycle_date", "rule_ordinal", "failure_id")


def stream_ticket_deadline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether a ticket was created within an hour for each failure summary."""
    tables = Tables.in_folder(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    ledger = tables.stream(LEDGER_TABLE)
    receipts = tables.stream("create_receipts")
    return failures.monitor_deadlines(workspace, ledger, receipts).catch_up()


def stream_failure_register(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct failure with its first-seen and last-seen dates."""
    tables = Tables.in_folder(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    return failures.register_failures(workspace, tables.stream(LEDGER_TABLE)).catch_up()


def stream_issue_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticket's latest summary and status from the stream of search responses."""
    tables = Tables.in_folder(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    job = failures.index_issues(workspace, tables.stream("search_responses"))
    return job.catch_up().select("issue_key", "summary", "issue_status", "page_no")
