"""Reporting and maintenance queries for the failure ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators import history, incidents, reports
from crossfoot.operators.ledger import filter_cycle
from crossfoot.plans import upkeep
from crossfoot.queries.context import CYCLE, Inputs


def cycle_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all ledger rows for today's cycle."""
    return filter_cycle(Inputs(spark, sf_dir).ledger(), CYCLE.date)


def resolve_cleared_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return yesterday's failures after resolving those with no match in today's ledger rows."""
    ledger = Inputs(spark, sf_dir).workspace_with_ledger().ledger
    resolution_df = upkeep.resolve_previous_cycle(ledger, CYCLE)
    return resolution_df.select("id", "cleared", "message_recurs", "status", "ticket")


def close_stale_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve stale open failures and return each with the cycle in which it first cleared."""
    return upkeep.close_stale_failures(
        Inputs(spark, sf_dir).workspace_with_ledger().ledger
    )


def ledger_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive old resolved failures and return archived and live row counts by month."""
    workspace = Inputs(spark, sf_dir).workspace_with_ledger()
    archive = workspace.table("ledger_archive", upkeep.ARCHIVE_MONTH)
    upkeep.archive_resolved(workspace.ledger, archive, CYCLE.date)
    return upkeep.count_archived_and_live_rows(workspace.ledger, archive)


def failure_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the start date, duration and recovery date of each check's failure episodes."""
    return history.failure_episodes(Inputs(spark, sf_dir).ledger())


def carry_ticket_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill the first ticket of each failure episode and flag redundant daily tickets."""
    return history.forward_fill_tickets(Inputs(spark, sf_dir).ledger())


def false_resolutions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find failures marked resolved when only their bad row count changed the next day."""
    return history.false_resolutions(Inputs(spark, sf_dir).ledger())


def failure_count_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when a check's bad row count was far above its baseline."""
    return history.detect_count_spikes(Inputs(spark, sf_dir).ledger())


def open_backlog_aging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each check's unresolved failures by age bucket."""
    return reports.build_backlog_aging(Inputs(spark, sf_dir).ledger(), CYCLE.date)


def check_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank checks by failed cycles per month. A high `onsets` count indicates a flapping check."""
    return reports.check_scorecard(Inputs(spark, sf_dir).ledger())


def daily_ledger_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize newly failing checks, recovered checks and the open backlog by day."""
    return reports.build_daily_summary(Inputs(spark, sf_dir).ledger())


def incident_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group checks that fail on the same days so a shared root cause can get a single ticket."""
    return incidents.group_incidents(Inputs(spark, sf_dir).ledger())
