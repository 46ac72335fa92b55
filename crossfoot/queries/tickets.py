"""Queries that file tickets for failures and keep the ledger and issue tracker in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.functions.documents import extract_payload_description
from crossfoot.operators import ticket_audit, triage
from crossfoot.plans import ticketing, upkeep
from crossfoot.plans.workspace import Workspace
from crossfoot.queries.context import CYCLE, Inputs


def rule_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rule statement for each failure message and the number of matching rules."""
    inputs = Inputs(spark, sf_dir)
    return triage.compute_rule_coverage(inputs.ledger(), inputs["rule_catalog"])


def issue_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the tracker's stored search responses into a table of issues."""
    pages = Inputs(spark, sf_dir)["search_responses"]
    return ticketing.snapshot_issues(Workspace.scratch(spark), pages)


def triage_open_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each of today's open failures: skip it, link it to a ticket, or request a new one."""
    inputs = Inputs(spark, sf_dir)
    catalog = inputs["rule_catalog"]
    pages = inputs["search_responses"]
    routed_df = ticketing.triage_cycle(
        inputs.workspace_with_ledger(), catalog, pages, CYCLE.date
    )
    return routed_df.select(
        "id", "summary", "route", "rule_ordinal", "ticket", "sends_request"
    )


def ticket_outbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a create request for each of today's summaries that has no ticket yet."""
    inputs = Inputs(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    ticketing.request_tickets(
        workspace,
        inputs.ledger(),
        inputs["rule_catalog"],
        inputs["search_responses"],
        CYCLE.date,
    )
    return workspace.ticket_outbox.read().select(
        "summary", "failure_id", "rule_text", "payload"
    )


def comment_outbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comment requests quoting the failed rule for created tickets missing that comment."""
    inputs = Inputs(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    ticketing.request_comments(
        workspace,
        inputs.ledger(),
        inputs["rule_catalog"],
        inputs["create_receipts"],
        inputs["comment_receipts"],
    )
    return workspace.comment_outbox.read().drop("cycle_date")


def apply_ticket_receipts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply create receipts and return the open failures that were assigned a new ticket key."""
    inputs = Inputs(spark, sf_dir)
    changes = ticketing.apply_receipts(
        inputs.workspace_with_ledger(), inputs["create_receipts"]
    )
    return changes.drop("cycle_date")


def resume_stopped_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return today's failures with the keys, requests and comments a stopped run left pending."""
    inputs = Inputs(spark, sf_dir)
    pending_df = ticketing.resume_triage(
        inputs.workspace_with_ledger(),
        inputs["rule_catalog"],
        inputs["search_responses"],
        inputs["create_receipts"],
        inputs["comment_receipts"],
        CYCLE.date,
    )
    ticket = F.col("issue_key").alias("ticket")
    return pending_df.select("id", ticket, "store_key", "send_create", "send_comment")


def sync_ticket_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve and return the open failures whose tickets are Done."""
    inputs = Inputs(spark, sf_dir)
    ledger = inputs.workspace_with_ledger().ledger
    return upkeep.sync_ticket_status(ledger, inputs["search_responses"])


def tickets_to_close(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return close requests for open tickets whose failures are resolved or not in the ledger."""
    inputs = Inputs(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    ticketing.request_closures(workspace, inputs.ledger(), inputs["search_responses"])
    return workspace.close_outbox.read()


def duplicate_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate tickets for the same failure and the ticket to merge each into."""
    inputs = Inputs(spark, sf_dir)
    return ticket_audit.duplicate_tickets(inputs.ledger(), inputs.issues())


def ticket_link_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ledger rows with no ticket, a missing write-back, or an incorrect ticket key."""
    inputs = Inputs(spark, sf_dir)
    return ticket_audit.audit_ticket_links(inputs.ledger(), inputs.issues())


def create_retry_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the failed create requests and whether each should be retried."""
    inputs = Inputs(spark, sf_dir)
    return ticket_audit.create_retry_queue(inputs["create_receipts"], inputs.issues())


def resend_failed_creates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requeue create requests that failed in a tracker outage and return them with payloads."""
    inputs = Inputs(spark, sf_dir)
    requeued_df = ticketing.resend_failed_creates(
        Workspace.scratch(spark),
        inputs.ledger(),
        inputs["rule_catalog"],
        inputs["search_responses"],
        inputs["create_receipts"],
    )
    description = extract_payload_description("payload").alias("description")
    return requeued_df.select(
        "summary", "failure_id", "attempt", description, "payload"
    )


def comment_retry_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tickets whose comment requests all failed and whether each should be retried."""
    return ticket_audit.find_failed_requests(
        Inputs(spark, sf_dir)["comment_receipts"], "issue_key"
    )


def ticket_delivery_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failure summaries per cycle at each ticket stage: requested, created and commented."""
    inputs = Inputs(spark, sf_dir)
    receipts = inputs["create_receipts"], inputs["comment_receipts"]
    return ticket_audit.build_delivery_funnel(inputs.ledger(), *receipts)
