"""Streaming jobs over the failure ledger and issue tracker responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.documents import (
    DEFAULT_TEMPLATE,
    TicketTemplate,
    build_ticket_summary,
)
from crossfoot.functions.logic import first_matching_label, all_not_null
from crossfoot.operators import tracker, triage
from crossfoot.operators.ledger import FAILURE_KEY, is_open
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.scratch import materialize_parquet
from crossfoot.sources.stored import collect_distinct_dates
from crossfoot.streaming.job import UpsertTable, StreamJob, append_batch


def request_tickets(
    workspace: Workspace,
    failures: DataFrame,
    catalog: DataFrame,
    pages: DataFrame,
    template: TicketTemplate = DEFAULT_TEMPLATE,
) -> StreamJob:
    """Queue a create request for each open failure that has a rule and no listed ticket.

    The outbox deduplicates by summary, so requests queued by the daily job are not repeated either.
    The catalog is indexed and the pages are read once; each batch reads only its own cycle dates.
    """
    outbox = workspace.ticket_outbox
    catalog_index = materialize_parquet(triage.build_catalog_index(catalog))
    listed_keys_df = materialize_parquet(
        tracker.get_first_listed_keys(tracker.get_listed_issues(pages)).sort("summary")
    )

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dates = collect_distinct_dates(batch_df, "cycle_date")
        routed_df = triage.route_failures(
            batch_df,
            catalog,
            tracker.filter_by_cycles(listed_keys_df, dates),
            catalog_index,
        )
        to_request_df = routed_df.filter(triage.sends_request())
        outbox.add(
            triage.build_create_requests(to_request_df, catalog, template), dates
        )

    open_failures_df = failures.filter(is_open() & F.col("cycle_date").isNotNull())
    return StreamJob(
        open_failures_df,
        on_batch,
        workspace.path("checkpoints/ticket_requests"),
        outbox.read,
    )


def monitor_deadlines(
    workspace: Workspace,
    failures: DataFrame,
    receipts: DataFrame,
    deadline: dt.timedelta = dt.timedelta(hours=1),
) -> StreamJob:
    """Track in `ticket_deadlines` whether each summary's ticket was created on time, late or never.

    The streams are unioned and aggregated instead of joined, so events can arrive in either order
    and the state holds only two timestamps per summary.
    """
    failed_df = failures.select(
        build_ticket_summary().alias("summary"), "created_at"
    ).dropna()
    ticketed_df = receipts.filter(tracker.was_accepted()).select(
        "summary", "received_at"
    )
    delay_micros = F.unix_micros("ticketed_at") - F.unix_micros("failed_at")
    cases = {
        "never": delay_micros.isNull(),
        "late": delay_micros > deadline // dt.timedelta(microseconds=1),
    }
    updates_df = (
        failed_df.unionByName(ticketed_df, allowMissingColumns=True)
        .groupBy("summary")
        .agg(
            F.min("created_at").alias("failed_at"),
            F.min("received_at").alias("ticketed_at"),
        )
        .filter(F.col("failed_at").isNotNull())
        .withColumn("outcome", first_matching_label(cases, "on_time"))
    )
    outcomes = UpsertTable(workspace.table("ticket_deadlines"), ["summary"])
    checkpoint = workspace.path("checkpoints/ticket_deadlines")
    return StreamJob(updates_df, outcomes.upsert, checkpoint, outcomes.read)


def register_failures(workspace: Workspace, failures: DataFrame) -> StreamJob:
    """Track in `failure_register` when each distinct failure was first and last seen.

    `still_failing` is computed on read, because storing it would require rewriting every failure
    whenever a new cycle begins. The state per failure is a set of cycle dates, so it holds at most
    one entry per day.
    """
    updates_df = (
        failures.filter(all_not_null([*FAILURE_KEY, "cycle_date"]))
        .groupBy(*FAILURE_KEY)
        .agg(F.collect_set("cycle_date").alias("days"))
        .select(
            *FAILURE_KEY,
            F.array_min("days").alias("first_seen"),
            F.array_max("days").alias("last_seen"),
            F.size("days").cast("long").alias("days_seen"),
        )
    )
    register = UpsertTable(workspace.table("failure_register"), FAILURE_KEY)

    def read_result() -> DataFrame:
        df = register.read()
        latest_cycle = df.agg(F.max("last_seen")).scalar()
        return df.withColumn("still_failing", F.col("last_seen") == latest_cycle)

    checkpoint = workspace.path("checkpoints/failure_register")
    return StreamJob(updates_df, register.upsert, checkpoint, read_result)


def index_issues(workspace: Workspace, pages: DataFrame) -> StreamJob:
    """Upsert each ticket's latest listing into `issues`. Unreadable pages go to `failed_pages`."""
    issues = UpsertTable(
        workspace.table("issues"), ["issue_key"], version=tracker.LISTING_ORDER
    )
    quarantine = workspace.table("failed_pages")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(quarantine, tracker.unreadable_pages(batch_df), batch_id)
        issues.upsert(
            tracker.get_current_issues(tracker.get_listed_issues(batch_df)), batch_id
        )

    return StreamJob(pages, on_batch, workspace.path("checkpoints/issues"), issues.read)
