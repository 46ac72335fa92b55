"""Jobs that link failures to tickets and queue requests in the outboxes.

Every step is idempotent: it either sets a value or inserts only new rows. An interrupted job can
therefore be completed by rerunning it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.documents import (
    DEFAULT_TEMPLATE,
    TicketTemplate,
    build_ticket_summary,
)
from crossfoot.functions.text import has_text
from crossfoot.operators import ticket_audit, tracker, triage
from crossfoot.operators.joins import first_per_key, lookup
from crossfoot.operators.ledger import (
    has_message_and_details,
    is_open,
    get_open_failures,
)
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.frames import create_empty_df
from crossfoot.sources.schemas import COMMENT_REQUESTS
from crossfoot.sources.scratch import materialize, materialize_parquet
from crossfoot.sources.stored import (
    Dates,
    collect_distinct_dates,
    parse_partition_dates,
)

log = logging.getLogger(__name__)


def snapshot_issues(workspace: Workspace, pages: DataFrame) -> DataFrame:
    """Flatten search pages into an issue snapshot.

    Unreadable pages may contain tickets missing from the snapshot and are saved to `unreadable_pages`.
    """
    workspace.save("unreadable_pages", tracker.unreadable_pages(pages))
    return tracker.parse_issue_snapshot(pages)


def triage_cycle(
    workspace: Workspace,
    catalog: DataFrame,
    pages: DataFrame,
    cycle_date: dt.date,
    template: TicketTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Link, request or skip a ticket for each open failure in a cycle, and return the routes.

    Skipped failures are saved to `skipped_failures`, with their route as the reason. Unreadable
    search pages, which may hide an existing ticket and cause a duplicate, are saved to
    `unreadable_pages`. Both are also logged as warnings.
    """
    failures = get_open_failures(workspace.ledger.read([cycle_date]), cycle_date)
    routed = materialize_parquet(
        _route_cycle(workspace, failures, catalog, pages, cycle_date)
    )
    routed = routed.withColumn("sends_request", triage.sends_request())
    route_counts = dict(routed.groupBy("route").count().collect())

    if triage.LINK in route_counts:
        _store_ticket_keys(
            workspace, routed.filter(triage.has_route(triage.LINK)), [cycle_date]
        )
    requests = triage.build_create_requests(
        routed.filter("sends_request"), catalog, template
    )
    workspace.ticket_outbox.add(
        requests, [cycle_date] if triage.CREATE in route_counts else []
    )
    skip_routes = (triage.SKIP_EMPTY, triage.SKIP_NO_RULE)
    skipped = routed.filter(triage.has_route(*skip_routes))
    skipped = skipped.select(*failures.columns, F.col("route").alias("reason"))
    _write_findings(
        workspace,
        "skipped_failures",
        skipped,
        sum(route_counts.get(route, 0) for route in skip_routes),
    )
    return routed.withColumn("ticket", F.coalesce("issue_key", "ticket")).drop(
        "issue_key", "leads"
    )


def process_create_responses(
    workspace: Workspace, receipts: DataFrame, cycle_date: dt.date
) -> None:
    """Store the issue keys that the tracker returned for outbox requests, and queue their comments.

    Requests without a key stay in `unsettled_requests`, so responses that arrive days late are
    picked up without rereading completed dates. That table checkpoints the last processed outbox
    version. The given cycle's requests are always reprocessed, because a rerun drops its stored
    keys. Receipts for other dates are filtered out at scan time, before any join.
    """
    outbox = workspace.ticket_outbox
    pending_table = workspace.table("unsettled_requests")
    current_version = outbox.version()
    processed_version = outbox.version(pending_table.version().batch_id or 0)
    new_folders = sorted(set(current_version.folders) - set(processed_version.folders))
    requests = (
        outbox.read_folders(current_version, new_folders)
        .union(outbox.read([cycle_date]))
        .drop("payload")
    )
    pending_dates = {cycle_date, *parse_partition_dates(new_folders)}
    if pending_table.exists():
        requests = requests.unionByName(pending_table.read())
        pending_dates.update(collect_distinct_dates(pending_table.read(), "cycle_date"))
    requests = first_per_key(requests, ["summary"], ["failure_id"])
    receipts = tracker.filter_by_cycles(receipts, pending_dates)
    matching_receipts = lookup(
        receipts, requests.select("summary"), ["summary"], "semi"
    )
    responses = tracker.get_first_created_tickets(matching_receipts)
    request_states = materialize_parquet(requests.join(responses, "summary", "left"))

    created = request_states.dropna(subset="issue_key")
    if dates := collect_distinct_dates(created, "cycle_date"):
        unlinked_failures = (
            workspace.ledger.read(dates)
            .filter(is_open() & has_message_and_details() & ~has_text("ticket"))
            .select("id", build_ticket_summary().alias("summary"))
        )
        _store_ticket_keys(
            workspace, lookup(unlinked_failures, created, ["summary"], "inner"), dates
        )
        workspace.comment_outbox.add(triage.build_comment_requests(created), dates)
    workspace.comment_outbox.create_empty(COMMENT_REQUESTS)
    pending_requests = request_states.filter(F.isnull("issue_key")).select(
        *requests.columns
    )
    pending_table.overwrite(pending_requests, batch_id=current_version.number)


def resend_failed_creates(
    workspace: Workspace,
    ledger: DataFrame,
    catalog: DataFrame,
    pages: DataFrame,
    receipts: DataFrame,
    template: TicketTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Requeue the create requests for open failures after a timeout or an outage.

    Requests missing from the ticket outbox, such as those of an imported ledger, are added to it.
    Returns the requests as the outbox sender receives them, each with an `attempt` number that
    increments only on a new receipt. Requests that the tracker rejected outright are saved to
    `refused_requests`.
    """
    retry_queue = materialize_parquet(
        ticket_audit.create_retry_queue(receipts, tracker.get_listed_issues(pages))
    )
    rejected = retry_queue.filter(F.col("action") == tracker.NEEDS_ATTENTION)
    _write_findings(workspace, "refused_requests", rejected, rejected.count())

    retries = retry_queue.filter(F.col("action") == tracker.RETRY).select("summary")
    failures = ledger.filter(is_open()).withColumn("summary", build_ticket_summary())
    failures = materialize_parquet(lookup(failures, retries, ["summary"], "semi"))
    empty_listed_keys = create_empty_df(
        workspace.spark, "summary string, issue_key string"
    )
    lead_failures = triage.route_failures(failures, catalog, empty_listed_keys).filter(
        triage.sends_request()
    )
    requests = materialize_parquet(
        triage.build_create_requests(lead_failures, catalog, template)
    )
    workspace.ticket_outbox.add(
        requests, collect_distinct_dates(requests, "cycle_date")
    )
    matching_receipts = lookup(
        receipts, requests.select("summary"), ["summary"], "semi"
    )
    return workspace.ticket_outbox.unanswered(matching_receipts).join(
        requests, "summary", "semi"
    )


def resume_triage(
    workspace: Workspace,
    catalog: DataFrame,
    pages: DataFrame,
    create_receipts: DataFrame,
    comment_receipts: DataFrame,
    cycle_date: dt.date,
    template: TicketTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Resume a cycle's triage from the tracker's responses, and return the work that was pending."""
    failures = get_open_failures(workspace.ledger.read([cycle_date]), cycle_date)
    routed = _route_cycle(workspace, failures, catalog, pages, cycle_date)
    pending_work = materialize(
        triage.flag_pending_work(routed, create_receipts, comment_receipts)
    )
    _store_ticket_keys(workspace, pending_work.filter("store_key"))
    requests = triage.build_create_requests(
        pending_work.filter("send_create"), catalog, template
    )
    workspace.ticket_outbox.add(requests, [cycle_date])
    uncommented = triage.with_rule_text(pending_work.filter("send_comment"), catalog)
    workspace.comment_outbox.add(
        triage.build_comment_requests(uncommented), [cycle_date]
    )
    return pending_work


def apply_receipts(workspace: Workspace, receipts: DataFrame) -> DataFrame:
    """Link every open failure to the first ticket created for it, and return the changes.

    Receipts without an issue key are saved to the `keyless_receipts` table.
    """
    workspace.save("keyless_receipts", tracker.keyless_receipts(receipts))
    changes = materialize_parquet(
        triage.find_ticket_changes(workspace.ledger.read(), receipts)
    )
    workspace.ledger.update(changes, "ticket")
    return changes


def request_tickets(
    workspace: Workspace,
    ledger: DataFrame,
    catalog: DataFrame,
    pages: DataFrame,
    cycle_date: dt.date,
    template: TicketTemplate = DEFAULT_TEMPLATE,
) -> None:
    """Queue a create request for each of a cycle's summaries that the tracker does not list."""
    lead_failures = triage.route_cycle(ledger, catalog, pages, cycle_date).filter(
        triage.sends_request()
    )
    workspace.ticket_outbox.add(
        triage.build_create_requests(lead_failures, catalog, template), [cycle_date]
    )


def request_comments(
    workspace: Workspace,
    ledger: DataFrame,
    catalog: DataFrame,
    create_receipts: DataFrame,
    comment_receipts: DataFrame,
) -> None:
    """Queue a comment with the rule text for every created ticket that does not have one yet."""
    comments = triage.build_pending_comments(
        ledger, catalog, create_receipts, comment_receipts
    )
    workspace.comment_outbox.add(comments)


def request_closures(workspace: Workspace, ledger: DataFrame, pages: DataFrame) -> None:
    """Queue a close request for each of the job's tickets that has no remaining open failures."""
    workspace.close_outbox.add(
        ticket_audit.find_tickets_to_close(ledger, tracker.get_listed_issues(pages))
    )


def _route_cycle(
    workspace: Workspace,
    failures: DataFrame,
    catalog: DataFrame,
    pages: DataFrame,
    cycle_date: dt.date,
) -> DataFrame:
    issues, unreadable_pages = tracker.parse_pages_for_cycle(pages, cycle_date)
    _write_findings(
        workspace, "unreadable_pages", unreadable_pages, unreadable_pages.count()
    )
    return triage.route_failures(
        failures, catalog, tracker.get_first_listed_keys(issues)
    )


def _write_findings(
    workspace: Workspace, name: str, rows: DataFrame, row_count: int
) -> None:
    """Overwrite a findings table, and log a warning if it is not empty."""
    table = workspace.table(name)
    if row_count:
        table.overwrite(rows)
        log.warning("%d %s; see %s", row_count, name.replace("_", " "), table.path)
    else:
        table.clear(rows.schema)


def _store_ticket_keys(
    workspace: Workspace, failures: DataFrame, dates: Dates | None = None
) -> None:
    ticket_keys = failures.select(
        "id", "cycle_date", F.col("issue_key").alias("ticket")
    )
    workspace.ledger.update(ticket_keys, "ticket", dates)
