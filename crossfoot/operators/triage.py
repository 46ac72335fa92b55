"""Route open failures to existing tickets, and build create and comment requests.

Failures with the same message and cycle date share a summary, and therefore a rule and a ticket.
Each routing decision is made once per summary and then joined back to the failure rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.documents import (
    DEFAULT_TEMPLATE,
    TicketTemplate,
    build_comment_payload,
    build_ticket_payload,
    build_ticket_summary,
)
from crossfoot.functions.logic import first_matching_label, is_true
from crossfoot.functions.text import has_text
from crossfoot.operators import tracker
from crossfoot.operators.joins import first_per_key, lookup, splittable_join
from crossfoot.operators.ledger import (
    CHECK_DAY_KEY,
    has_message_and_details,
    is_open,
    get_open_failures,
)
from crossfoot.operators.substring import build_block_index, find_substring_matches
from crossfoot.sources.scratch import materialize

SKIP_EMPTY = "skip_empty"
SKIP_NO_RULE = "skip_no_rule"
LINK = "link"
CREATE = "create"


def has_route(*routes: str) -> Column:
    """True for failures assigned to any of the given routes."""
    return F.col("route").isin(*routes)


def build_catalog_index(catalog: DataFrame) -> DataFrame:
    """Precompute the catalog index so `match_rules_by_message` need not rebuild it on every call."""
    return build_block_index(_catalog_to_texts(catalog))


def match_rules_by_message(
    failures: DataFrame, catalog: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Match each failure message to the rules whose text contains it.

    Returns one row per matched message, with the lowest `rule_ordinal` and a `matching_rules` count.
    """
    phrases = failures.select(F.col("failure_message").alias("phrase"))
    return (
        find_substring_matches(phrases, _catalog_to_texts(catalog), index)
        .groupBy(F.col("phrase").alias("failure_message"))
        .agg(
            F.min("text_id").alias("rule_ordinal"), F.count("*").alias("matching_rules")
        )
    )


def with_rule_text(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `rule_text` by joining on `rule_ordinal`. Rule texts are large, so apply this last."""
    rule_texts = catalog.withColumnRenamed("ordinal", "rule_ordinal")
    return splittable_join(df, rule_texts, ["rule_ordinal"])


def compute_rule_coverage(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """List each ledger message with its first matching rule, to find unmatched or ambiguous ones."""
    message_counts = (
        ledger.filter(has_text("failure_message"))
        .groupBy("failure_message")
        .agg(F.count("*").alias("failures"))
    )
    matched = message_counts.join(
        match_rules_by_message(message_counts, catalog), "failure_message", "left"
    )
    return with_rule_text(matched, catalog).select(
        "failure_message",
        F.col("rule_ordinal").alias("ordinal"),
        "rule_text",
        F.coalesce("matching_rules", F.lit(0)).alias("matching_rules"),
        "failures",
    )


def route_failures(
    failures: DataFrame,
    catalog: DataFrame,
    listed_keys: DataFrame,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add `summary`, `route`, `rule_ordinal`, the `issue_key` to link, and the `leads` flag.

    Routes take precedence in this order: skip_empty, skip_no_rule, link, create. A failure with no
    matching rule is therefore skipped even if it has a ticket. `leads` marks the non-skipped row
    with the lowest id per summary, from which the request is built. `listed_keys` must have one
    key per summary.
    """
    actionable = failures.filter(has_message_and_details())
    summaries = actionable.groupBy(*CHECK_DAY_KEY).agg(F.min("id").alias("first_id"))
    decisions = (
        summaries.join(
            match_rules_by_message(actionable, catalog, index), "failure_message"
        )
        .select(build_ticket_summary().alias("summary"), "first_id", "rule_ordinal")
        .join(listed_keys, "summary", "left")
    )
    route_conditions = {
        SKIP_EMPTY: ~has_message_and_details(),
        SKIP_NO_RULE: F.isnull("rule_ordinal"),
        LINK: F.isnotnull("issue_key"),
    }
    with_summary = failures.withColumn("summary", build_ticket_summary())
    return lookup(with_summary, decisions, ["summary"]).select(
        *with_summary.columns,
        first_matching_label(route_conditions, CREATE).alias("route"),
        F.when(has_message_and_details(), F.col("rule_ordinal")).alias("rule_ordinal"),
        F.when(has_message_and_details(), F.col("issue_key")).alias("issue_key"),
        is_true(F.col("id") == F.col("first_id")).alias("leads"),
    )


def route_cycle(
    ledger: DataFrame, catalog: DataFrame, pages: DataFrame, cycle_date: dt.date
) -> DataFrame:
    """Apply `route_failures` to one cycle's open failures, using stored tracker search pages."""
    issues = tracker.filter_by_cycles(tracker.get_listed_issues(pages), [cycle_date])
    listed_keys = tracker.get_first_listed_keys(issues)
    return route_failures(get_open_failures(ledger, cycle_date), catalog, listed_keys)


def sends_request() -> Column:
    """True for the single routed failure per summary that triggers the create request."""
    return F.col("leads") & has_route(CREATE)


def build_create_requests(
    failures: DataFrame, catalog: DataFrame, template: TicketTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Build a create request per routed failure, with the rule text for the follow-up comment."""
    return with_rule_text(failures, catalog).select(
        "summary",
        "cycle_date",
        F.col("id").alias("failure_id"),
        "rule_ordinal",
        "rule_text",
        build_ticket_payload(template).alias("payload"),
    )


def build_comment_requests(tickets: DataFrame) -> DataFrame:
    """Build one comment per `issue_key`, quoting the `rule_text` with the lowest `rule_ordinal`."""
    payload = build_comment_payload(F.min_by("rule_text", "rule_ordinal"))
    cycle_date = F.min("cycle_date").alias("cycle_date")
    return tickets.groupBy("issue_key").agg(payload.alias("payload"), cycle_date)


def build_pending_comments(
    ledger: DataFrame,
    catalog: DataFrame,
    create_receipts: DataFrame,
    comment_receipts: DataFrame,
) -> DataFrame:
    """Build comment requests for tickets that were created for a ledger row and have no comment."""
    created = first_per_key(
        tracker.get_created_tickets(create_receipts), ["issue_key"], ["receipt_id"]
    )
    check_days = materialize(ledger.select(*CHECK_DAY_KEY).distinct())
    summaries = check_days.join(
        match_rules_by_message(check_days, catalog), "failure_message"
    ).select(build_ticket_summary().alias("summary"), "cycle_date", "rule_ordinal")
    uncommented = _filter_uncommented(created, comment_receipts)
    tickets = splittable_join(uncommented, summaries, ["summary"], "inner")
    return build_comment_requests(with_rule_text(tickets, catalog))


def find_ticket_changes(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find open failures, in any cycle, whose ticket differs from the first one created for them."""
    failures = ledger.filter(is_open() & has_message_and_details()).select(
        "id",
        "cycle_date",
        F.col("ticket").alias("old_ticket"),
        build_ticket_summary().alias("summary"),
    )
    return (
        lookup(
            failures, tracker.get_first_created_tickets(receipts), ["summary"], "inner"
        )
        .filter(~F.col("issue_key").eqNullSafe(F.col("old_ticket")))
        .select(
            "id",
            "cycle_date",
            "old_ticket",
            F.col("issue_key").alias("ticket"),
            "receipt_id",
        )
    )


def flag_pending_work(
    routed: DataFrame, create_receipts: DataFrame, comment_receipts: DataFrame
) -> DataFrame:
    """Flag the steps an interrupted run left pending per routed failure, with any known `issue_key`.

    A request that the tracker accepted is never resent, even if the response had no issue key.
    """
    failures = materialize(routed.filter(has_route(LINK, CREATE)))
    accepted = tracker.parse_receipts(create_receipts.filter(tracker.was_accepted()))
    accepted = materialize(accepted.select("receipt_id", "summary", "issue_key"))
    issue_key = F.col("issue_key")
    is_lead_row = F.col("leads")

    responses = tracker.get_first_key_per_summary(accepted).withColumnRenamed(
        "issue_key", "created_key"
    )
    uncommented = _filter_uncommented(
        accepted.select(issue_key).distinct(), comment_receipts
    )
    ticket_states = (
        failures.filter(is_lead_row)
        .join(responses, "summary", "left")
        .select(
            "summary",
            F.coalesce(issue_key, "created_key").alias("issue_key"),
            "answered",
        )
    )
    ticket_states = splittable_join(
        ticket_states, uncommented.withColumn("is_bare", F.lit(True)), ["issue_key"]
    )
    return lookup(failures.drop("issue_key"), ticket_states, ["summary"]).select(
        *failures.columns,
        (issue_key.isNotNull() & ~issue_key.eqNullSafe(F.col("ticket"))).alias(
            "store_key"
        ),
        (is_lead_row & issue_key.isNull() & F.isnull("answered")).alias("send_create"),
        (is_lead_row & F.isnotnull("is_bare")).alias("send_comment"),
    )


def _catalog_to_texts(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("ordinal").alias("text_id"), F.col("rule_text").alias("text")
    )


def _filter_uncommented(tickets: DataFrame, comment_receipts: DataFrame) -> DataFrame:
    """Return tickets with no accepted comment. Expects `tickets` to be unique by `issue_key`."""
    return tickets.join(
        tracker.get_commented_keys(comment_receipts), "issue_key", "anti"
    )
