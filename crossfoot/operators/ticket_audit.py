"""Reconcile the ledger with the issue tracker. `issues` comes from `tracker.get_listed_issues`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.documents import SUMMARY_SEPARATOR, build_ticket_summary
from crossfoot.functions.logic import first_matching_label, is_true
from crossfoot.functions.text import has_text
from crossfoot.operators import tracker
from crossfoot.operators.history import filter_dated_checks
from crossfoot.operators.joins import with_exists_flag, lookup, splittable_join
from crossfoot.operators.ledger import RESOLVED, is_open
from crossfoot.sources.scratch import materialize

_JOB_SUMMARY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}" + SUMMARY_SEPARATOR


def duplicate_tickets(ledger: DataFrame, issues: DataFrame) -> DataFrame:
    """Return duplicate tickets per ledger summary, with the key to keep and linked row count."""
    listings = materialize(issues.drop("issue_status"))
    canonical_keys = tracker.get_first_listed_keys(listings).withColumnRenamed(
        "issue_key", "keep_key"
    )
    duplicates = (
        lookup(
            listings.select("summary", "issue_key"),
            canonical_keys,
            ["summary"],
            "inner",
        )
        .filter(F.col("issue_key") != F.col("keep_key"))
        .distinct()
    )
    link_counts = ledger.groupBy(
        build_ticket_summary().alias("summary"), F.col("ticket").alias("issue_key")
    ).agg(F.count("*").alias("linked_failures"))
    ledger_duplicates = splittable_join(
        duplicates, link_counts.select("summary").distinct(), ["summary"], "semi"
    )
    return ledger_duplicates.join(link_counts, ["summary", "issue_key"], "left").fillna(
        {"linked_failures": 0}
    )


def find_failures_with_closed_tickets(
    ledger: DataFrame, issues: DataFrame
) -> DataFrame:
    """Return open failures whose ticket is Done, with the `page_no` that reports that status."""
    closed_tickets = (
        tracker.get_current_issues(issues.drop("summary"))
        .filter(F.col("issue_status") == tracker.DONE)
        .select(F.col("issue_key").alias("ticket"), "page_no")
    )
    open_failures = ledger.filter(is_open()).select("id", "cycle_date", "ticket")
    return lookup(open_failures, closed_tickets, ["ticket"], "inner")


def audit_ticket_links(ledger: DataFrame, issues: DataFrame) -> DataFrame:
    """Return ledger rows whose ticket is missing, unlinked, unknown or has the wrong summary."""
    current_issues = materialize(
        tracker.get_current_issues(issues.drop("issue_status")).select(
            "issue_key", "summary"
        )
    )
    ledger_rows = ledger.select(
        "id", "status", "ticket", build_ticket_summary().alias("summary")
    )

    unticketed = with_exists_flag(
        ledger_rows.filter(is_open() & ~has_text("ticket")),
        current_issues,
        ["summary"],
        "filed",
    ).withColumn(
        "finding", first_matching_label({"not_linked": F.col("filed")}, "no_ticket")
    )

    issues_by_key = current_issues.toDF("ticket", "listed_summary").withColumn(
        "known", F.lit(True)
    )
    findings = {
        "unknown_key": F.isnull("known"),
        "wrong_summary": ~is_true(F.col("listed_summary") == F.col("summary")),
    }
    ticketed = lookup(ledger_rows.filter(has_text("ticket")), issues_by_key, ["ticket"])
    ticketed = ticketed.withColumn("finding", first_matching_label(findings)).dropna(
        subset="finding"
    )

    columns = ["id", "ticket", "finding"]
    return unticketed.select(*columns).unionByName(ticketed.select(*columns))


def find_tickets_to_close(ledger: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the job's open tickets whose failures are all resolved or no longer in the ledger."""
    is_ticket_open = ~F.col("issue_status").eqNullSafe(tracker.DONE)
    is_job_ticket = F.col("summary").rlike(_JOB_SUMMARY_PATTERN)
    tickets = tracker.get_current_issues(issues).filter(is_ticket_open & is_job_ticket)
    failure_stats = ledger.groupBy(build_ticket_summary().alias("summary")).agg(
        F.count("*").alias("failures"),
        F.bool_and(F.col("status").eqNullSafe(RESOLVED)).alias("all_resolved"),
    )
    reasons = {
        "no_failure": F.isnull("failures"),
        "all_resolved": F.col("all_resolved"),
    }
    return (
        splittable_join(tickets, failure_stats, ["summary"])
        .select(
            "issue_key",
            "summary",
            first_matching_label(reasons).alias("reason"),
            "failures",
        )
        .dropna(subset="reason")
        .fillna({"failures": 0})
    )


def build_delivery_funnel(
    ledger: DataFrame, create_receipts: DataFrame, comment_receipts: DataFrame
) -> DataFrame:
    """Count summaries per cycle at each stage: total, requested, ticket created and commented.

    The stage at which the counts drop shows where ticket filing failed on that day.
    """
    summaries = (
        filter_dated_checks(ledger)
        .groupBy(build_ticket_summary().alias("summary"))
        .agg(F.min("cycle_date").alias("cycle_date"))
    )
    responses = tracker.get_first_key_per_summary(
        tracker.parse_receipts(create_receipts)
    )
    commented = tracker.get_commented_keys(comment_receipts).withColumn(
        "commented", F.lit(True)
    )
    return (
        splittable_join(
            summaries.join(responses, "summary", "left"), commented, ["issue_key"]
        )
        .groupBy("cycle_date")
        .agg(
            F.count("*").alias("summaries"),
            F.count("answered").alias("requested"),
            F.count("issue_key").alias("created"),
            F.count("commented").alias("commented"),
        )
    )


def find_failed_requests(receipts: DataFrame, key_column: str) -> DataFrame:
    """Return each `key_column` value with no accepted request, and whether it is retryable."""
    return tracker.compute_delivery_states(receipts, key_column).dropna(subset="action")


def create_retry_queue(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Return failed create requests, excluding those whose ticket already exists."""
    existing_summaries = issues.select("summary").distinct()
    return find_failed_requests(receipts, "summary").join(
        existing_summaries, "summary", "anti"
    )
