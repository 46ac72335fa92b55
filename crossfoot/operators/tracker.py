"""Parse stored issue tracker responses (search pages and receipts) into DataFrames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.documents import (
    SUMMARY_SEPARATOR,
    extract_json_string,
    parse_json_document,
)
from crossfoot.functions.logic import first_matching_label
from crossfoot.functions.text import has_text
from crossfoot.operators.joins import first_per_key, last_per_key
from crossfoot.sources.schemas import RECEIPT_BODY, SEARCH_BODY
from crossfoot.sources.scratch import materialize_parquet

HTTP_OK = 200
HTTP_CREATED = 201
HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERROR = 500

DONE = "Done"
RETRY = "retry"
NEEDS_ATTENTION = "needs_attention"
LISTING_ORDER = ("page_no", "list_position")


def was_accepted() -> Column:
    """Check whether a receipt's request succeeded (HTTP 201), regardless of the response body."""
    return F.col("status_code") == HTTP_CREATED


def filter_by_cycles(df: DataFrame, cycle_dates: Iterable[dt.date]) -> DataFrame:
    """Filter issues or receipts by the cycle date in their summary, to reduce join input."""
    dates = sorted(map(str, cycle_dates))
    summary = F.col("summary")
    if not dates:
        return df.limit(0)
    # The range predicate is pushed down to the file scan, which enables data skipping.
    in_range = summary.between(dates[0], f"{dates[-1]}~")
    return df.filter(
        in_range & F.substring_index(summary, SUMMARY_SEPARATOR, 1).isin(dates)
    )


def parse_issue_snapshot(pages: DataFrame) -> DataFrame:
    """Return one row per entry of every readable search page, without deduplicating."""
    successful_pages = pages.filter(F.col("status_code") == HTTP_OK)
    return _explode_issues(
        successful_pages, parse_json_document("body", SEARCH_BODY)["issues"]
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return search pages whose tickets can't be read, with a `reason`. An empty list is valid."""
    return (
        _parse_and_validate_pages(pages)
        .filter(F.col("reason").isNotNull())
        .drop("issues")
    )


def parse_pages_for_cycle(
    pages: DataFrame, cycle_date: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Compute `get_listed_issues` for one cycle and `unreadable_pages` in a single pass."""
    is_unreadable = F.col("reason").isNotNull()
    has_cycle_issue = F.exists(
        "issues", lambda issue: _matches_cycle(issue.fields.summary, cycle_date)
    )
    relevant = _parse_and_validate_pages(pages).filter(is_unreadable | has_cycle_issue)
    relevant = materialize_parquet(
        relevant.withColumn("body", F.when(is_unreadable, F.col("body")))
    )
    issues = _explode_issues(relevant.filter(~is_unreadable), F.col("issues")).filter(
        has_text("issue_key")
    )
    return filter_by_cycles(issues, [cycle_date]), relevant.filter(is_unreadable).drop(
        "issues"
    )


def get_listed_issues(pages: DataFrame) -> DataFrame:
    """Return the rows of `parse_issue_snapshot` that have an issue key."""
    return parse_issue_snapshot(pages).filter(has_text("issue_key"))


def get_first_listed_keys(issues: DataFrame) -> DataFrame:
    """Return the first listed `issue_key` for each `summary`, which is the ticket to link."""
    return first_per_key(issues, ["summary"], LISTING_ORDER).select(
        "summary", "issue_key"
    )


def get_current_issues(issues: DataFrame) -> DataFrame:
    """Return the last listing for each issue key, which has its current summary and status."""
    return last_per_key(issues, ["issue_key"], LISTING_ORDER)


def parse_receipts(receipts: DataFrame) -> DataFrame:
    """Add the parsed `issue_key` to each create receipt, or the `reason` it has none."""
    document = F.col("_document")
    key = extract_json_string(document["key"])
    reasons = {
        "no_answer": F.isnull("status_code"),
        "refused": ~was_accepted(),
        "unreadable_body": document.isNull(),
        "no_key": F.coalesce(key, F.lit("")) == "",
    }
    return (
        _with_parsed_body(receipts, RECEIPT_BODY)
        .withColumn("reason", first_matching_label(reasons))
        .withColumn("issue_key", F.when(F.isnull("reason"), key))
        .drop("_document")
    )


def get_created_tickets(receipts: DataFrame) -> DataFrame:
    """Return `receipt_id`, `summary` and `issue_key` for every create receipt that has a key."""
    valid_receipts = parse_receipts(receipts.filter(was_accepted())).filter(
        F.isnull("reason")
    )
    return valid_receipts.select("receipt_id", "summary", "issue_key")


def get_first_created_tickets(receipts: DataFrame) -> DataFrame:
    """Return the earliest row of `get_created_tickets` for each summary."""
    return first_per_key(get_created_tickets(receipts), ["summary"], ["receipt_id"])


def get_first_key_per_summary(receipts: DataFrame) -> DataFrame:
    """Return each summary in `parse_receipts` output as `answered`, with its first `issue_key`."""
    first_key = F.min_by(
        "issue_key", F.when(F.isnotnull("issue_key"), F.col("receipt_id"))
    )
    answered = F.lit(True).alias("answered")
    return receipts.groupBy("summary").agg(first_key.alias("issue_key"), answered)


def get_commented_keys(comment_receipts: DataFrame) -> DataFrame:
    """Return each distinct `issue_key` for which the tracker accepted a comment."""
    return comment_receipts.filter(was_accepted()).select("issue_key").distinct()


def keyless_receipts(receipts: DataFrame) -> DataFrame:
    """Return the deduplicated create receipts that have no issue key, with the `reason`."""
    keyless_receipts = parse_receipts(receipts).filter(F.col("reason").isNotNull())
    return keyless_receipts.drop("issue_key").distinct()


def compute_delivery_states(receipts: DataFrame, key_column: str) -> DataFrame:
    """Return the `attempts`, last result and required `action` for each `key_column` value.

    `action` is null once any attempt was accepted. Timeouts, throttling and server errors are
    transient and are marked for retry; a rejected request needs manual intervention.
    """
    attempts = receipts.select(
        key_column, "receipt_id", "status_code", "received_at"
    ).distinct()
    status = F.col("last_status_code")
    is_transient = (
        status.isNull()
        | (status == HTTP_TOO_MANY_REQUESTS)
        | (status >= HTTP_SERVER_ERROR)
    )
    action = F.when(
        F.col("accepted") == 0,
        first_matching_label({RETRY: is_transient}, NEEDS_ATTENTION),
    )
    return (
        attempts.groupBy(key_column)
        .agg(
            F.count_if(was_accepted()).alias("accepted"),
            F.count("*").alias("attempts"),
            F.max_by("status_code", "receipt_id").alias("last_status_code"),
            F.max_by("received_at", "receipt_id").alias("last_attempt_at"),
        )
        .withColumn("action", action)
        .drop("accepted")
    )


def _matches_cycle(summary: Column, cycle_date: dt.date) -> Column:
    return summary.startswith(f"{cycle_date}{SUMMARY_SEPARATOR}")


def _parse_and_validate_pages(pages: DataFrame) -> DataFrame:
    """Add each page's parsed `issues`, and the `reason` if it is unreadable."""
    document = F.col("_document")
    reasons = {
        "no_answer": F.isnull("status_code"),
        "error_status": F.col("status_code") != HTTP_OK,
        "unreadable_body": document.isNull(),
        "no_issue_list": document["issues"].isNull(),
    }
    new_columns = {
        "reason": first_matching_label(reasons),
        "issues": document["issues"],
    }
    return (
        _with_parsed_body(pages, SEARCH_BODY).withColumns(new_columns).drop("_document")
    )


def _explode_issues(pages: DataFrame, issues: Column) -> DataFrame:
    return pages.select(
        "page_no", F.posexplode(issues).alias("list_position", "issue")
    ).select(
        "page_no",
        "list_position",
        F.col("issue.key").alias("issue_key"),
        F.col("issue.fields.summary").alias("summary"),
        F.col("issue.fields.status.name").alias("issue_status"),
    )


def _with_parsed_body(responses: DataFrame, schema: str) -> DataFrame:
    """Add the parsed body. Wrapping it in `explode` stops each later filter from re-parsing it."""
    return responses.withColumn(
        "_document", F.explode(F.array(parse_json_document("body", schema)))
    )
