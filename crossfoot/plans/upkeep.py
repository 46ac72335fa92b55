"""Idempotent maintenance jobs that resolve and archive rows of the stored ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.cycle import Cycle
from crossfoot.functions.logic import is_true
from crossfoot.operators import history, ticket_audit, tracker
from crossfoot.operators.ledger import RESOLVED, flag_recurring, resolve_cleared
from crossfoot.plans.workspace import Ledger
from crossfoot.sources.scratch import materialize, materialize_parquet
from crossfoot.sources.stored import StoredTable, collect_distinct_dates

ARCHIVE_MONTH = "month_start"


def resolve_previous_cycle(ledger: Ledger, cycle: Cycle) -> DataFrame:
    """Resolve the previous cycle's failures that match no ledger row of the current cycle.

    Return all of the previous cycle's rows. `message_recurs` identifies cleared failures that
    recurred with different details.
    """
    current_df = ledger.read([cycle.date])
    prev_df = resolve_cleared(ledger.read([cycle.shifted(-1).date]), current_df)
    prev_df = materialize(
        flag_recurring(prev_df, current_df, ["failure_message"], "message_recurs")
    )
    ledger.update(prev_df.filter("cleared"), "status")
    return prev_df


def close_stale_failures(ledger: Ledger) -> DataFrame:
    """Resolve and return the stale failures that the one-day lookback left open."""
    return _mark_resolved(ledger, history.find_stale_failures(ledger.read()))


def sync_ticket_status(ledger: Ledger, pages: DataFrame) -> DataFrame:
    """Resolve and return the open failures whose tickets were closed in the tracker."""
    closed_df = ticket_audit.find_failures_with_closed_tickets(
        ledger.read(), tracker.get_listed_issues(pages)
    )
    return _mark_resolved(ledger, closed_df)


def archive_resolved(
    ledger: Ledger, archive: StoredTable, today: dt.date, retention_days: int = 90
) -> None:
    """Move resolved rows older than `retention_days` to an archive partitioned by `month_start`.

    The archive is deduplicated and written first, so the next run recovers from a failure between
    the two writes.
    """
    cutoff = today - dt.timedelta(days=retention_days)
    is_expired = (F.col("status") == RESOLVED) & (F.col("cycle_date") < cutoff)
    dates = collect_distinct_dates(ledger.read().filter(is_expired), "cycle_date")
    if not dates:
        return
    df = ledger.read(dates)
    months = {date.replace(day=1) for date in dates}
    archive_df = df.filter(is_expired).withColumn(
        ARCHIVE_MONTH, F.trunc("cycle_date", "month")
    )
    if archive.exists():
        archive_df = archive_df.unionByName(archive.read(months)).distinct()
    archive.replace_dates(archive_df, months)
    ledger.replace_dates(df.filter(~is_true(is_expired)), dates)


def count_archived_and_live_rows(ledger: Ledger, archive: StoredTable) -> DataFrame:
    """Count the rows in the archive and in the live ledger for each month."""
    month = F.trunc("cycle_date", "month").alias(ARCHIVE_MONTH)
    df = ledger.read().select(month, F.lit(True).alias("kept"))
    if archive.exists():
        df = df.unionByName(
            archive.read().select(ARCHIVE_MONTH, F.lit(False).alias("kept"))
        )
    return df.groupBy(ARCHIVE_MONTH).agg(
        F.count_if(~F.col("kept")).alias("archived_rows"),
        F.count_if("kept").alias("kept_rows"),
    )


def _mark_resolved(ledger: Ledger, failures_df: DataFrame) -> DataFrame:
    failures_df = materialize_parquet(failures_df)
    ledger.update(failures_df.withColumn("status", F.lit(RESOLVED)), "status")
    return failures_df
