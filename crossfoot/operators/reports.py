"""Ledger summary reports by check, month and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.functions.logic import is_true
from crossfoot.functions.text import has_text
from crossfoot.operators.history import (
    build_cycle_calendar,
    filter_dated_checks,
    with_episodes,
)
from crossfoot.operators.ledger import CHECK_DAY_KEY, RESOLVED, is_open
from crossfoot.sources.scratch import materialize


def build_backlog_aging(ledger: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Count each failure message's unresolved rows by age bucket, and those without a ticket."""
    age_days = F.datediff(F.lit(as_of_date), "cycle_date")
    count_conditions = {
        "up_to_1_day": age_days <= 1,
        "up_to_7_days": age_days.between(2, 7),
        "up_to_30_days": age_days.between(8, 30),
        "older": age_days > 30,
        "undated": age_days.isNull(),
        "without_ticket": ~has_text("ticket"),
    }
    return (
        ledger.filter(is_open())
        .groupBy("failure_message")
        .agg(
            F.count("*").alias("open_rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.min("cycle_date").alias("oldest_date"),
        )
    )


def check_scorecard(ledger: DataFrame) -> DataFrame:
    """Return failed cycles, pass rate, new episodes and failure rank for each month and check."""
    calendar = build_cycle_calendar(ledger)
    month = F.trunc("cycle_date", "month").alias("month_start")
    check_days = filter_dated_checks(ledger).select(*CHECK_DAY_KEY).distinct()
    scores = materialize(
        with_episodes(check_days, ["failure_message"], calendar)
        .groupBy(month, "failure_message")
        .agg(
            F.count("*").alias("failed_cycles"),
            F.count_if(F.col("first_date") == F.col("cycle_date")).alias("onsets"),
        )
    )
    # Derive ranks from a histogram (at most 31 rows per month) to avoid sorting all the checks.
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("failed_cycles"))
    ranks = (
        scores.groupBy("month_start", "failed_cycles")
        .agg(F.count("*").alias("checks"))
        .withColumn(
            "worst_rank", F.sum("checks").over(rank_window) - F.col("checks") + 1
        )
        .join(calendar.groupBy(month).agg(F.count("*").alias("cycles")), "month_start")
    )
    return scores.join(F.broadcast(ranks), ["month_start", "failed_cycles"]).select(
        "month_start",
        "failure_message",
        "failed_cycles",
        (1 - F.col("failed_cycles") / F.col("cycles")).alias("pass_rate"),
        "onsets",
        "worst_rank",
    )


def build_daily_summary(ledger: DataFrame) -> DataFrame:
    """Return one summary row per day in the ledger's date range, including days without a run."""
    check_day_counts = (
        ledger.filter(F.col("cycle_date").isNotNull())
        .groupBy(*CHECK_DAY_KEY)
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_if(is_open()).alias("unresolved"),
            F.count_if(F.col("status") == RESOLVED).alias("resolved"),
        )
    )
    check_window = Window.partitionBy("failure_message").orderBy("cycle_date")
    previous_failure_date = F.lag("cycle_date").over(check_window)
    is_check = F.col("failure_message").isNotNull()
    daily_counts = (
        check_day_counts.withColumn(
            "is_new", ~is_true(F.datediff("cycle_date", previous_failure_date) == 1)
        )
        .groupBy("cycle_date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("ledger_rows", "unresolved", "resolved")
            ],
            F.count_if(is_check).alias("failing_checks"),
            F.count_if(is_check & F.col("is_new")).alias("new_checks"),
        )
    )
    # There is now only one row per day, so an unpartitioned window is safe.
    date_window = Window.orderBy("cycle_date")
    ongoing_checks = F.col("failing_checks") - F.col("new_checks")
    return (
        _fill_missing_days(daily_counts)
        .withColumn(
            "recovered_checks",
            F.lag("failing_checks", default=0).over(date_window) - ongoing_checks,
        )
        .withColumn("backlog", F.sum("unresolved").over(date_window))
    )


def _fill_missing_days(daily_counts: DataFrame) -> DataFrame:
    """Fill gaps between dates with rows of zero counts."""
    gap_end = F.date_sub(F.lead("cycle_date").over(Window.orderBy("cycle_date")), 1)
    had_run = F.col("day") == F.col("cycle_date")
    count_columns = [name for name in daily_counts.columns if name != "cycle_date"]
    return (
        daily_counts.withColumn("until", F.coalesce(gap_end, "cycle_date"))
        .withColumn("day", F.explode(F.sequence("cycle_date", "until")))
        .select(
            F.col("day").alias("cycle_date"),
            *[
                F.when(had_run, F.col(name)).otherwise(0).alias(name)
                for name in count_columns
            ],
        )
    )
