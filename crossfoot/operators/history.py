"""Failure history analysis across ledger cycles.

A check is a non-null failure message, and a cycle is a date with at least one ledger row. Rows
are always aggregated to one per check and day before applying a window over a check, so each
window partition has at most one row per calendar day, regardless of how often the check reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.functions.logic import first_matching_label, is_true, all_not_null
from crossfoot.functions.text import has_text
from crossfoot.operators.joins import lookup
from crossfoot.operators.ledger import (
    CHECK_DAY_KEY,
    RESOLVED,
    FAILURE_KEY,
    is_open,
    reported_count,
    text_after_count,
)
from crossfoot.sources.scratch import materialize

EPISODE_KEY = ("failure_message", "first_date")


def filter_dated_checks(ledger: DataFrame) -> DataFrame:
    """Return rows with a non-null failure message and cycle date."""
    return ledger.filter(all_not_null(CHECK_DAY_KEY))


def sum_daily_bad_rows(ledger: DataFrame) -> DataFrame:
    """Return the sum (`bad_rows`) and number (`reports`) of reported counts per check and day.

    Groups with no count in their failure details are excluded.
    """
    return (
        filter_dated_checks(ledger)
        .groupBy(*CHECK_DAY_KEY)
        .agg(
            F.sum(reported_count()).alias("bad_rows"),
            F.count(reported_count()).alias("reports"),
        )
        .filter(F.col("reports") > 0)
    )


def build_cycle_calendar(ledger: DataFrame) -> DataFrame:
    """Return each cycle date with its `previous_cycle` and `next_cycle`.

    With at most one row per day, the calendar is safe for an unpartitioned window and a broadcast.
    """
    date_window = Window.orderBy("cycle_date")
    cycles = ledger.select("cycle_date").dropna().distinct()
    return F.broadcast(
        cycles.withColumn(
            "previous_cycle", F.lag("cycle_date").over(date_window)
        ).withColumn("next_cycle", F.lead("cycle_date").over(date_window))
    )


def with_episodes(
    daily_df: DataFrame, keys: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Assign each row to an episode, a run of consecutive cycles for the same key.

    The input must be unique by `keys` and cycle. Adds the episode's `first_date` and
    `recovered_on`, the first cycle after the episode ends (null if there is none).
    """
    key_window = Window.partitionBy(*keys).orderBy("cycle_date")
    is_consecutive = is_true(
        F.lag("cycle_date").over(key_window) == F.col("previous_cycle")
    )
    episode_window = Window.partitionBy(*keys, "first_date")
    return (
        daily_df.join(calendar, "cycle_date")
        .withColumn("first_date", F.when(~is_consecutive, F.col("cycle_date")))
        .withColumn("first_date", F.max("first_date").over(key_window))
        .withColumn(
            "recovered_on", F.max_by("next_cycle", "cycle_date").over(episode_window)
        )
        .drop("previous_cycle", "next_cycle")
    )


def failure_episodes(ledger: DataFrame) -> DataFrame:
    """Return one row per run of consecutive cycles in which a check failed."""
    check_days = filter_dated_checks(ledger).groupBy(*CHECK_DAY_KEY).count()
    check_days = materialize(
        with_episodes(check_days, ["failure_message"], build_cycle_calendar(ledger))
    )
    episodes = check_days.groupBy(*EPISODE_KEY).agg(
        F.max("cycle_date").alias("last_date"),
        F.count("*").alias("cycles"),
        F.sum("count").alias("ledger_rows"),
        F.max("recovered_on").alias("recovered_on"),
    )
    ticketed_rows = ledger.filter(has_text("ticket")).select(*CHECK_DAY_KEY, "ticket")
    ticket_counts = (
        lookup(ticketed_rows, check_days, CHECK_DAY_KEY, "inner")
        .groupBy(*EPISODE_KEY)
        .agg(F.count_distinct("ticket").alias("tickets"))
    )
    return (
        episodes.join(ticket_counts, list(EPISODE_KEY), "left")
        .select(
            *EPISODE_KEY,
            "last_date",
            "cycles",
            "ledger_rows",
            "tickets",
            "recovered_on",
        )
        .fillna({"tickets": 0})
    )


def forward_fill_tickets(ledger: DataFrame) -> DataFrame:
    """Forward-fill each episode's first ticket and flag rows with a different one as redundant."""
    rows = filter_dated_checks(ledger).select("id", *CHECK_DAY_KEY, "ticket")
    ticket_struct = F.when(has_text("ticket"), F.struct("cycle_date", "id", "ticket"))
    check_days = rows.groupBy(*CHECK_DAY_KEY).agg(
        F.min(ticket_struct).alias("earliest")
    )
    episodes = with_episodes(
        check_days, ["failure_message"], build_cycle_calendar(ledger)
    ).withColumn("earliest", F.min("earliest").over(Window.partitionBy(*EPISODE_KEY)))
    already_filed = F.struct("earliest.cycle_date", "earliest.id") <= F.struct(
        "cycle_date", "id"
    )
    carried_ticket = F.when(already_filed, F.col("earliest.ticket"))
    return lookup(rows, episodes, CHECK_DAY_KEY).select(
        "id",
        F.col("first_date").alias("episode_start"),
        carried_ticket.alias("carried_ticket"),
        (has_text("ticket") & is_true(F.col("ticket") != carried_ticket)).alias(
            "redundant"
        ),
    )


def find_stale_failures(ledger: DataFrame) -> DataFrame:
    """Return unresolved rows whose failure is absent from a later cycle.

    `cleared_on` is the first such cycle.
    """
    calendar = build_cycle_calendar(ledger)
    failure_day_key = [*FAILURE_KEY, "cycle_date"]
    failure_days = (
        ledger.filter(all_not_null(failure_day_key)).select(*failure_day_key).distinct()
    )
    episodes = with_episodes(failure_days, FAILURE_KEY, calendar)
    open_rows = ledger.filter(is_open()).select("id", *failure_day_key)
    # Null keys never match, so a row with a null message or details cannot recur.
    can_recur = all_not_null(FAILURE_KEY)
    cleared_on = F.when(can_recur, F.col("recovered_on")).otherwise(F.col("next_cycle"))
    return (
        lookup(open_rows, episodes, failure_day_key)
        .join(calendar, "cycle_date")
        .select("id", "cycle_date", cleared_on.alias("cleared_on"))
        .dropna(subset="cleared_on")
        .withColumn("days_open", F.datediff("cleared_on", "cycle_date"))
    )


def false_resolutions(ledger: DataFrame) -> DataFrame:
    """Resolved rows whose failure was back the next day, at most with another count."""
    parsed_rows = (
        filter_dated_checks(ledger)
        .withColumns({"bad_rows": reported_count(), "rest": text_after_count()})
        .dropna(subset="bad_rows")
        .select("id", *CHECK_DAY_KEY, "status", "bad_rows", "rest")
    )
    next_day_counts = parsed_rows.groupBy(
        "failure_message", F.date_sub("cycle_date", 1).alias("cycle_date"), "rest"
    ).agg(F.max("bad_rows").alias("next_bad_rows"))
    count_delta = F.col("next_bad_rows") - F.col("bad_rows")
    trend = first_matching_label(
        {"worse": count_delta > 0, "better": count_delta < 0}, "same"
    )
    resolved_rows = parsed_rows.filter(F.col("status") == RESOLVED)
    return lookup(
        resolved_rows, next_day_counts, [*CHECK_DAY_KEY, "rest"], "inner"
    ).select("id", "cycle_date", "bad_rows", "next_bad_rows", trend.alias("trend"))


def detect_count_spikes(
    ledger: DataFrame, lookback_days: int = 28, min_history: int = 5, factor: float = 3
) -> DataFrame:
    """Return days on which a check's bad row count exceeds `factor` times its rolling median."""
    lookback_window = (
        Window.partitionBy("failure_message")
        .orderBy(F.unix_date("cycle_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        sum_daily_bad_rows(ledger)
        .drop("reports")
        .withColumn("baseline", F.percentile("bad_rows", 0.5).over(lookback_window))
        .withColumn("history_days", F.count("*").over(lookback_window))
        .filter(F.col("history_days") >= min_history)
        .filter(F.col("bad_rows") > factor * F.col("baseline"))
    )
