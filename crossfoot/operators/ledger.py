"""Daily operations on the failure ledger: one row per failed check and day, not per bad record."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.text import has_text
from crossfoot.operators.constraints import Constraint, key_at_most, max_length
from crossfoot.operators.joins import with_exists_flag

UNRESOLVED = "Unresolved"
RESOLVED = "Resolved"

# Columns that identify a failure. The details include the count, so a changed count is a new
# failure; match on the message alone to track a check instead.
FAILURE_KEY = ("failure_message", "failure_details")

CHECK_DAY_KEY = ("failure_message", "cycle_date")

# Column constraints of the ledger's database table.
LEDGER_CONSTRAINTS = (
    Constraint("key_null", "id IS NULL"),
    key_at_most("id", 2_147_483_647),
    max_length("failure_message", 255),
    Constraint("failure_details_length", "octet_length(failure_details) > 65535"),
    max_length("status", 50),
    max_length("ticket", 50),
)

_LEADING_COUNT_PATTERN = r"^([0-9]{1,12}) "


def reported_count() -> Column:
    """Extract the leading bad row count from the failure details, or null if there is none."""
    return F.regexp_extract("failure_details", _LEADING_COUNT_PATTERN, 1).try_cast(
        "long"
    )


def text_after_count() -> Column:
    """Return the failure details with the leading count removed."""
    return F.regexp_replace("failure_details", _LEADING_COUNT_PATTERN, "")


def is_open() -> Column:
    """Return true for rows whose status is exactly Unresolved."""
    return F.col("status") == UNRESOLVED


def has_message_and_details() -> Column:
    """Return true for rows that have both the message and details needed for a ticket."""
    return has_text("failure_message") & has_text("failure_details")


def filter_cycle(ledger: DataFrame, cycle_date: dt.date) -> DataFrame:
    """Return rows for the given cycle, regardless of status."""
    return ledger.filter(F.col("cycle_date") == cycle_date)


def exclude_cycle(ledger: DataFrame, cycle_date: dt.date) -> DataFrame:
    """Return rows outside the given cycle, including those with a null cycle date."""
    return ledger.filter(~F.col("cycle_date").eqNullSafe(cycle_date))


def get_open_failures(ledger: DataFrame, cycle_date: dt.date) -> DataFrame:
    """Return unresolved rows for the given cycle."""
    return filter_cycle(ledger, cycle_date).filter(is_open())


def get_max_id(rows: DataFrame, column: str = "id") -> int:
    """Return the highest ID in use, or 0 if there is none, as the offset for generated keys."""
    return rows.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def build_ledger_entries(
    failures: DataFrame, id_offset: int, run_time: dt.datetime
) -> DataFrame:
    """Build ledger rows from failures with a 1-based `position`, defaulting missing columns."""
    null_string = F.lit(None).cast("string")
    defaults = {
        "failure_message": null_string,
        "failure_details": null_string,
        "cycle_date": F.lit(None).cast("date"),
        "status": F.lit(UNRESOLVED),
        "created_at": F.lit(run_time),
        "ticket": null_string,
    }
    columns = {"id": F.col("position").cast("long") + id_offset, **defaults}
    overrides = {name: F.col(name) for name in defaults if name in failures.columns}
    return failures.select(
        *[value.alias(name) for name, value in (columns | overrides).items()]
    )


def flag_recurring(
    rows: DataFrame, later_rows: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a flag indicating whether `later_rows` has a matching row on the next day."""
    shifted_rows = later_rows.withColumn("cycle_date", F.date_sub("cycle_date", 1))
    return with_exists_flag(rows, shifted_rows, ["cycle_date", *on], flag_column)


def resolve_cleared(
    rows: DataFrame, later_rows: DataFrame, match_on: Sequence[str] = FAILURE_KEY
) -> DataFrame:
    """Mark rows that do not recur the next day as Resolved and flag them as `cleared`.

    Null keys never match, matching ignores status on both sides, and rows are never reopened.
    """
    recurs = F.col("_recurs")
    return (
        flag_recurring(rows, later_rows, match_on, "_recurs")
        .withColumn("status", F.when(recurs, F.col("status")).otherwise(RESOLVED))
        .withColumn("cleared", ~recurs)
        .drop("_recurs")
    )


def update_column_by_id(
    ledger: DataFrame, updates: DataFrame, column: str
) -> DataFrame:
    """Return the ledger with `column` replaced by non-null values from `updates`, joined on `id`."""
    joined = ledger.join(
        updates.select("id", F.col(column).alias("_value")), "id", "left"
    )
    return joined.withColumn(column, F.coalesce("_value", column)).drop("_value")
