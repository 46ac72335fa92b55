"""Compute the changes needed to sync a target table with its source."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.logic import first_matching_label
from crossfoot.operators.checksums import compare_fingerprints, compute_fingerprints
from crossfoot.operators.compare import TablePair, prefix_columns, values_differ
from crossfoot.operators.constraints import (
    Constraint,
    get_valid_rows,
    violates_any,
    unsigned_key,
)
from crossfoot.operators.joins import last_per_key
from crossfoot.operators.numbering import add_row_numbers

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class TargetSpec:
    """Target table definition: unsigned integer key, value columns and last-modified timestamp."""

    schema: str
    key: str
    values: tuple[str, ...]
    stamp: str
    value_constraints: tuple[Constraint, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The key, value and timestamp column names."""
        return [self.key, *self.values, self.stamp]

    @property
    def keyed_constraints(self) -> tuple[Constraint, ...]:
        """The constraints a row must satisfy to be loaded with its source key."""
        return (*unsigned_key(self.key), *self.value_constraints)

    def pair(self, source: DataFrame, target: DataFrame) -> TablePair:
        """Build a `TablePair` that compares the source and target value columns by key."""
        return TablePair(source, target, [self.key], self.values)


def fill_missing_timestamps(
    rows: DataFrame, spec: TargetSpec, run_time: dt.datetime
) -> DataFrame:
    """Replace null timestamps with `run_time`."""
    return rows.withColumn(spec.stamp, F.coalesce(spec.stamp, F.lit(run_time)))


def assign_surrogate_keys(
    source: DataFrame, spec: TargetSpec, key_offset: int, run_time: dt.datetime
) -> DataFrame:
    """Assign new consecutive keys to all valid rows, including duplicates, in source key order."""
    valid_rows = fill_missing_timestamps(
        get_valid_rows(source, spec.value_constraints), spec, run_time
    )
    order_by = [F.asc_nulls_last(spec.key), *spec.values, spec.stamp]
    return add_row_numbers(
        valid_rows.select(*spec.columns), order_by, spec.key, key_offset
    )


def get_latest_valid_rows(
    source: DataFrame, spec: TargetSpec, run_time: dt.datetime
) -> DataFrame:
    """Return the latest valid row for each key, breaking ties by the greatest values."""
    valid_rows = get_valid_rows(source, spec.keyed_constraints).select(*spec.columns)
    return fill_missing_timestamps(
        last_per_key(valid_rows, [spec.key], [spec.stamp, *spec.values]), spec, run_time
    )


def compute_sync_actions(
    source: DataFrame, target: DataFrame, spec: TargetSpec, run_time: dt.datetime
) -> DataFrame:
    """Compute the minimal inserts, updates and deletes to sync target values with the source.

    Keys are skipped if all their source rows are invalid or if only the timestamp differs.
    """
    candidate = F.when(
        ~violates_any(spec.keyed_constraints), F.struct(spec.stamp, *spec.values)
    )
    non_key_columns = [*spec.values, spec.stamp]
    latest_source = (
        source.groupBy(spec.key)
        .agg(F.max(candidate).alias("chosen"))
        .select(spec.key, F.col("chosen").isNotNull().alias("loadable"), "chosen.*")
    )
    latest_source = fill_missing_timestamps(latest_source, spec, run_time)
    latest_source = latest_source.select(
        spec.key, "loadable", *prefix_columns("source", non_key_columns)
    )
    action_conditions = {
        DELETE: F.isnull("loadable"),
        INSERT: F.col("loadable") & F.isnull("stored"),
        UPDATE: F.col("loadable") & values_differ(spec.values, null_safe=True),
    }
    current_target = target.select(
        spec.key,
        F.lit(True).alias("stored"),
        *prefix_columns("target", non_key_columns),
    )
    joined = latest_source.join(current_target, spec.key, "full")
    return select_actions(
        joined.withColumn("action", first_matching_label(action_conditions)), spec
    )


def select_actions(joined: DataFrame, spec: TargetSpec) -> DataFrame:
    """Select rows with an `action`, using target values for deletes and source values otherwise."""
    is_delete = F.col("action") == DELETE
    values = [
        F.when(is_delete, F.col(f"target_{name}"))
        .otherwise(F.col(f"source_{name}"))
        .alias(name)
        for name in (*spec.values, spec.stamp)
    ]
    return joined.filter(F.col("action").isNotNull()).select(
        spec.key, "action", *values
    )


def compute_date_actions(pair: TablePair, date_column: str) -> DataFrame:
    """Classify each date in either table as kept, dropped or reloaded.

    `rows_before` is the target's existing row count for the date. Dates are compared by checksum
    to avoid shuffling individual rows. Both sides may contain duplicate keys.
    """
    fingerprints = pair.on_both(
        lambda rows: compute_fingerprints(rows, date_column, pair.content)
    )
    action_conditions = {"kept": F.col("agrees"), "dropped": F.col("source_rows") == 0}
    return compare_fingerprints(
        fingerprints.source, fingerprints.target, date_column
    ).select(
        date_column,
        first_matching_label(action_conditions, "reloaded").alias("action"),
        F.col("target_rows").alias("rows_before"),
    )
