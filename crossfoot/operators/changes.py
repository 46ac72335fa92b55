"""Operators for the source's change data capture (CDC) log.

Each change has `change_id`, `op`, the target's columns, `changed_at` and `applied_at`. A higher id
means a later change, and rows with the same id are duplicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.logic import all_of, first_matching_label, all_not_null
from crossfoot.functions.times import seconds_between, utc_date, utc_hour
from crossfoot.operators.compare import (
    TablePair,
    find_mismatched_rows,
    prefix_columns,
    join_source_to_target,
    values_differ,
)
from crossfoot.operators.constraints import violates_any, get_rejected_rows
from crossfoot.operators.joins import semi_join, last_per_key, lookup
from crossfoot.operators.repair import (
    DELETE,
    INSERT,
    UPDATE,
    TargetSpec,
    select_actions,
)
from crossfoot.sources.scratch import materialize, materialize_parquet

LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def is_delete() -> Column:
    """Return true for delete operations. Any other operation is a full-row upsert."""
    return F.col("op") == DELETE


def replication_lag() -> Column:
    """Return the lag in whole seconds: 0 if negative due to clock skew, null if not applied."""
    lag = seconds_between("changed_at", "applied_at")
    return F.when(lag < 0, 0).otherwise(lag)


def invalid_changes(changes_df: DataFrame, spec: TargetSpec) -> DataFrame:
    """Return changes that violate the target's value constraints, with their `reasons`."""
    return get_rejected_rows(changes_df.filter(~is_delete()), spec.value_constraints)


def get_latest_valid_changes(changes_df: DataFrame, spec: TargetSpec) -> DataFrame:
    """Return the latest valid change for each key."""
    valid_df = changes_df.filter(is_delete() | ~violates_any(spec.value_constraints))
    return last_per_key(valid_df, [spec.key], ["change_id"])


def derive_merge_actions(
    changes_df: DataFrame, target_df: DataFrame, spec: TargetSpec, run_time: dt.datetime
) -> DataFrame:
    """Reduce a batch of changes to the inserts, updates and deletes to apply to the target.

    A timestamp supplied by the change takes precedence. Otherwise only new and changed rows get
    `run_time`, so applying a batch is idempotent.
    """
    latest_df = get_latest_valid_changes(
        changes_df.select("change_id", "op", *spec.columns), spec
    )
    compare_cols = [*spec.values, spec.stamp]
    is_new = F.col("is_missing")
    timestamp = F.coalesce(
        f"source_{spec.stamp}",
        F.when(is_new | values_differ(spec.values, null_safe=True), F.lit(run_time)),
        f"target_{spec.stamp}",
    )
    actions = {
        DELETE: is_delete(),
        INSERT: is_new,
        UPDATE: values_differ(compare_cols, null_safe=True),
    }
    pair = TablePair(latest_df, target_df, [spec.key], compare_cols, unique_source=True)
    joined_df = (
        join_source_to_target(pair, carry=["op"])
        .filter(~(is_delete() & is_new))
        .withColumn(f"source_{spec.stamp}", timestamp)
        .withColumn("action", first_matching_label(actions))
    )
    return select_actions(joined_df, spec)


def verify_changes(
    changes_df: DataFrame, target_df: DataFrame, spec: TargetSpec
) -> DataFrame:
    """Check whether the target reflects the latest change for each changed key."""
    projected_df = changes_df.select(spec.key, "change_id", "op", *spec.values)
    latest_df = last_per_key(projected_df, [spec.key], ["change_id"])
    verdicts = {
        "not_deleted": is_delete() & ~F.col("is_missing"),
        "missing": ~is_delete() & F.col("is_missing"),
        "differs": values_differ(spec.values),
    }
    # A small batch can be broadcast for this semi-join, which avoids shuffling the whole target.
    matched_df = target_df.join(latest_df, spec.key, "semi")
    pair = TablePair(latest_df, matched_df, [spec.key], spec.values, unique_source=True)
    return join_source_to_target(pair, carry=["change_id", "op"]).select(
        spec.key,
        "change_id",
        first_matching_label(verdicts, "in_sync").alias("verdict"),
    )


def diagnose_bad_rows(pair: TablePair, changes_df: DataFrame) -> DataFrame:
    """Identify the replication stage that failed for each missing or mismatched source row.

    `target_change_id` is the latest change whose values match the target row, if any.
    """
    keys = list(pair.keys)
    mismatched_df = materialize_parquet(
        find_mismatched_rows(pair).filter(all_not_null(keys))
    )
    log_df = changes_df.select(*pair.content, "change_id", "op", "applied_at")
    log_df = materialize(semi_join(log_df, mismatched_df, keys))
    versions_df = (
        log_df.filter(~is_delete())
        .groupBy(*keys, *prefix_columns("target", pair.columns))
        .agg(F.max("change_id").alias("target_change_id"))
    )
    join_cols = keys + [f"target_{name}" for name in pair.columns]
    matched_df = versions_df.join(
        mismatched_df.select(*join_cols).distinct(), join_cols, "semi"
    )
    latest_df = last_per_key(log_df, keys, ["change_id"]).join(
        matched_df.select(*keys, "target_change_id"), keys, "left"
    )
    is_captured = all_of(
        F.col(name).eqNullSafe(F.col(f"source_{name}")) for name in pair.columns
    )
    causes = {
        "no_changes": F.isnull("change_id"),
        "not_captured": is_delete() | ~is_captured,
        "not_applied": F.isnull("applied_at"),
    }
    return lookup(mismatched_df, latest_df, keys).select(
        *keys,
        first_matching_label(causes, "altered_in_target").alias("cause"),
        F.col("change_id").alias("latest_change_id"),
        "target_change_id",
    )


def daily_lag_quantiles(changes_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute lag percentiles of applied changes per UTC day, with rank error <= 1/accuracy."""
    lag_df = changes_df.filter(F.col("applied_at").isNotNull()).select(
        "change_id",
        utc_date("changed_at").alias("change_date"),
        replication_lag().alias("lag"),
    )
    quantiles = F.percentile_approx("lag", list(LAG_QUANTILES.values()), accuracy)
    return (
        lag_df.distinct()
        .groupBy("change_date")
        .agg(
            F.count("*").alias("changes"),
            *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
            F.max("lag").alias("max_lag"),
        )
    )


def hourly_lag(
    df: DataFrame, slow_seconds: int = 300, alert_percent: int = 10
) -> DataFrame:
    """Count slow and unapplied changes per UTC hour. Also supports streaming DataFrames.

    As in the daily checks, a single slow or unapplied change does not trigger an `alert`.
    """
    lag_df = df.select(
        "change_id",
        utc_hour("changed_at").alias("hour_start"),
        replication_lag().alias("lag"),
    )
    num_late = F.col("unapplied") + F.col("slow")
    return (
        lag_df.dropDuplicates(["change_id"])
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.isnull("lag")).alias("unapplied"),
            F.count_if(F.col("lag") > slow_seconds).alias("slow"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .withColumn(
            "alert",
            (num_late > 1) & (num_late * 100 > F.col("changes") * alert_percent),
        )
    )
