"""Streaming jobs over the source's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.operators import changes as change_log
from crossfoot.operators.repair import TargetSpec
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.sorted_copy import SortedCopy
from crossfoot.streaming.job import UpsertTable, StreamJob, append_batch


def apply_changes(
    workspace: Workspace, changes: DataFrame, initial: DataFrame, spec: TargetSpec
) -> StreamJob:
    """Apply the change log to the `replica` table, starting from the `initial` snapshot.

    Deleted keys are retained as tombstones so that an older, late-arriving change cannot restore
    them. Changes that violate the target's constraints are quarantined in `invalid_changes`.
    """
    replica = UpsertTable(workspace.table("replica"), [spec.key], version=["change_id"])
    quarantine = workspace.table("invalid_changes")
    initial_metadata = {"change_id": F.lit(None).cast("long"), "deleted": F.lit(False)}
    replica.create(initial.select(*spec.columns).withColumns(initial_metadata))

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(quarantine, change_log.invalid_changes(batch_df, spec), batch_id)
        timestamped_df = batch_df.withColumn(
            spec.stamp, F.coalesce(spec.stamp, "changed_at")
        )
        latest_df = change_log.get_latest_valid_changes(
            timestamped_df.select(*spec.columns, "change_id", "op"), spec
        )
        replica.upsert(
            latest_df.withColumn("deleted", change_log.is_delete()).drop("op"), batch_id
        )

    def read_result() -> DataFrame:
        return replica.read().filter(~F.col("deleted")).drop("deleted")

    return StreamJob(
        changes, on_batch, workspace.path("checkpoints/replica"), read_result
    )


def check_changes(
    workspace: Workspace, changes: DataFrame, target: DataFrame, spec: TargetSpec
) -> StreamJob:
    """Track in `change_verdicts` whether the target reflects each changed key's latest change.

    The target is snapshotted and sorted by key once. Each batch reads only its own key ranges.
    """
    verdicts = UpsertTable(
        workspace.table("change_verdicts"), [spec.key], version=["change_id"]
    )
    sorted_target = SortedCopy(target.select(spec.key, *spec.values), spec.key)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        verdicts.upsert(
            change_log.verify_changes(batch_df, sorted_target.around(batch_df), spec),
            batch_id,
        )

    checkpoint = workspace.path("checkpoints/change_verdicts")
    return StreamJob(changes, on_batch, checkpoint, verdicts.read)


def monitor_lag(workspace: Workspace, changes: DataFrame) -> StreamJob:
    """Track hourly replication lag and alerts in `lag_hours`; late changes update their hour."""
    lag_table = UpsertTable(workspace.table("lag_hours"), ["hour_start"])
    checkpoint = workspace.path("checkpoints/lag_hours")
    return StreamJob(
        change_log.hourly_lag(changes), lag_table.upsert, checkpoint, lag_table.read
    )
