"""Jobs that load and repair a stored target table.

Each job changes the target in one atomic write, so an interrupted job leaves it unchanged. Updates
and deletes rewrite only the files containing the affected keys. Rejected rows are never dropped
silently: they are written to a quarantine table with their rejection reasons.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.operators import changes as change_log
from crossfoot.operators import repair
from crossfoot.operators.compare import TablePair, find_missing_rows
from crossfoot.operators.constraints import (
    Constraint,
    count_violations,
    find_violations,
    get_rejected_rows,
)
from crossfoot.operators.ledger import get_max_id
from crossfoot.operators.rekey import find_excess_duplicates
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.scratch import materialize, materialize_parquet
from crossfoot.sources.stored import StoredTable, collect_distinct_dates, is_in_dates


class Target:
    """A workspace's copy of a source table, with a quarantine table for its latest load."""

    def __init__(
        self, workspace: Workspace, name: str, spec: repair.TargetSpec
    ) -> None:
        self.spec = spec
        self.table = workspace.table(name)
        self.quarantine = workspace.table(f"{name}_quarantine")

    def create_empty(self) -> None:
        """Create an empty table if it does not exist."""
        self.table.create_empty(self.spec.schema)

    def append_all(self, source: DataFrame, run_time: dt.datetime) -> int:
        """Append all valid source rows with new surrogate keys, and return the previous maximum key.

        Not idempotent: rows are not matched against the target, so a rerun creates duplicates.
        """
        max_key = get_max_id(self.table.read(), self.spec.key)
        self.quarantine.overwrite(
            get_rejected_rows(source, self.spec.value_constraints)
        )
        self.table.append(
            repair.assign_surrogate_keys(source, self.spec, max_key, run_time)
        )
        return max_key

    def restore_missing(self, source: DataFrame, run_time: dt.datetime) -> DataFrame:
        """Insert and return the rows missing from the target, preserving their source keys."""
        missing = materialize_parquet(
            find_missing_rows(self.spec.pair(source, self.table.read()))
        )
        self.quarantine.overwrite(
            get_rejected_rows(missing, self.spec.keyed_constraints)
        )
        restored = repair.get_latest_valid_rows(missing, self.spec, run_time)
        self.table.append(restored)
        return restored

    def sync(self, source: DataFrame, run_time: dt.datetime) -> DataFrame:
        """Synchronize the target with the source, and return the applied actions."""
        self.quarantine.overwrite(
            get_rejected_rows(source, self.spec.keyed_constraints)
        )
        return self._apply(
            repair.compute_sync_actions(source, self.table.read(), self.spec, run_time)
        )

    def rebuild(self, source: DataFrame, run_time: dt.datetime) -> None:
        """Overwrite the target with the latest valid row for each source key.

        Use this to repair a target whose keys do not match the source's, such as after `append_all`.
        """
        self.quarantine.overwrite(
            get_rejected_rows(source, self.spec.keyed_constraints)
        )
        self.table.overwrite(
            repair.get_latest_valid_rows(source, self.spec, run_time).sort(
                self.spec.key
            )
        )

    def merge_changes(self, changes: DataFrame, run_time: dt.datetime) -> DataFrame:
        """Merge a change log batch into the target, and return the applied actions."""
        self.quarantine.overwrite(change_log.invalid_changes(changes, self.spec))
        actions = change_log.derive_merge_actions(
            changes, self.table.read(), self.spec, run_time
        )
        return self._apply(actions)

    def remove_surplus(self, source: DataFrame) -> DataFrame:
        """Delete the duplicates left by repeated `append_all` loads, and return their keys."""
        target_rows = self.table.read()
        key = self.spec.key
        pair = TablePair(
            source, target_rows, [key], [*self.spec.values, self.spec.stamp]
        )
        duplicates = materialize_parquet(find_excess_duplicates(pair))
        if not duplicates.isEmpty():
            self._replace(duplicates, target_rows.limit(0))
        return duplicates

    def _apply(self, actions: DataFrame) -> DataFrame:
        actions = materialize_parquet(actions)
        action = F.col("action")
        if not actions.isEmpty():
            upserts = actions.filter(action != repair.DELETE).select(*self.spec.columns)
            self._replace(
                actions.filter(action != repair.INSERT), upserts.sort(self.spec.key)
            )
        return actions

    def _replace(self, removed: DataFrame, added: DataFrame) -> None:
        self.table.replace_keys(removed.select(self.spec.key), added)
        self.table.compact()


@dataclass(frozen=True)
class LoadValidationResult:
    """Whether a load passed validation, and the violation count per constraint."""

    accepted: bool
    breaches: DataFrame


def initialize_tables(
    workspace: Workspace, target: Target, source: DataFrame, run_time: dt.datetime
) -> None:
    """Create the ledger and target if missing, and run the initial load if the target is empty."""
    workspace.ledger.create_empty()
    target.create_empty()
    if target.table.read().isEmpty():
        target.append_all(source, run_time)


def validate_load(
    workspace: Workspace, df: DataFrame, key: str, constraints: Sequence[Constraint]
) -> LoadValidationResult:
    """Accept or reject a whole load, saving the results to `load_offenders` and `load_verdict`."""
    violations = workspace.save("load_offenders", find_violations(df, key, constraints))
    violation_counts = materialize(count_violations(violations, constraints))
    verdict = (
        F.when(F.bool_and("passed"), "accept").otherwise("refuse").alias("verdict")
    )
    saved_verdict = workspace.save("load_verdict", violation_counts.agg(verdict))
    return LoadValidationResult(
        saved_verdict.first().verdict == "accept", violation_counts
    )


def reload_differing_dates(
    target: StoredTable, source: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Overwrite the date partitions that differ from the source, and return a report of all dates."""
    date_column = target.date_column
    actions = materialize(
        repair.compute_date_actions(
            TablePair(source, target.read(), [], compare_columns), date_column
        )
    )
    if dates := collect_distinct_dates(
        actions.filter(F.col("action") != "kept"), date_column
    ):
        target.replace_dates(source.filter(is_in_dates(date_column, dates)), dates)
    row_counts = target.read().groupBy(F.col(date_column).alias("stored_date")).count()
    return actions.join(
        row_counts, F.col(date_column).eqNullSafe(F.col("stored_date")), "left"
    ).select(*actions.columns, F.coalesce("count", F.lit(0)).alias("rows_after"))
