"""Queries that find and classify differences between source and target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators import causes, changes, checksums, compare, diff, replay
from crossfoot.plans import audits
from crossfoot.plans.workspace import Workspace
from crossfoot.presets import ACTORS, FEE_TOLERANCES
from crossfoot.queries.context import CYCLE, Inputs
from crossfoot.queries.cycles import REPLAYED_CYCLES


def missing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actors missing from the target, as counted by the completeness check."""
    return compare.find_missing_rows(Inputs(spark, sf_dir).actors())


def mismatched_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actors that are missing or have mismatched names, as counted by the value check."""
    return compare.find_mismatched_rows(Inputs(spark, sf_dir).actors())


def mismatches_ignoring_case_and_accents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mismatches that remain under a case- and accent-insensitive comparison."""
    return causes.find_normalized_mismatches(Inputs(spark, sf_dir).actors())


def mismatch_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each name mismatch by likely cause, such as padding, case or truncation."""
    return causes.mismatch_causes(Inputs(spark, sf_dir).actors())


def two_way_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all differing keys, including target-only keys, duplicates and timestamp diffs."""
    return diff.two_way_diff(Inputs(spark, sf_dir).actors(with_stamp=True))


def missing_key_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group missing keys into ranges to distinguish dropped batches from individual rows."""
    return compare.missing_key_runs(Inputs(spark, sf_dir).actors())


def incremental_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile only the keys updated in the source or target since yesterday's run."""
    check = audits.IncrementalCheck(Workspace.scratch(spark))
    check.start_from(CYCLE.shifted(-1).run_time)
    return check.run(Inputs(spark, sf_dir).actors(), ACTORS.stamp, CYCLE)


def key_range_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare source and target checksums for each range of 100 keys."""
    return audits.compare_key_ranges(
        Workspace.scratch(spark), Inputs(spark, sf_dir).actors()
    )


def bisect_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mismatched key ranges, from the widest down to individual keys."""
    return checksums.bisect_differences(Inputs(spark, sf_dir).actors())


def composite_key_cell_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a cell-level diff of the fee lines, with a one-cent tolerance on amounts."""
    pair = Inputs(spark, sf_dir).fee_lines()
    return audits.compare_cells(Workspace.scratch(spark), pair, FEE_TOLERANCES)


def keyless_row_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fee lines whose source and target counts differ, for use without a reliable key."""
    return diff.keyless_diff(Inputs(spark, sf_dir).fee_lines())


def control_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether fee counts and sums balance for each work date and currency."""
    pair = Inputs(spark, sf_dir).fee_lines()
    return diff.control_totals(pair, ["work_date", "currency"], "amount")


def amount_error_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the target's amount errors from sign flips, decimal shifts and dropped cents."""
    return causes.amount_error_causes(
        Inputs(spark, sf_dir).fee_lines(), "amount", "currency"
    )


def column_profile_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, distinct values and ranges to find fee columns corrupted in the target."""
    return diff.profile_columns(Inputs(spark, sf_dir).fee_lines())


def bad_row_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the fee lines and amounts linked to bad actor rows, by production and currency."""
    inputs = Inputs(spark, sf_dir)
    group_by = ["production_id", "currency"]
    impact_df = causes.measure_bad_key_impact(
        inputs.actors(), inputs["fee_line"], group_by, "amount"
    )
    return impact_df.withColumnRenamed("affected_keys", "affected_actors")


def stale_row_diagnosis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each bad actor row's change as never captured, never applied or corrupted later."""
    inputs = Inputs(spark, sf_dir)
    return changes.diagnose_bad_rows(inputs.actors(), inputs["actor_changes"])


def bad_key_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count newly failing, still failing and recovered keys for each day of the last month."""
    changes_df = Inputs(spark, sf_dir)["actor_changes"]
    first_cycle = CYCLE.shifted(1 - REPLAYED_CYCLES)
    counts_df = replay.compute_replay_counts(
        changes_df, ACTORS, first_cycle, REPLAYED_CYCLES
    )
    return counts_df.select("cycle_date", "newly_bad", "still_bad", "healed")
