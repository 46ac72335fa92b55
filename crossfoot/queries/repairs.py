"""Queries for target loads, repairs and post-repair cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.functions.logic import first_matching_label
from crossfoot.operators import rekey
from crossfoot.operators.repair import INSERT, UPDATE
from crossfoot.plans import loads
from crossfoot.plans.workspace import Workspace
from crossfoot.presets import ACTORS, STRICT_ACTOR_CONSTRAINTS
from crossfoot.queries.context import CYCLE, Inputs


def load_constraint_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the actor rows that violate each target constraint."""
    source_df = Inputs(spark, sf_dir)["actor"]
    validation = loads.validate_load(
        Workspace.scratch(spark), source_df, ACTORS.key, STRICT_ACTOR_CONSTRAINTS
    )
    return validation.breaches


def setup_and_first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial load with surrogate keys and return the new target."""
    workspace = Workspace.scratch(spark)
    target = loads.Target(workspace, "sub_actor", ACTORS)
    loads.initialize_tables(
        workspace, target, Inputs(spark, sf_dir)["actor"], CYCLE.run_time
    )
    return target.table.read()


def repair_append_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append every source row with a new key and return the updated target."""
    inputs = Inputs(spark, sf_dir)
    target = inputs.target_copy()
    previous_max_key = target.append_all(inputs["actor"], CYCLE.run_time)
    return target.table.read().withColumn(
        "appended", F.col(ACTORS.key) > previous_max_key
    )


def repair_missing_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert missing rows with their source keys and return the updated target."""
    inputs = Inputs(spark, sf_dir)
    target = inputs.target_copy()
    restored_df = target.restore_missing(inputs["actor"], CYCLE.run_time)
    inserted_flags_df = restored_df.select(ACTORS.key, F.lit(True).alias("inserted"))
    return (
        target.table.read()
        .join(inserted_flags_df, ACTORS.key, "left")
        .fillna({"inserted": False})
    )


def sync_target_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the target with the source and return the applied inserts, updates and deletes."""
    inputs = Inputs(spark, sf_dir)
    return inputs.target_copy().sync(inputs["actor"], CYCLE.run_time)


def upsert_target_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change log into the target and return each resulting row with its merge action."""
    inputs = Inputs(spark, sf_dir)
    target = inputs.target_copy()
    actions_df = target.merge_changes(inputs["actor_changes"], CYCLE.run_time)
    label_conditions = {
        "inserted": F.col("action") == INSERT,
        "updated": F.col("action") == UPDATE,
    }
    merged_df = target.table.read().join(
        actions_df.select(ACTORS.key, "action"), ACTORS.key, "left"
    )
    return merged_df.withColumn(
        "action", first_matching_label(label_conditions, "unchanged")
    )


def reload_differing_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the work dates on which the target fee lines differ from the source.

    Return each date's action (kept, reloaded or dropped) and row counts.
    """
    pair = Inputs(spark, sf_dir).fee_lines()
    target_table = Workspace.scratch(spark).table(
        "sub_fee_line", date_column="work_date"
    )
    target_table.create(pair.target)
    return loads.reload_differing_dates(target_table, pair.source, pair.content)


def undo_repeated_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete excess duplicates from the target and map each deleted key to the retained key."""
    inputs = Inputs(spark, sf_dir)
    return inputs.target_copy().remove_surplus(inputs["actor"])


def rekey_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map source keys to the target keys assigned to the same rows during a load."""
    return rekey.build_key_crosswalk(Inputs(spark, sf_dir).actors(with_stamp=True))


def fuzzy_orphan_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match missing actors to target-only rows that are likely spelling variants."""
    return rekey.fuzzy_match_missing_rows(Inputs(spark, sf_dir).actors())
