"""Reconstruct historical daily check results using only the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.cycle import Cycle
from crossfoot.functions.logic import any_of, is_true
from crossfoot.functions.numbers import floor_div
from crossfoot.functions.times import MICROS_PER_DAY
from crossfoot.operators.changes import is_delete
from crossfoot.operators.repair import TargetSpec


def compute_replay_counts(
    changes: DataFrame, spec: TargetSpec, first_cycle: Cycle, num_cycles: int
) -> DataFrame:
    """Count the `missing`, `bad`, `newly_bad`, `still_bad` and `healed` keys in each cycle.

    Daily snapshots are not rebuilt. A key's state is computed only for cycles in which it changed
    and stays valid until its next change, so the cost does not grow with the number of cycles.
    """
    is_bad, was_bad = F.col("bad"), F.col("was_bad")
    interval_counts = (
        _build_key_state_intervals(changes, spec, first_cycle, num_cycles)
        .groupBy("since", "until")
        .agg(
            F.count_if("missing").alias("missing"),
            F.count_if(is_bad).alias("bad"),
            F.count_if(is_bad & ~was_bad).alias("newly_bad"),
            F.count_if(~is_bad & was_bad).alias("healed"),
        )
        .withColumn("cycle", F.explode(F.sequence("since", "until")))
    )
    all_cycles = changes.sparkSession.range(num_cycles, numPartitions=1).toDF("cycle")
    is_interval_start = F.col("cycle") == F.col("since")
    return (
        interval_counts.unionByName(all_cycles, allowMissingColumns=True)
        .groupBy(
            F.date_add(F.lit(first_cycle.date), F.col("cycle").cast("int")).alias(
                "cycle_date"
            )
        )
        .agg(
            *[F.sum(name).alias(name) for name in ("missing", "bad")],
            *[
                F.sum(F.when(is_interval_start, F.col(name))).alias(name)
                for name in ("newly_bad", "healed")
            ],
        )
        .fillna(0)
        .withColumn("still_bad", is_bad - F.col("newly_bad"))
    )


def _build_key_state_intervals(
    changes: DataFrame, spec: TargetSpec, first_cycle: Cycle, num_cycles: int
) -> DataFrame:
    """Return each key's state between changes to either side, from cycle `since` through `until`."""
    effective_cycles = {
        "source": _first_cycle_at_or_after("changed_at", first_cycle),
        "target": _first_cycle_at_or_after("applied_at", first_cycle),
    }
    change = F.struct("change_id", (~is_delete()).alias("present"), *spec.values)
    changes_by_cycle = (
        changes.withColumn(
            "since", F.explode(F.array_distinct(F.array(*effective_cycles.values())))
        )
        .filter(F.col("since") < num_cycles)
        .groupBy(spec.key, "since")
        .agg(
            *[
                F.max(F.when(F.col("since") == cycle, change)).alias(side)
                for side, cycle in effective_cycles.items()
            ]
        )
    )
    # After the aggregation, even a hot key has at most one row per cycle.
    key_window = Window.partitionBy(spec.key).orderBy("since")
    in_source = is_true(F.col("source.present"))
    in_target = is_true(F.col("target.present"))
    has_mismatch = any_of(
        is_true(F.col("source")[name] != F.col("target")[name]) for name in spec.values
    )
    return (
        changes_by_cycle.withColumns(
            {side: F.max(side).over(key_window) for side in effective_cycles}
        )
        .withColumn("until", F.lead("since", default=num_cycles).over(key_window) - 1)
        .withColumn("missing", in_source & ~in_target)
        .withColumn("bad", in_source & (~in_target | has_mismatch))
        .withColumn("was_bad", F.lag("bad", default=False).over(key_window))
    )


def _first_cycle_at_or_after(timestamp_column: str, first_cycle: Cycle) -> Column:
    """Return the 0-based index of the first cycle run at or after a timestamp, preserving nulls."""
    micros_until_first_run = F.unix_micros(F.lit(first_cycle.run_time)) - F.unix_micros(
        timestamp_column
    )
    return F.when(micros_until_first_run >= 0, 0).otherwise(
        -floor_div(micros_until_first_run, MICROS_PER_DAY)
    )
