"""Consecutive row numbering without moving a table or large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.operators.joins import lookup
from crossfoot.session import get_shuffle_partitions
from crossfoot.sources.frames import create_small_df
from crossfoot.sources.scratch import materialize


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from `after + 1` in the given order, breaking ties arbitrarily.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    count of the preceding partitions. Range bounds are sampled, so the sorted rows are checkpointed
    first to keep them stable. Using the input partition ID as a tiebreaker also spreads large
    groups of equal rows across partitions.
    """
    sorted_rows = materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *order_by, "_origin"
        )
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, so this is small enough to collect and to broadcast.
    partition_stats = (
        sorted_rows.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = {}
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = after + 1 - min_row_id
        after += row_count
    offsets_df = create_small_df(
        rows.sparkSession,
        "_range int, _shift bigint",
        _range=[*offsets],
        _shift=[*offsets.values()],
    )
    return (
        sorted_rows.join(F.broadcast(offsets_df), "_range")
        .withColumn(output_column, F.col("_place") + F.col("_shift"))
        .drop("_range", "_place", "_shift")
    )


def rank_within_groups(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based `rank` within each group and `group_size`. Grouping keys must be non-null."""
    numbered = add_row_numbers(rows, [*group_by, *order_by], "rank")
    group_stats = numbered.groupBy(*group_by).agg(
        F.min("rank").alias("_first"), F.count("*").alias("group_size")
    )
    ranked = lookup(numbered, group_stats, group_by)
    return ranked.withColumn("rank", F.col("rank") - F.col("_first") + 1).drop("_first")
