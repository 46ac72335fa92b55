"""Sharding that preserves the source distribution, using proportional stratified interleaving.

The rows of each source are shuffled and spaced evenly between 0 and 1. Sorting all rows by that
fraction interleaves the sources proportionally, so any contiguous range is representative.

Both ranking steps bucket their sort key into slices. Rows are numbered within a slice and offset by
the row count of the preceding slices, so even a heavily skewed source is ranked in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.operators.joins import HOT_KEY_ROWS, with_exists_flag
from crossfoot.sources.scratch import materialize_parquet

NUM_SLICES = 4096


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    strata_cols: Sequence[str] = ("source",),
    key_cols: Sequence[str] = ("doc_id",),
    slices: int = NUM_SLICES,
) -> DataFrame:
    """Add or replace the zero-based `shard` and `slot` (position within the shard) columns.

    Shard row counts differ by at most one. The result depends only on `seed`, `key_cols` and
    `strata_cols`, not on partitioning or `slices`. A null source is its own stratum, and text is
    not inspected. Rows with duplicate or null keys, including duplicate rows, each get a distinct
    slot, in unspecified relative order. Keys with at least `HOT_KEY_ROWS` rows are shuffled by
    input position instead, which does depend on partitioning. Empty input gives empty output.

    All columns are shuffled twice, so drop wide columns first if only the assignment is needed.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.struct(*strata_cols).alias("stratum"),
        F.struct(*key_cols).alias("key"),
        _seeded_uniform(seed, "order", key_cols).alias("draw"),
        # Without a per-stratum phase offset, rows from small sources would cluster mid-corpus.
        _seeded_uniform(seed, "phase", strata_cols).alias("phase"),
    )
    shuffled = _add_rank(
        _salt_hot_keys(keyed, seed), ["stratum"], "draw", ["key"], slices
    )
    fraction = (F.col("rank") + F.col("phase")) / F.col("total")
    with_fraction = shuffled.select("row", "stratum", fraction.alias("fraction"))
    interleaved = _add_rank(with_fraction, [], "fraction", ["stratum"], slices)

    sharded = interleaved.withColumn(
        "shard", F.expr(f"rank * {num_shards:d} div total")
    )
    slot = F.expr(f"rank - (shard * total + {num_shards - 1:d}) div {num_shards:d}")
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return sharded.select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new path, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _salt_hot_keys(df: DataFrame, seed: int) -> DataFrame:
    """Salt hot keys with a per-row `draw` to spread their rows across slices and shards.

    Salted values can change when a task is retried, so they are materialized before ranking.
    """
    hot_keys = df.groupBy("draw").count().filter(F.col("count") >= HOT_KEY_ROWS)
    if hot_keys.isEmpty():
        return df
    salted_draw = _seeded_uniform(seed, "repeat", [F.monotonically_increasing_id()])
    draw = F.when(F.col("in_crowd"), salted_draw).otherwise(F.col("draw"))
    flagged = with_exists_flag(df, materialize_parquet(hot_keys), ["draw"], "in_crowd")
    return materialize_parquet(flagged.withColumn("draw", draw).drop("in_crowd"))


def _seeded_uniform(seed: int, namespace: str, cols: Sequence[Column | str]) -> Column:
    """Hash `cols` to a deterministic, uniformly distributed value in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{namespace} {seed}"), *cols), 11)
        / 2.0**53
    )


def _add_rank(
    df: DataFrame,
    group_cols: list[str],
    sort_col: str,
    tiebreakers: list[str],
    slices: int,
) -> DataFrame:
    """Add a zero-based `rank` by `sort_col` (uniform in [0, 1)) and each group's `total` rows."""
    sliced = df.withColumn("slice", F.floor(F.col(sort_col) * slices))
    slice_keys = [*group_cols, "slice"]
    # These windows run on aggregated counts, with one row per slice of a group.
    running_window = Window.partitionBy(*group_cols).orderBy("slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .count()
        .select(
            *slice_keys,
            (F.sum("count").over(running_window) - F.col("count")).alias("before"),
            F.sum("count").over(full_window).alias("total"),
        )
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(*slice_keys).orderBy(sort_col, *tiebreakers)
        )
        - 1
    )
    ranked = sliced.join(offsets, slice_keys).withColumn(
        "rank", F.col("before") + local_rank
    )
    return ranked.drop("slice", "before")
