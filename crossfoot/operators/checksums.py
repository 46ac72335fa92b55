"""Checksum-based table comparison that avoids shuffling matching rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.numbers import checksum, floor_div
from crossfoot.operators.compare import TablePair, prefix_columns, values_differ
from crossfoot.operators.joins import lookup
from crossfoot.sources.scratch import materialize, materialize_parquet


def compute_fingerprints(
    df: DataFrame, group_col: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Compute the row count (`rows`) and `checksum` for each group."""
    return df.groupBy(group_col).agg(
        F.count("*").alias("rows"), checksum(columns).cast("string").alias("checksum")
    )


def compute_range_fingerprints(
    df: DataFrame, key: str, columns: Sequence[str], width: int
) -> DataFrame:
    """Compute fingerprints per `range_no`, which is `key // width`, or null for null keys."""
    return compute_fingerprints(
        df, floor_div(F.col(key), width).alias("range_no"), [key, *columns]
    )


def compare_fingerprints(
    source_df: DataFrame, target_df: DataFrame, group_col: str
) -> DataFrame:
    """Join source and target fingerprints by group (null-safe) and flag matches in `agrees`."""
    fingerprint_cols = [group_col, "rows", "checksum"]
    joined_df = source_df.select(*prefix_columns("source", fingerprint_cols)).join(
        target_df.select(*prefix_columns("target", fingerprint_cols)),
        F.col(f"source_{group_col}").eqNullSafe(F.col(f"target_{group_col}")),
        "full",
    )
    return joined_df.select(
        F.coalesce(f"source_{group_col}", f"target_{group_col}").alias(group_col),
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        "source_checksum",
        "target_checksum",
        (~values_differ(["rows", "checksum"], null_safe=True)).alias("agrees"),
    )


def bisect_differences(
    pair: TablePair, fanout: int = 256, levels: int = 7
) -> DataFrame:
    """Find mismatched key ranges at each width from `fanout ** (levels - 1)` down to single keys.

    To avoid scanning both tables once per level, one scan fingerprints the narrowest ranges and
    rolls them up into the wider ones. A second scan compares individual keys, only within
    mismatched ranges. Both sides may have duplicate keys; null keys are ignored.
    """
    key = F.col(pair.key)
    pair = pair.on_both(lambda df: df.filter(key.isNotNull()))
    leaf_df = materialize(_compare_ranges(pair, fanout))

    widths = F.array(*[F.lit(fanout**level).cast("long") for level in range(1, levels)])
    start = F.col("range_start")
    ranges_df = (
        leaf_df.withColumn("range_width", F.explode(widths))
        .groupBy(
            "range_width",
            (start - F.pmod(start, F.col("range_width"))).alias("range_start"),
        )
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            F.bool_and("agrees").alias("agrees"),
        )
    )

    mismatched_df = materialize_parquet(
        leaf_df.filter(~F.col("agrees")).select("range_start")
    )

    def filter_to_mismatched_ranges(df: DataFrame) -> DataFrame:
        binned_df = df.withColumn("range_start", key - F.pmod(key, F.lit(fanout)))
        return lookup(binned_df, mismatched_df, ["range_start"], "semi")

    keys_df = _compare_ranges(pair.on_both(filter_to_mismatched_ranges), 1)
    return ranges_df.unionByName(keys_df).filter(~F.col("agrees")).drop("agrees")


def _compare_ranges(pair: TablePair, width: int) -> DataFrame:
    fingerprints = pair.on_both(
        lambda df: compute_range_fingerprints(df, pair.key, pair.columns, width)
    )
    return compare_fingerprints(
        fingerprints.source, fingerprints.target, "range_no"
    ).select(
        F.lit(width).cast("long").alias("range_width"),
        (F.col("range_no") * width).alias("range_start"),
        "source_rows",
        "target_rows",
        "agrees",
    )
