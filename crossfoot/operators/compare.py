"""Row-level comparison of a source table with its replicated target."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.logic import (
    any_of,
    first_matching_label,
    is_true,
    all_not_null,
)
from crossfoot.operators.joins import lookup
from crossfoot.operators.numbering import add_row_numbers
from crossfoot.sources.scratch import materialize_parquet


@dataclass
class TablePair:
    """Source and target tables, their join keys, and the columns to compare.

    Source keys may be null or duplicated. Set `unique_source` when they are neither, to skip hot
    key detection. The target must have one row per key unless an operator allows duplicates.
    """

    source: DataFrame
    target: DataFrame
    keys: Sequence[str]
    columns: Sequence[str] = ()
    unique_source: bool = False

    def __post_init__(self) -> None:
        """Widen columns whose types differ, such as int and bigint, so that their hashes match."""
        source_types = dict(self.source.dtypes)
        target_types = dict(self.target.dtypes)
        cast_cols = [
            c for c in self.content if source_types.get(c) != target_types.get(c)
        ]
        if cast_cols:
            dtypes = (
                self.source.select(*cast_cols)
                .union(self.target.select(*cast_cols))
                .dtypes
            )
            cast_exprs = {name: F.col(name).cast(dtype) for name, dtype in dtypes}
            self.source = self.source.withColumns(cast_exprs)
            self.target = self.target.withColumns(cast_exprs)

    @property
    def key(self) -> str:
        """The key column, for operators that do not support composite keys."""
        if len(self.keys) != 1:
            raise ValueError(f"expected one key column, got {list(self.keys)}")
        return self.keys[0]

    @property
    def content(self) -> list[str]:
        """The key columns followed by the compared columns."""
        return [*self.keys, *self.columns]

    def on_both(self, transform: Callable[[DataFrame], DataFrame]) -> TablePair:
        """Return a new pair with `transform` applied to both the source and the target."""
        return replace(
            self, source=transform(self.source), target=transform(self.target)
        )

    def collated(self, collation: str | None) -> TablePair:
        """Apply an optional collation, such as UNICODE_CI_AI, to the compared string columns."""
        if collation is None:
            return self
        string_cols = [
            name for name in self.columns if (name, "string") in self.source.dtypes
        ]
        collate_exprs = {name: F.collate(name, collation) for name in string_cols}
        return self.on_both(lambda df: df.withColumns(collate_exprs))

    def stacked(self, columns: Sequence[str]) -> DataFrame:
        """Union the source and target rows, adding an `in_source` flag."""
        source_df = self.source.select(*columns, F.lit(True).alias("in_source"))
        return source_df.unionByName(
            self.target.select(*columns, F.lit(False).alias("in_source"))
        )


def prefix_columns(side: str, columns: Sequence[str]) -> list[Column]:
    """Alias each column as `<side>_<name>`."""
    return [F.col(name).alias(f"{side}_{name}") for name in columns]


def both_sides(name: str) -> tuple[Column, Column]:
    """Return the `source_<name>` and `target_<name>` columns."""
    return F.col(f"source_{name}"), F.col(f"target_{name}")


def side_counts() -> list[Column]:
    """Return the `source_rows` and `target_rows` count aggregates for `TablePair.stacked` rows."""
    in_source = F.col("in_source")
    return [
        F.count_if(in_source).alias("source_rows"),
        F.count_if(~in_source).alias("target_rows"),
    ]


def values_differ(columns: Sequence[str], null_safe: bool = False) -> Column:
    """Return true if the sides differ in any column. Null vs. non-null counts if `null_safe`."""
    pairs = map(both_sides, columns)
    return any_of(
        ~left.eqNullSafe(right) if null_safe else is_true(left != right)
        for left, right in pairs
    )


def join_source_to_target(pair: TablePair, carry: Sequence[str] = ()) -> DataFrame:
    """Left join source to target, adding `is_missing` and keeping the source's `carry` columns."""
    source = pair.source.select(
        *pair.keys, *carry, *prefix_columns("source", pair.columns)
    )
    target = pair.target.select(
        *pair.keys,
        *prefix_columns("target", pair.columns),
        F.lit(False).alias("is_missing"),
    )
    keys = list(pair.keys)
    df = (
        source.join(target, keys, "left")
        if pair.unique_source
        else lookup(source, target, keys)
    )
    return df.withColumn("is_missing", F.isnull("is_missing"))


def find_missing_rows(pair: TablePair) -> DataFrame:
    """Return source rows whose key is not in the target. Null keys always count as missing."""
    return lookup(pair.source, pair.target.select(*pair.keys), pair.keys, "anti")


def find_orphan_rows(pair: TablePair) -> DataFrame:
    """Return target rows whose key is not in the source."""
    return pair.target.join(
        pair.source.select(*pair.keys).distinct(), list(pair.keys), "anti"
    )


def find_mismatched_rows(
    pair: TablePair,
    include_missing: bool = True,
    null_safe: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Return source rows that differ in or are missing from the target, with both sides' values."""
    df = join_source_to_target(pair.collated(collation))
    differs = values_differ(pair.columns, null_safe)
    return df.filter(F.when(F.col("is_missing"), include_missing).otherwise(differs))


def classify_keys(pair: TablePair) -> DataFrame:
    """Assign each non-null key a `verdict`: target_only, missing, differs (in any row) or equal."""
    in_source = F.col("in_source")

    def any_row_differs(name: str) -> Column:
        source = F.when(in_source, F.col(name))
        target = F.min(F.when(~in_source, F.col(name)))
        return (F.min(source) != target) | (F.max(source) != target)

    verdicts = {
        "target_only": ~F.bool_or(in_source),
        "missing": F.bool_and(in_source),
        "differs": any_of(map(any_row_differs, pair.columns)),
    }
    df = pair.stacked(pair.content).filter(all_not_null(pair.keys))
    return df.groupBy(*pair.keys).agg(
        first_matching_label(verdicts, "equal").alias("verdict")
    )


def classify_updated_keys(
    pair: TablePair, timestamp_col: str, since: dt.datetime
) -> DataFrame:
    """Classify keys that have a row on either side whose timestamp is null or after `since`.

    `touched` shows which sides have such a row. All rows of a key are compared, even older ones.
    """
    is_updated = F.col(timestamp_col).isNull() | (F.col(timestamp_col) > F.lit(since))
    side_conditions = {
        "source": F.bool_and("in_source"),
        "target": ~F.bool_or("in_source"),
    }
    updated_df = materialize_parquet(
        pair.stacked([*pair.keys, timestamp_col])
        .filter(all_not_null(pair.keys) & is_updated)
        .groupBy(*pair.keys)
        .agg(first_matching_label(side_conditions, "both").alias("touched"))
    )
    verdicts_df = classify_keys(
        pair.on_both(lambda df: lookup(df, updated_df, pair.keys, "semi"))
    )
    return verdicts_df.join(updated_df, list(pair.keys))


def missing_key_runs(pair: TablePair) -> DataFrame:
    """Find maximal ranges of missing keys that are adjacent in the source's key order.

    Uses the gaps-and-islands technique: the difference between a key's row number among all source
    keys and among the missing keys is constant within a range, so it serves as the grouping key.
    """
    key = pair.key
    source_keys_df = (
        pair.stacked([key])
        .filter(all_not_null([key]))
        .groupBy(key)
        .agg(*side_counts())
        .filter(F.col("source_rows") > 0)
    )
    missing_df = add_row_numbers(source_keys_df, [key], "among_all").filter(
        F.col("target_rows") == 0
    )
    return (
        add_row_numbers(missing_df, [key], "among_missing")
        .groupBy((F.col("among_all") - F.col("among_missing")).alias("run"))
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.count("*").alias("missing_keys"),
            F.sum("source_rows").alias("source_rows"),
        )
        .drop("run")
    )
