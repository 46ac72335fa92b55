"""Table constraints. Parquet does not enforce them, so data is validated before it is written."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.logic import any_of, is_true
from crossfoot.operators.joins import lookup
from crossfoot.sources.scratch import materialize, materialize_parquet

DUPLICATE_KEY = "key_repeated"


@dataclass(frozen=True)
class Constraint:
    """A row-level constraint. `breach` is a SQL predicate that is true for rows that violate it."""

    name: str
    breach: str


def not_null(column: str) -> Constraint:
    """Require the column to be non-null. Empty strings are allowed."""
    return Constraint(f"{column}_null", f"{column} IS NULL")


def max_length(column: str, limit: int) -> Constraint:
    """Require the string to have at most `limit` code points."""
    return Constraint(f"{column}_length", f"char_length({column}) > {limit}")


def unsigned_key(column: str) -> tuple[Constraint, Constraint]:
    """Require the key to be non-null and non-negative."""
    return Constraint("key_null", f"{column} IS NULL"), Constraint(
        "key_negative", f"{column} < 0"
    )


def key_at_most(column: str, limit: int) -> Constraint:
    """Require the key to fit in a column whose maximum value is `limit`."""
    return Constraint("key_too_large", f"{column} > {limit}")


def violates_any(constraints: Sequence[Constraint]) -> Column:
    """Return true if the row violates any constraint. The result is never null."""
    return any_of(is_true(F.expr(constraint.breach)) for constraint in constraints)


def get_valid_rows(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Return rows that satisfy every constraint."""
    return df.filter(~violates_any(constraints))


def get_rejected_rows(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Return invalid rows, with the names of the violated constraints in `reasons`."""
    names = [
        F.when(F.expr(constraint.breach), constraint.name) for constraint in constraints
    ]
    reasons = F.array_compact(F.array(*names))
    return df.filter(violates_any(constraints)).withColumn("reasons", reasons)


def find_violations(
    df: DataFrame, key: str, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return rejected rows, also flagging all but the first per non-null key as `key_repeated`."""
    dup_keys_df = materialize_parquet(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    # Exact duplicates can only be distinguished by a row id. Checkpoint to keep the ids stable.
    dup_df = lookup(df, dup_keys_df, [key], "semi")
    dup_df = materialize(dup_df.withColumn("_row_id", F.monotonically_increasing_id()))
    first_id = F.min_by("_row_id", F.struct(*df.columns, "_row_id")).alias("_first_id")
    dup_df = lookup(dup_df, dup_df.groupBy(key).agg(first_id), [key])

    unique_key = Constraint(DUPLICATE_KEY, "_row_id <> _first_id")
    rejected_dup_df = get_rejected_rows(dup_df, [unique_key, *constraints]).drop(
        "_row_id", "_first_id"
    )
    rejected_other_df = get_rejected_rows(
        lookup(df, dup_keys_df, [key], "anti"), constraints
    )
    return rejected_dup_df.unionByName(rejected_other_df)


def count_violations(
    violations_df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Count `find_violations` rows per constraint, including constraints with no violations."""
    names = [DUPLICATE_KEY, *[constraint.name for constraint in constraints]]
    counts = [
        F.count_if(F.array_contains("reasons", name)).alias(name) for name in names
    ]
    return (
        violations_df.agg(*counts)
        .unpivot([], names, "constraint_name", "bad_rows")
        .withColumn("passed", F.col("bad_rows") == 0)
    )
