"""Two-way diffs. Each unions both tables and aggregates once, so duplicate keys need no join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.logic import (
    all_of,
    first_matching_label,
    is_true,
    all_not_null,
)
from crossfoot.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from crossfoot.operators.compare import (
    TablePair,
    both_sides,
    side_counts,
    values_differ,
)


def align_by_key(pair: TablePair) -> DataFrame:
    """Return one row per key in either table, with each side's row count and values.

    Duplicate keys are allowed, but a side's values may then come from different rows.
    """
    value_aggs = [
        F.first(F.when(side_filter, F.col(name)), ignorenulls=True).alias(
            f"{side}_{name}"
        )
        for side, side_filter in _side_filters().items()
        for name in pair.columns
    ]
    return (
        pair.stacked(pair.content).groupBy(*pair.keys).agg(*side_counts(), *value_aggs)
    )


def two_way_diff(pair: TablePair) -> DataFrame:
    """Return every key with a discrepancy between source and target, labelled with its `kind`."""
    source_count, target_count = both_sides("rows")
    diff_kinds = {
        "null_key": ~all_not_null(pair.keys),
        "target_only": source_count == 0,
        "source_repeated": source_count > 1,
        "source_only": target_count == 0,
        "target_repeated": target_count > 1,
        "changed": values_differ(pair.columns, null_safe=True),
    }
    changed_names = [
        F.when(values_differ([name], null_safe=True), name) for name in pair.columns
    ]
    changed_columns = F.concat_ws(",", *changed_names)
    return (
        align_by_key(pair)
        .withColumn("kind", first_matching_label(diff_kinds))
        .filter(F.col("kind").isNotNull())
        .withColumn(
            "changed_columns", F.when(F.col("kind") == "changed", changed_columns)
        )
        .select(*pair.keys, "kind", "source_rows", "changed_columns")
    )


def find_key_discrepancies(
    pair: TablePair, tolerances: Mapping[str, Decimal] | None = None
) -> DataFrame:
    """Return keys that cannot be matched one-to-one (`problem`) or whose values differ (`cells`).

    Duplicate keys are allowed. Numeric differences within a column's tolerance are ignored.
    """
    source_count, target_count = both_sides("rows")
    problems = {
        "null_key": ~all_not_null(pair.keys),
        "repeated_key": (source_count > 1) | (target_count > 1),
        "source_only": target_count == 0,
        "target_only": source_count == 0,
    }
    cell_diffs = [
        _cell_if_different(name, (tolerances or {}).get(name)) for name in pair.columns
    ]
    return (
        align_by_key(pair)
        .withColumn("problem", first_matching_label(problems))
        .withColumn(
            "cells", F.when(F.isnull("problem"), F.array_compact(F.array(*cell_diffs)))
        )
        .filter(F.col("problem").isNotNull() | F.coalesce(*cell_diffs).isNotNull())
        .select(*pair.keys, "source_rows", "target_rows", "problem", "cells")
    )


def get_differing_cells(discrepancies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode `find_key_discrepancies` output by differing column, with both values as strings."""
    return discrepancies_df.select(*keys, F.inline("cells"))


def unpaired_keys(discrepancies_df: DataFrame) -> DataFrame:
    """Return null, duplicate and one-sided keys from `find_key_discrepancies`, with row counts."""
    return discrepancies_df.filter(F.col("problem").isNotNull()).drop("cells")


def keyless_diff(pair: TablePair) -> DataFrame:
    """Return distinct rows whose counts differ between source and target. Nulls compare equal."""
    counts_df = pair.stacked(pair.content).groupBy(*pair.content).agg(*side_counts())
    return counts_df.filter(F.col("source_rows") != F.col("target_rows"))


def control_totals(
    pair: TablePair, group_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute each side's row count and exact monetary total per group, including null groups."""
    totals = [
        sum_money(F.when(side_filter, F.col(amount_col))).alias(f"{side}_amount")
        for side, side_filter in _side_filters().items()
    ]
    source_amount, target_amount = both_sides("amount")
    return (
        pair.stacked([*group_by, amount_col])
        .groupBy(*group_by)
        .agg(*side_counts(), *totals)
        .withColumn(
            "difference", (target_amount - source_amount).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("balanced", ~values_differ(["rows", "amount"]))
    )


def profile_columns(pair: TablePair) -> DataFrame:
    """Compute each column's null count, exact distinct count, min and max per side in one scan.

    Grouping sets first reduce every column to its distinct values, preserving its data type. The
    metrics are then computed from those values.
    """
    columns = pair.content
    grouped_column = first_matching_label(
        {name: F.grouping(name) == 0 for name in columns}
    )
    counts_df = (
        pair.stacked(columns)
        .groupingSets([[name] for name in columns], *columns)
        .agg(grouped_column.alias("column_name"), *side_counts())
    )
    side_aggs = {
        side: _profile_aggregates(columns, F.col(f"{side}_rows"))
        for side in _side_filters()
    }
    aggs = {
        f"{side}_{metric}": side_aggs[side][metric]
        for metric in side_aggs["source"]
        for side in side_aggs
    }
    profile_df = counts_df.groupBy("column_name").agg(
        *[v.alias(name) for name, v in aggs.items()]
    )
    # Return a row for every column even when both tables are empty.
    names_df = pair.source.sparkSession.range(1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )
    return (
        names_df.join(profile_df, "column_name", "left")
        .fillna(0)
        .withColumn("agrees", ~values_differ(list(side_aggs["source"]), null_safe=True))
    )


def _profile_aggregates(columns: Sequence[str], row_count: Column) -> dict[str, Column]:
    """Build aggregates over distinct values. Each input row has at most one non-null column."""
    is_null = all_of(F.isnull(name) for name in columns)
    side_values = [F.when(row_count > 0, F.col(name)) for name in columns]
    return {
        "nulls": F.sum(F.when(is_null, row_count)),
        "distinct": F.count_if(~is_null & (row_count > 0)),
        "min": F.coalesce(*[F.min(value).cast("string") for value in side_values]),
        "max": F.coalesce(*[F.max(value).cast("string") for value in side_values]),
    }


def _cell_if_different(name: str, tolerance: Decimal | None) -> Column:
    source, target = both_sides(name)
    differs = ~source.eqNullSafe(target)
    if tolerance is not None:
        differs &= ~is_true(F.abs(source - target) <= F.lit(tolerance))
    cell_diff = F.struct(
        F.lit(name).alias("column_name"),
        source.cast("string").alias("source_value"),
        target.cast("string").alias("target_value"),
    )
    return F.when(differs, cell_diff)


def _side_filters() -> dict[str, Column]:
    return {"source": F.col("in_source"), "target": ~F.col("in_source")}
