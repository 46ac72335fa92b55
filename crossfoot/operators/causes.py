"""Root cause classification and downstream impact analysis for mismatched rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.logic import all_of, any_of, first_matching_label, all_not_null
from crossfoot.functions.numbers import sum_money
from crossfoot.functions.text import strip_accents
from crossfoot.operators.compare import (
    TablePair,
    both_sides,
    find_mismatched_rows,
    values_differ,
)
from crossfoot.operators.diff import align_by_key
from crossfoot.operators.joins import with_exists_flag


def find_normalized_mismatches(pair: TablePair) -> DataFrame:
    """Like `find_mismatched_rows`, but ignore case, accents, Unicode form and trailing spaces."""
    mismatched_df = find_mismatched_rows(pair)
    normalized_differs = any_of(
        F.rtrim(F.lower(source)) != F.rtrim(F.lower(target))
        for source, target in (both_sides(f"bare_{name}") for name in pair.columns)
    )
    df = with_unaccented_text(mismatched_df, pair.columns)
    return df.filter(F.col("is_missing") | normalized_differs).select(
        *mismatched_df.columns
    )


def mismatch_causes(pair: TablePair) -> DataFrame:
    """Return rows whose text differs for the same key, with the first matching `cause`."""
    diff_df = find_mismatched_rows(pair, include_missing=False, null_safe=True).drop(
        "is_missing"
    )
    col_pairs = [both_sides(name) for name in pair.columns]
    unaccented_pairs = [both_sides(f"bare_{name}") for name in pair.columns]
    swapped = [
        (source, target)
        for (source, _), (_, target) in zip(col_pairs, reversed(col_pairs))
    ]
    causes = {
        "null_value": ~all_not_null(f"source_{name}" for name in pair.columns),
        "swapped": _all_equal(swapped),
        "spaces": _all_equal(col_pairs, F.trim),
        "case": _all_equal(col_pairs, F.lower),
        "accents": _all_equal(unaccented_pairs),
        "truncated": all_of(source.startswith(target) for source, target in col_pairs),
    }
    df = with_unaccented_text(diff_df, pair.columns)
    return df.select(
        *diff_df.columns, first_matching_label(causes, "other").alias("cause")
    )


def amount_error_causes(
    pair: TablePair, amount_col: str, currency_col: str
) -> DataFrame:
    """Count amount mismatches and sum their errors by source currency and `cause`.

    Only keys that occur once on each side are compared. Errors can cancel out, so `gross_error`
    is reported alongside the `net_error` that shows up in control totals.
    """
    source, target = both_sides(amount_col)
    error = target - source
    causes = {
        "null_value": error.isNull(),
        "sign_flipped": target == -source,
        "factor_of_100": (target == source * 100)
        | (target == F.round(source / 100, 2)),
        "whole_units": (target % 1 == 0) & (F.abs(error) < 1),
        "off_by_cents": F.abs(error) < 1,
    }
    is_unique = (F.col("source_rows") == 1) & (F.col("target_rows") == 1)
    return (
        align_by_key(replace(pair, columns=[amount_col, currency_col]))
        .filter(
            all_not_null(pair.keys)
            & is_unique
            & values_differ([amount_col], null_safe=True)
        )
        .withColumn("cause", first_matching_label(causes, "other"))
        .withColumn("error", F.zeroifnull(target) - F.zeroifnull(source))
        .groupBy(F.col(f"source_{currency_col}").alias(currency_col), "cause")
        .agg(
            F.count("*").alias("lines"),
            sum_money(F.col("error")).alias("net_error"),
            sum_money(F.abs("error")).alias("gross_error"),
        )
    )


def measure_bad_key_impact(
    pair: TablePair, dependent_df: DataFrame, group_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Summarize dependent rows, keys and amounts affected by missing or mismatched keys by group."""
    lines_df = dependent_df.select(*group_by, *pair.keys, amount_col)
    is_affected = F.col("affected")
    return (
        with_exists_flag(lines_df, find_mismatched_rows(pair), pair.keys, "affected")
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(is_affected).alias("affected_lines"),
            F.count_distinct(
                *[F.when(is_affected, F.col(key)) for key in pair.keys]
            ).alias("affected_keys"),
            sum_money(F.when(is_affected, F.col(amount_col))).alias("affected_amount"),
        )
        .filter(F.col("affected_lines") > 0)
    )


def with_unaccented_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `source_bare_<name>` and `target_bare_<name>` columns with accents stripped."""
    return df.withColumns(
        {
            f"{side}_bare_{name}": strip_accents(f"{side}_{name}")
            for side in ("source", "target")
            for name in columns
        }
    )


def _all_equal(
    col_pairs: Sequence[tuple[Column, Column]],
    normalize: Callable[[Column], Column] = F.lit,
) -> Column:
    return all_of(
        normalize(source) == normalize(target) for source, target in col_pairs
    )
