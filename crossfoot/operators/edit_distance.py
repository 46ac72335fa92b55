"""Exact nearest-neighbour search by edit distance, implemented as an equi-join.

Two strings are within two edits if and only if deleting up to two characters from each yields the
same variant with at most two gaps (deletion positions) in total. A shared gap is a substitution and
counts once (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007).

Candidates with the same variant and gaps are equidistant from any query, so they are deduplicated
to the lowest id. The join fan-out per query therefore depends on the length of its text, not on
the number of similar candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.logic import any_of
from crossfoot.operators.joins import repartition_for_fanout
from crossfoot.sources.scratch import materialize

MAX_EDITS = 2

# A gap is encoded as column index * stride + position in the deletion variant.
_COLUMN_STRIDE = 1 << 32


def nearest_within_two_edits(
    query_df: DataFrame, candidate_df: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Return the nearest candidate's id and `distance` for each distinct query in `columns`.

    The distance is the sum of the columns' edit distances in code points, with ties broken by
    lowest id. Rows with null text and queries with no candidate within two edits are dropped.
    """
    query_df = materialize(query_df.select(*columns).dropna().distinct())
    candidate_df = materialize(
        candidate_df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.min(id_col).alias(id_col))
    )
    join_keys = ["remainder_hash", *[f"remainder_{name}" for name in columns]]
    query_variants_df = _generate_deletion_variants(
        _filter_by_length(query_df, candidate_df, columns), columns, "query"
    )
    candidate_variants_df = (
        _generate_deletion_variants(
            _filter_by_length(candidate_df, query_df, columns), columns, "candidate"
        )
        .repartition(*join_keys)
        .groupBy(*join_keys, "candidate_gap_1", "candidate_gap_2")
        .agg(F.min(id_col).alias(id_col))
    )
    return (
        # Size estimates ignore the rows added by `explode`, so prevent a broadcast join.
        query_variants_df.join(candidate_variants_df.hint("merge"), join_keys)
        .withColumn("distance", _count_distinct_gaps())
        .filter(F.col("distance") <= MAX_EDITS)
        .groupBy(*columns)
        .agg(F.min(F.struct("distance", id_col)).alias("nearest"))
        .select(*columns, f"nearest.{id_col}", "nearest.distance")
    )


def _filter_by_length(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop rows too long to match any row in `other_df`; they would generate the most variants."""
    total_length = sum(F.length(name) for name in columns)
    max_length = other_df.agg(F.max(total_length)).first()[0] or 0
    return df.filter(total_length <= max_length + MAX_EDITS)


def _generate_deletion_variants(
    df: DataFrame, columns: Sequence[str], side: str
) -> DataFrame:
    """Generate all variants with zero, one or two characters deleted, with gaps sorted ascending."""
    variant_cols = {f"remainder_{name}": F.col(name) for name in columns}
    gap_1, gap_2 = f"{side}_gap_1", f"{side}_gap_2"
    base_df = repartition_for_fanout(df, *columns).withColumns(variant_cols)
    return (
        _delete_up_to_one(
            _delete_up_to_one(base_df, [*variant_cols], gap_1), [*variant_cols], gap_2
        )
        .filter(F.isnull(gap_2) | (F.col(gap_2) >= F.col(gap_1)))
        .withColumn("remainder_hash", F.xxhash64(*variant_cols))
    )


def _delete_up_to_one(df: DataFrame, columns: Sequence[str], gap_col: str) -> DataFrame:
    gap_arrays = [F.array(F.lit(None).cast("long"))]
    variants = {}
    for index, name in enumerate(columns):
        offset = F.lit(index * _COLUMN_STRIDE).cast("long")
        gap_arrays.append(
            F.slice(F.sequence(offset, offset + F.length(name)), 2, F.length(name))
        )
        position = F.col(gap_col) - offset
        variant = F.overlay(name, F.lit(""), position.cast("int"), 1)
        variants[name] = F.when(position.between(1, _COLUMN_STRIDE), variant).otherwise(
            F.col(name)
        )
    return df.withColumn(gap_col, F.explode(F.concat(*gap_arrays))).withColumns(
        variants
    )


def _count_distinct_gaps() -> Column:
    """Return the size of the multiset union of the query and candidate gaps."""
    query_gaps = F.col("query_gap_1"), F.col("query_gap_2")
    candidate_gaps = F.col("candidate_gap_1"), F.col("candidate_gap_2")
    num_shared = (
        F.when(
            (query_gaps[0] == candidate_gaps[0]) & (query_gaps[1] == candidate_gaps[1]),
            2,
        )
        .when(
            any_of(left == right for left in query_gaps for right in candidate_gaps), 1
        )
        .otherwise(0)
    )
    return (
        sum(gap.isNotNull().cast("int") for gap in (*query_gaps, *candidate_gaps))
        - num_shared
    )
