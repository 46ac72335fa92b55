"""An exact Jaccard self-join for sets of day numbers.

With only a few hundred distinct days, each day appears in a large fraction of all sets, so joining
on shared days would compare nearly all pairs. Similar sets, however, differ in few days.

Small sets use prefix signatures. In a fixed hash order, the first eight days that two similar sets
share fall within a short prefix of each. Every eight-day subset of that prefix is therefore a
signature, and unrelated sets almost never share one.

Large sets would have too many such subsets, so they use partition signatures. The days are
partitioned into enough groups that two similar sets differ by at most two days in at least one
group. Each group is split into six buckets, and omitting the right two buckets makes the sets equal
within that group (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.numbers import floor_div, trunc_div
from crossfoot.operators.joins import lookup, splittable_join, repartition_for_fanout
from crossfoot.sources.scratch import materialize

SIGNATURE_SUBSET_SIZE = 8
# A set counts as small if a similar set can be missing at most this many of its members.
MAX_MISSING_MEMBERS = 5

BUCKETS_PER_GROUP = 6
OMITTED_BUCKETS = 2

# Fibonacci hashing spreads both consecutive days and weekly patterns evenly across buckets.
_INVERSE_GOLDEN_RATIO = 0.6180339887498949


def find_similar_pairs(
    sets: DataFrame,
    min_jaccard: Fraction,
    min_overlap: int = 1,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each pair (`set_id`, `other_id`) whose `members` meet both thresholds, once.

    `members` is an array of distinct integers. Deduplicate identical sets first, since they would
    all pair with each other. `extra_columns` are passed through for both sets, as `other_<name>`
    for the second.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()
    size = F.col("size")
    other_size = F.col("other_size")
    sets = sets.select(
        "set_id", "members", F.size("members").alias("size"), *extra_columns
    )
    sets = sets.filter(size >= min_overlap)
    candidates = (
        find_signature_matches(sets, min_jaccard, min_overlap)
        .filter(other_size * denominator >= size * numerator)
        .filter(
            (other_size < size)
            | ((other_size == size) & (F.col("other_id") < F.col("set_id")))
        )
        .select("set_id", "other_id")
        .distinct()
    )
    other_extra_columns = [f"other_{name}" for name in extra_columns]
    other_sets = sets.toDF(
        "other_id", "other_members", "other_size", *other_extra_columns
    )
    overlap = F.size(F.array_intersect("members", "other_members"))
    # The smallest integer satisfying overlap / (size + other_size - overlap) >= min_jaccard.
    required_overlap = -floor_div(
        -(size + other_size) * numerator, denominator + numerator
    )
    return (
        splittable_join(
            splittable_join(candidates, sets, ["set_id"]), other_sets, ["other_id"]
        )
        .filter(overlap >= F.greatest(required_overlap, F.lit(min_overlap)))
        .select("set_id", "other_id", *extra_columns, *other_extra_columns)
    )


def find_signature_matches(
    sets: DataFrame, min_jaccard: Fraction, min_overlap: int
) -> DataFrame:
    """Return one row per signature a set shares with a possibly smaller set. Requires `size`."""
    numerator, denominator = min_jaccard.as_integer_ratio()
    size = F.col("size")

    def get_group_count(smaller_size: Column) -> Column:
        max_differences = trunc_div(smaller_size * (denominator - numerator), numerator)
        return trunc_div(max_differences, OMITTED_BUCKETS + 1) + 1

    def is_small(set_size: Column) -> Column:
        return (
            trunc_div(set_size * (denominator - numerator), denominator)
            <= MAX_MISSING_MEMBERS
        )

    # The larger set in a pair determines the signature type. The smaller determines the group
    # count, so the larger generates signatures for every group count its matches could use.
    min_match_size = -floor_div(-size * numerator, denominator)
    max_match_size = trunc_div(size * denominator, numerator)
    overlap_with_larger = -floor_div(-2 * size * numerator, denominator + numerator)
    small_sets = sets.filter(is_small(size))
    subset_size = min(SIGNATURE_SUBSET_SIZE, max(min_overlap, 1))
    group_counts = F.sequence(get_group_count(min_match_size), get_group_count(size))
    larger_side = _build_prefix_signatures(
        small_sets, subset_size, size - F.greatest(min_match_size, F.lit(min_overlap))
    )
    larger_side = larger_side.union(
        _build_partition_signatures(sets.filter(~is_small(size)), group_counts)
    )
    smaller_side = _build_prefix_signatures(
        small_sets,
        subset_size,
        size - F.greatest(overlap_with_larger, F.lit(min_overlap)),
    )
    smaller_side = smaller_side.union(
        _build_partition_signatures(
            sets.filter(~is_small(max_match_size)), F.array(get_group_count(size))
        )
    )
    # Size estimates ignore `explode` fan-out, so force a sort-merge join to prevent a broadcast.
    smaller_side = smaller_side.toDF("other_id", "other_size", "signature").hint(
        "merge"
    )
    return lookup(materialize(larger_side), smaller_side, ["signature"], "inner")


def _build_prefix_signatures(
    sets: DataFrame, subset_size: int, max_missing: Column
) -> DataFrame:
    """Hash each `subset_size` combination of a set's first `subset_size + max_missing` members."""
    positions = range(subset_size + MAX_MISSING_MEMBERS)
    # Sorting in ascending order puts the masks for shorter prefixes first.
    masks = sorted(
        sum(1 << pos for pos in subset)
        for subset in combinations(positions, subset_size)
    )
    mask_counts = F.lit(
        [comb(subset_size + n, subset_size) for n in range(MAX_MISSING_MEMBERS + 1)]
    )
    prefix_masks = F.slice(
        F.expr(f"array{tuple(masks)}"), 1, mask_counts[max_missing.cast("int")]
    )
    sorted_hashes = F.sort_array(
        F.transform("members", lambda member: F.xxhash64(member))
    )
    # Unselected positions are null, which `xxhash64` ignores.
    selected_hashes = [
        F.when(F.bit_get("mask", F.lit(pos)) == 1, F.get("shuffled", pos))
        for pos in positions
    ]
    return (
        repartition_for_fanout(sets, "set_id")
        .select("set_id", "size", sorted_hashes.alias("shuffled"))
        .withColumn("mask", F.explode(prefix_masks))
        .select("set_id", "size", F.xxhash64(*selected_hashes).alias("signature"))
    )


def _build_partition_signatures(sets: DataFrame, group_counts: Column) -> DataFrame:
    """For each count in `group_counts`, hash every group with each choice of buckets omitted.

    The `hands` column holds the group count, `hand` the group ID and `pile_<n>` a bucket's hash.
    """
    num_groups = F.col("hands")
    slot = F.floor(
        F.pmod(F.col("member") * _INVERSE_GOLDEN_RATIO, F.lit(1.0))
        * num_groups
        * BUCKETS_PER_GROUP
    )
    # Assign a null sentinel member to every group so that empty groups also get signatures.
    all_group_ids = F.sequence(F.lit(0), num_groups - 1)
    group_ids = F.when(F.isnull("member"), all_group_ids).otherwise(
        F.array(slot % num_groups)
    )
    bucket_id = trunc_div(slot, num_groups) % BUCKETS_PER_GROUP
    bucket_columns = [f"pile_{index}" for index in range(BUCKETS_PER_GROUP)]
    bucket_hashes = [
        F.bit_xor(F.when(bucket_id == index, F.xxhash64("member"))).alias(name)
        for index, name in enumerate(bucket_columns)
    ]
    bucket_subsets = combinations(bucket_columns, BUCKETS_PER_GROUP - OMITTED_BUCKETS)
    signatures = F.array_distinct(
        F.array(*[F.xxhash64("hands", "hand", *names) for names in bucket_subsets])
    )
    return (
        repartition_for_fanout(sets, "set_id")
        .withColumn("hands", F.explode(group_counts))
        .withColumn("member", F.explode(F.array_append("members", None)))
        .withColumn("hand", F.explode(group_ids))
        .groupBy("set_id", "size", "hands", "hand")
        .agg(*bucket_hashes)
        .select("set_id", "size", F.explode(signatures).alias("signature"))
    )
