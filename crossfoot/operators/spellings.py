"""Fuzzy matching of query rows against misspelled and truncated variants of a large table's rows.

A row has about two variants per character, far too many to shuffle. However, each variant keeps the
row's prefix or its suffix. The row is therefore shuffled only twice, once per affix, and expanded
after the shuffle, co-partitioned with the query variants that have the same affix. If an affix is
too frequent for one task, or is missing from some variants because the texts are short, its
variants are shuffled individually instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.operators.joins import splittable_join
from crossfoot.session import scoped_settings, get_shuffle_partitions
from crossfoot.sources.scratch import materialize_with_shuffle_cleanup

AFFIX_LENGTH = 4
# Approximate number of query rows whose variants a task holds in memory.
QUERY_ROWS_PER_TASK = 10_000
# An affix is frequent above this fraction of all affixes, or above one task's share if smaller.
FREQUENT_AFFIX_THRESHOLD = 0.01

_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def deletion_variant_hashes(text_columns: Sequence[str]) -> Column:
    """Return the distinct hashes of the concatenated text and its single-character deletions."""
    return _hash_variants(_deletion_variants(_concat_texts(text_columns)))


def find_matching_variants(
    df: DataFrame, text_columns: Sequence[str], queries: DataFrame
) -> DataFrame:
    """Return each row's other columns, once per variant hash (`spelling`) that matches a query.

    A row's variants are its concatenated `text_columns`: unchanged, with one character deleted, or
    with one column truncated to any length. They are matched against the `deletion_variant_hashes`
    of `queries`, which must contain only its text columns. Both tables are scanned several times.
    """
    spark = df.sparkSession
    other_columns = [name for name in df.columns if name not in text_columns]
    num_partitions = max(
        get_shuffle_partitions(spark), queries.count() // QUERY_ROWS_PER_TASK
    )
    threshold = min(FREQUENT_AFFIX_THRESHOLD, 1 / num_partitions)
    frequent_affixes = {
        *_find_frequent_affixes(df.select(*text_columns), threshold),
        *_find_frequent_affixes(queries, threshold),
    }
    can_copartition = F.col("end").isNotNull() & ~F.col("end").isin(
        sorted(frequent_affixes)
    )

    variant = F.explode(
        F.array_distinct(_deletion_variants(_concat_texts(queries.columns)))
    )
    query_variants = queries.select(variant.alias("variant")).withColumn(
        "spelling", F.xxhash64("variant")
    )
    queries_by_affix = query_variants.select(
        "spelling", F.explode(F.array(*_affix_hashes("variant"))).alias("end")
    )
    queries_by_affix = (
        queries_by_affix.filter(can_copartition)
        .repartition(num_partitions, "end")
        .hint("shuffle_hash")
    )

    prefix_hash, suffix_hash = _affix_hashes(_concat_texts(text_columns))
    affixes = F.array(
        prefix_hash, F.when(_has_affixes_in_separate_texts(text_columns), suffix_hash)
    )
    affix_rows = df.select("*", F.posexplode(affixes).alias("by_tail", "end"))
    row_variants = _explode_variants(
        affix_rows.filter(can_copartition).repartition(num_partitions, "end"),
        text_columns,
    )
    local_matches = row_variants.join(
        queries_by_affix, ["end", "spelling"], "semi"
    ).select(*other_columns, "spelling")
    fallback = _explode_variants(
        affix_rows.filter(~can_copartition), text_columns
    ).select(*other_columns, "spelling")
    fallback = splittable_join(
        fallback, query_variants.select("spelling"), ["spelling"], "semi"
    )
    with scoped_settings(spark, _COPARTITION_JOIN_CONF):
        return materialize_with_shuffle_cleanup(local_matches.union(fallback))


def _affix_hashes(text: Column | str) -> tuple[Column, Column]:
    """Return the hashes of a text's prefix and suffix."""
    affix_length = F.lit(AFFIX_LENGTH)
    return F.hash(F.left(text, affix_length)), F.hash(
        F.right(text, affix_length), affix_length
    )


def _find_frequent_affixes(df: DataFrame, threshold: float) -> list[int]:
    """Return affix hashes with relative frequency above `threshold` (fewer than 1 / threshold)."""
    affixes = df.select(
        F.explode(F.array(*_affix_hashes(_concat_texts(df.columns)))).alias("end")
    )
    frequent = (
        affixes.groupBy("end")
        .count()
        .filter(F.col("count") > threshold * 2 * df.count())
    )
    return [row.end for row in frequent.collect()]


def _has_affixes_in_separate_texts(text_columns: Sequence[str]) -> Column:
    """Check that the prefix and suffix lie within different columns, so no variant changes both."""
    prefix_fits, suffix_fits = (
        F.length(text_columns[index]) >= AFFIX_LENGTH for index in (0, -1)
    )
    return prefix_fits & suffix_fits & F.lit(len(text_columns) > 1)


def _explode_variants(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Emit one row per variant (`spelling`) that keeps the prefix or, if `by_tail`, changes it."""
    truncations = [
        _truncation_variants(text_columns, index) for index in range(len(text_columns))
    ]
    variants = F.concat(_deletion_variants(F.col("joined")), *truncations)
    affix_length = F.lit(AFFIX_LENGTH)
    df = df.withColumns(
        {
            "joined": _concat_texts(text_columns),
            "head": F.left(_concat_texts(text_columns), affix_length),
        }
    )
    is_suffix_row = F.col("by_tail") == 1
    affix_variants = F.filter(
        variants,
        lambda text: (F.left(text, affix_length) != F.col("head")) == is_suffix_row,
    )
    return df.withColumn("spelling", F.explode(_hash_variants(affix_variants)))


def _hash_variants(variants: Column) -> Column:
    return F.array_distinct(F.transform(variants, lambda variant: F.xxhash64(variant)))


def _concat_texts(text_columns: Sequence[Column | str]) -> Column:
    return F.concat_ws("\t", *text_columns)


def _deletion_variants(text: Column) -> Column:
    """Return every single-character deletion of the text, plus the unchanged text."""
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))


def _truncation_variants(text_columns: Sequence[str], index: int) -> Column:
    """Return the concatenated text with the column at `index` truncated to each possible length."""
    before = text_columns[:index]
    text = F.coalesce(text_columns[index], F.lit(""))
    after = text_columns[index + 1 :]
    lengths = F.sequence(F.lit(0), F.length(text))
    return F.transform(
        lengths, lambda size: _concat_texts([*before, F.left(text, size), *after])
    )
