"""Content-based matching of rows that were loaded under different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.logic import all_not_null
from crossfoot.operators.compare import TablePair, find_missing_rows, find_orphan_rows
from crossfoot.operators.edit_distance import nearest_within_two_edits
from crossfoot.operators.joins import semi_join, lookup
from crossfoot.operators.numbering import rank_within_groups
from crossfoot.sources.scratch import materialize, materialize_parquet


def find_excess_duplicates(pair: TablePair) -> DataFrame:
    """Return the target keys of excess duplicates, each with the surviving row's key as `kept_id`.

    The same values may occur as often as in the source, or once if absent from it. Rows whose keys
    exist in the source count toward that quota first and are never excess; any remaining quota
    goes to the lowest keys.
    """
    key, value_columns = pair.key, list(pair.columns)
    orphans = materialize_parquet(find_orphan_rows(pair))
    value_matches = pair.on_both(lambda rows: semi_join(rows, orphans, value_columns))
    source_matches = value_matches.source.select(
        *value_columns, F.lit(True).alias("in_source")
    )
    non_orphans = value_matches.target.join(orphans, key, "anti").select(
        *value_columns, F.col(key).alias("known_id")
    )
    quotas = (
        orphans.unionByName(source_matches, allowMissingColumns=True)
        .unionByName(non_orphans, allowMissingColumns=True)
        .groupBy(*value_columns)
        .agg(
            (F.greatest(F.count("in_source"), F.lit(1)) - F.count("known_id")).alias(
                "places_left"
            ),
            F.coalesce(F.min("known_id"), F.min(key)).alias("kept_id"),
        )
    )
    ranked = lookup(
        rank_within_groups(orphans, value_columns, [key]), quotas, value_columns
    )
    return ranked.filter(F.col("rank") > F.col("places_left")).select(key, "kept_id")


def build_key_crosswalk(pair: TablePair) -> DataFrame:
    """Map `source_id` to `target_id` for rows that differ only in their key.

    Rows with duplicate values are paired in key order, as a load that regenerates keys would have
    stored them. These pairs are flagged as `ambiguous`.
    """
    key = F.col(pair.key)
    in_source = F.col("in_source")
    rows = pair.stacked(pair.content).filter(all_not_null(pair.content))
    # Only values that appear on both sides and under multiple keys can form a pair.
    can_pair = (F.min(in_source) != F.max(in_source)) & (F.min(key) != F.max(key))
    candidates = materialize_parquet(
        rows.groupBy(*pair.columns).agg(can_pair.alias("can_pair")).filter("can_pair")
    )
    unmatched_rows = (
        lookup(rows, candidates, pair.columns, "semi")
        .groupBy(*pair.content)
        .agg(
            F.bool_or(in_source).alias("in_source"),
            F.bool_or(~in_source).alias("in_target"),
        )
        .filter(in_source != F.col("in_target"))
    )
    return (
        rank_within_groups(unmatched_rows, [*pair.columns, "in_source"], pair.keys)
        .groupBy(*pair.columns, "rank")
        .agg(
            F.min(F.when(~in_source, key)).alias("target_id"),
            F.min(F.when(in_source, key)).alias("source_id"),
            (F.max("group_size") > 1).alias("ambiguous"),
        )
        .select("target_id", "source_id", "ambiguous")
        .dropna()
    )


def fuzzy_match_missing_rows(pair: TablePair) -> DataFrame:
    """Match each missing source row to the nearest target-only row within an edit distance of 2."""
    missing_rows = materialize(
        find_missing_rows(pair).select(*pair.content).dropna().distinct()
    )
    orphans = find_orphan_rows(pair).withColumnRenamed(pair.key, "target_id")
    best_matches = nearest_within_two_edits(
        missing_rows, orphans, pair.columns, "target_id"
    )
    return lookup(missing_rows, best_matches, pair.columns, "inner").withColumnRenamed(
        pair.key, "source_id"
    )
