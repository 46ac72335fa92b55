"""Probabilistic record linkage of renumbered and damaged target rows to their source rows.

The model follows Fellegi and Sunter ("A Theory for Record Linkage", 1969). The rate of each type of
copy error is estimated per field from rows that share a key, and value frequencies come from the
source. A field's evidence for a link is a likelihood ratio: the probability of its target value
given a copy of this source value (m), over that given an unrelated row (u).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.functions.logic import any_of, first_matching_label
from crossfoot.functions.text import strip_accents
from crossfoot.operators.compare import both_sides, prefix_columns, values_differ
from crossfoot.operators.joins import last_per_key, lookup, splittable_join
from crossfoot.operators.repair import TargetSpec
from crossfoot.operators.spellings import (
    find_matching_variants,
    deletion_variant_hashes,
)
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.scratch import (
    materialize_parquet,
    materialize_with_shuffle_cleanup,
)

# A blocking key shared by more source rows than this is not selective enough to identify a match.
MAX_BLOCK_SIZE = 8

_PAIR_COLUMNS = ("target_id", "source_row", "look_alikes")


def link_records(
    workspace: Workspace,
    source: DataFrame,
    target: DataFrame,
    spec: TargetSpec,
    min_probability: float = 0.5,
) -> DataFrame:
    """Find the most likely source row for each target row that has no exact match under its key.

    All distinct source rows are considered, including those with null or duplicate keys, so the
    result includes the source values alongside `source_id`. `kind` is "damaged" if `source_id`
    equals the target key and "renumbered" otherwise. If no single source row exceeds
    `min_probability`, `kind` is "ambiguous" when the candidates' combined probability does, and
    "unlinked" otherwise. `distortion` lists which fields differ and how. The estimated rates are
    saved to the `linkage_model` table. Value columns must be strings.
    """
    sources = _prepared(source.select(*spec.columns).distinct(), "source", spec)
    normalized = _normalize_values("source", spec)
    row_struct = F.struct(
        *[normalized.get(name, F.col(name)).alias(name) for name in sources.columns]
    )
    sources = materialize_with_shuffle_cleanup(
        sources.withColumn("source_row", F.xxhash64(F.to_json(row_struct)))
    )
    targets = materialize_parquet(_prepared(target, "target", spec))
    key_matches, unresolved = _match_by_key(sources, targets, spec)
    model = workspace.save("linkage_model", _estimate_copy_rates(key_matches))

    # Assume a row without a key match is equally likely to be renumbered or to have no source.
    source_count = sources.count() + 1
    key_match_rate = (key_matches.count() + 1) / (targets.count() + 2)
    no_source_prior = (1 - key_match_rate) / 2
    same_key = F.col("source_id").eqNullSafe(F.col("target_id"))
    prior = F.when(same_key, key_match_rate).otherwise(no_source_prior / source_count)

    source_cols = [f"source_{name}" for name in ("id", *spec.values, spec.stamp)]
    candidates = _generate_candidates(sources, unresolved, spec)
    fields = candidates.select(
        *_PAIR_COLUMNS, *source_cols, F.inline(_compare_fields(spec))
    )
    frequencies = _compute_value_frequencies(sources, spec, source_count)
    pairs = _score_pairs(
        fields, [*_PAIR_COLUMNS, *source_cols], model, frequencies, 1 / source_count
    )
    # Each target row has at most a few candidates per blocking key, so this window is small.
    total_odds = F.sum(F.col("odds") * F.col("look_alikes")).over(
        Window.partitionBy("target_id")
    )
    scored = pairs.withColumn("odds", prior * F.exp("evidence")).withColumns(
        {
            "probability": F.col("odds") / (total_odds + no_source_prior),
            "has_source": total_odds / (total_odds + no_source_prior) > min_probability,
        }
    )
    best_matches = last_per_key(scored, ["target_id"], ["probability", "source_row"])
    is_linked = F.col("probability") > min_probability
    kinds = {
        "damaged": is_linked & same_key,
        "renumbered": is_linked,
        "ambiguous": F.col("has_source"),
    }
    source_id, *details = (
        F.when(is_linked, F.col(name)).alias(name)
        for name in (source_cols[0], "probability", "distortion", *source_cols[1:])
    )
    kind = first_matching_label(kinds, "unlinked").alias("kind")
    return unresolved.join(best_matches, "target_id", "left").select(
        "target_id", source_id, kind, *details
    )


def _prepared(df: DataFrame, side: str, spec: TargetSpec) -> DataFrame:
    """Prefix columns with `side` and normalize non-ASCII rows. Only those rows leave the JVM."""
    is_ascii = F.concat_ws("", *spec.values).rlike(r"\A\p{ASCII}*\z")
    normalized = {
        f"plain_{name}": F.lower(F.trim(strip_accents(name))) for name in spec.values
    }
    non_ascii_df = df.filter(~is_ascii).withColumns(normalized)
    df = df.filter(is_ascii).unionByName(non_ascii_df, allowMissingColumns=True)
    df = df.withColumnRenamed(spec.key, "id")
    return df.select(
        *prefix_columns(side, ["id", *spec.values, *normalized, spec.stamp])
    )


def _normalize_values(side: str, spec: TargetSpec) -> dict[str, Column]:
    """Return the normalized value columns. ASCII values are cheaper to recompute than to shuffle."""
    return {
        normalized_name: F.coalesce(normalized_name, F.lower(F.trim(f"{side}_{name}")))
        for name, normalized_name in zip(
            spec.values, _normalized_column_names(side, spec)
        )
    }


def _with_normalized_values(df: DataFrame, spec: TargetSpec, *sides: str) -> DataFrame:
    for side in sides:
        df = df.withColumns(_normalize_values(side, spec))
    return df


def _match_by_key(
    sources: DataFrame, targets: DataFrame, spec: TargetSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the compared `fields` for each shared key, and the target rows with no exact match.

    Each target row is compared with one source row with the same key: an exact match if there is
    one, otherwise the latest. Both results come from one pass, so the target is shuffled only once.
    """
    keyed_sources = sources.withColumn("target_id", F.col("source_id"))
    has_key = F.col("target_id").isNotNull()
    pairs = lookup(keyed_sources, targets.filter(has_key), ["target_id"], "inner")
    pairs = pairs.withColumn("faithful", ~values_differ(spec.values, null_safe=True))
    key_matches = last_per_key(
        pairs, ["target_id"], ["faithful", f"source_{spec.stamp}", "source_row"]
    )
    fields = F.transform(
        _compare_fields(spec),
        lambda field: field.dropFields("source_value", "target_value"),
    )
    key_matches = _with_normalized_values(key_matches, spec, "source", "target")
    key_matches = key_matches.select("target_id", "faithful", fields.alias("fields"))

    is_first = (
        F.row_number().over(Window.partitionBy("target_id").orderBy("target_id")) == 1
    )
    row = F.struct(*targets.columns)
    is_exact = F.col("faithful").eqNullSafe(True)
    output_cols = F.when(is_first, F.col("fields")).alias("fields"), F.when(
        ~is_exact, row
    ).alias("row")
    compared = materialize_with_shuffle_cleanup(
        targets.filter(has_key)
        .join(key_matches, "target_id", "left")
        .select(*output_cols)
    )
    unresolved = (
        compared.select("row").dropna().select("row.*").union(targets.filter(~has_key))
    )
    return compared.select("fields").dropna(), materialize_parquet(unresolved)


def _compare_fields(spec: TargetSpec) -> Column:
    """Return an array with each `field`, its comparison level (`likeness`) and both value hashes."""
    comparison_levels = {
        spec.stamp: {"equal": ~values_differ([spec.stamp], null_safe=True)}
    }
    for name in spec.values:
        source, target = both_sides(f"plain_{name}")
        other_cols = [
            F.col(f"source_plain_{other}") for other in spec.values if other != name
        ]
        comparison_levels[name] = {
            "equal": ~values_differ([name], null_safe=True),
            "reformatted": source == target,
            "emptied": target == "",
            "swapped": any_of(target == other for other in other_cols),
            "mistyped": F.levenshtein(source, target) <= 2,
            "cut": source.startswith(target),
        }
    source_hashes = _value_hashes("source", spec)
    target_hashes = _value_hashes("target", spec)
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            first_matching_label(conditions, "different").alias("likeness"),
            source_hashes[name].alias("source_value"),
            target_hashes[name].alias("target_value"),
        )
        for name, conditions in comparison_levels.items()
    ]
    return F.array(*fields)


def _value_hashes(side: str, spec: TargetSpec) -> dict[str, Column]:
    columns = {
        spec.stamp: spec.stamp,
        **{name: f"plain_{name}" for name in spec.values},
    }
    return {
        name: F.xxhash64(F.lit(name), f"{side}_{column}")
        for name, column in columns.items()
    }


def _estimate_copy_rates(key_matches: DataFrame) -> DataFrame:
    """Estimate the m probability (`copy_rate`) per field and comparison level from key matches."""
    counts = key_matches.select(F.inline("fields")).groupBy("field", "likeness").count()
    rate = F.col("count") / F.sum("count").over(Window.partitionBy("field"))
    return counts.select("field", "likeness", rate.alias("copy_rate"))


def _compute_value_frequencies(
    sources: DataFrame, spec: TargetSpec, source_count: int
) -> DataFrame:
    """Compute the relative frequency (`share`) of each hashed `value` among source rows."""
    values = F.explode(F.array(*_value_hashes("source", spec).values())).alias("value")
    frequency = (F.count("*") / source_count).alias("share")
    return (
        _with_normalized_values(sources, spec, "source")
        .select(values)
        .groupBy("value")
        .agg(frequency)
    )


def _generate_candidates(
    sources: DataFrame, unresolved: DataFrame, spec: TargetSpec
) -> DataFrame:
    """Pair each unresolved target row with the source rows that share a blocking key (`clue`).

    Blocking keys also have variants refined by the timestamp. If even a refined block is oversized,
    its key cannot distinguish the rows, so they are counted rather than paired: one representative
    is scored and the probability is split across all `look_alikes`. This makes the target row
    ambiguous rather than linking it to the wrong source row.
    """
    time_blocks = sources.groupBy(_time_blocking_key("source", spec).alias("time"))
    large_blocks = materialize_with_shuffle_cleanup(
        time_blocks.agg((F.count("*") > MAX_BLOCK_SIZE).alias("refine")).filter(
            "refine"
        )
    )

    # All rows in a small timestamp block are paired anyway, so only oversized blocks are refined.
    def add_blocking_columns(df: DataFrame, side: str) -> DataFrame:
        df = lookup(
            df.withColumn("time", _time_blocking_key(side, spec)),
            large_blocks,
            ["time"],
        )
        timestamp = F.when(F.col("refine"), F.col(f"{side}_{spec.stamp}"))
        return _with_normalized_values(df, spec, side).withColumn(
            "refining_stamp", timestamp
        )

    targets = add_blocking_columns(unresolved, "target")
    source_keys = _collapse_large_blocks(
        _source_blocking_keys(add_blocking_columns(sources, "source"), targets, spec)
    )
    block_size = F.col("sharers")
    block_window = Window.partitionBy("clue")
    block_stats = {
        "stand_in": F.min("source_row").over(block_window),
        "sharers": F.sum("rows").over(block_window),
    }
    source_blocks = (
        source_keys.withColumns(block_stats)
        .filter(
            (block_size <= MAX_BLOCK_SIZE) | (F.col("source_row") == F.col("stand_in"))
        )
        .withColumn(
            "look_alikes", F.when(block_size > MAX_BLOCK_SIZE, block_size).otherwise(1)
        )
    )
    block_matches = targets.select("target_id", _target_blocking_keys(spec)).join(
        source_blocks, "clue"
    )
    pairs = block_matches.groupBy("target_id", "source_row").agg(
        F.min("look_alikes").alias("look_alikes")
    )
    pairs = lookup(
        materialize_with_shuffle_cleanup(pairs), sources, ["source_row"]
    ).join(unresolved, "target_id")
    return _with_normalized_values(pairs, spec, "source", "target")


def _source_blocking_keys(
    sources: DataFrame, targets: DataFrame, spec: TargetSpec
) -> DataFrame:
    """Return one row per `source_row` and blocking key, omitting spelling variants no target has."""
    text_cols = _normalized_column_names("source", spec)
    target_texts = targets.select(*_normalized_column_names("target", spec))
    source_texts = sources.select("source_row", "refining_stamp", *text_cols)
    variants = find_matching_variants(source_texts, text_cols, target_texts)
    variants_to_refine = variants.filter(F.col("refining_stamp").isNotNull())
    return (
        sources.select(
            "source_row", F.explode(_row_blocking_keys("source", spec)).alias("clue")
        )
        .union(variants.select("source_row", "spelling"))
        .union(
            variants_to_refine.select(
                "source_row", F.xxhash64("spelling", "refining_stamp")
            )
        )
    )


def _collapse_large_blocks(source_keys: DataFrame) -> DataFrame:
    """Collapse each oversized block in a batch to its minimum `source_row`, with a `rows` count.

    This map-side aggregation limits skew: however common a blocking key is, only a few rows per
    batch reach the task that aggregates it.
    """

    def collapse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("clue", "ascending"), ("source_row", "ascending")])
            _, block_starts, block_sizes = np.unique(
                batch["clue"], return_index=True, return_counts=True
            )
            row_counts = np.repeat(block_sizes <= MAX_BLOCK_SIZE, block_sizes).astype(
                np.int64
            )
            row_counts[block_starts] = np.where(
                block_sizes <= MAX_BLOCK_SIZE, 1, block_sizes
            )
            yield batch.append_column("rows", pa.array(row_counts)).filter(
                pa.array(row_counts > 0)
            )

    return source_keys.mapInArrow(
        collapse_blocks, "source_row long, clue long, rows long"
    )


def _target_blocking_keys(spec: TargetSpec) -> Column:
    """Explode a target row into blocking keys: hashes of the parts each error type leaves intact."""
    timestamp = F.col("refining_stamp")
    variants = deletion_variant_hashes(_normalized_column_names("target", spec))
    refined_keys = F.transform(variants, lambda variant: F.xxhash64(variant, timestamp))
    variants = F.when(timestamp.isNull(), variants).otherwise(
        F.concat(variants, refined_keys)
    )
    return F.explode(F.concat(_row_blocking_keys("target", spec), variants)).alias(
        "clue"
    )


def _row_blocking_keys(side: str, spec: TargetSpec) -> Column:
    """Hash a row's key, timestamp and full texts, plus texts with timestamp if `refine` is set."""
    text_cols = _normalized_column_names(side, spec)
    timestamp = F.col(f"{side}_{spec.stamp}")
    sorted_texts = F.sort_array(F.array(*text_cols))
    # A single text cannot be reordered and is already covered by the row's spelling variants.
    needs_sorted_key = F.size(F.array_compact(sorted_texts)) != 1
    refined_keys = [
        F.when(needs_sorted_key, F.xxhash64(sorted_texts, timestamp)),
        *[
            F.xxhash64(F.lit(name), text_col, timestamp)
            for name, text_col in zip(spec.values, text_cols)
        ],
    ]
    blocking_keys = F.array(
        F.xxhash64(F.col(f"{side}_id").cast("long")),
        _time_blocking_key(side, spec),
        F.when(needs_sorted_key, F.xxhash64(sorted_texts)),
        *[F.when(F.col("refine"), key) for key in refined_keys],
    )
    return F.array_distinct(F.array_compact(blocking_keys))


def _time_blocking_key(side: str, spec: TargetSpec) -> Column:
    return _value_hashes(side, spec)[spec.stamp]


def _normalized_column_names(side: str, spec: TargetSpec) -> list[str]:
    return [f"{side}_plain_{name}" for name in spec.values]


def _score_pairs(
    fields: DataFrame,
    pair_cols: list[str],
    model: DataFrame,
    frequencies: DataFrame,
    unseen_rate: float,
) -> DataFrame:
    """Compute each pair's `evidence` (sum of per-field log-likelihood ratios) and `distortion`."""
    level = F.col("likeness")
    copy_rate = F.coalesce("copy_rate", F.lit(unseen_rate))
    is_match = level.isin("equal", "reformatted")
    is_mismatch = level.isin("emptied", "different")

    def join_frequencies(df: DataFrame, side: str) -> DataFrame:
        return lookup(
            df,
            frequencies.select(*prefix_columns(side, frequencies.columns)),
            [f"{side}_value"],
        )

    # Join each field only to the value frequencies that its score depends on.
    fields = materialize_with_shuffle_cleanup(fields)
    fuzzy_matches = materialize_with_shuffle_cleanup(
        join_frequencies(fields.filter(~is_match & ~is_mismatch), "source")
    )
    all_matches = fuzzy_matches.unionByName(
        fields.filter(is_match), allowMissingColumns=True
    )
    fields = join_frequencies(all_matches, "target").unionByName(
        fields.filter(is_mismatch), allowMissingColumns=True
    )

    target_frequency = F.coalesce("target_share", F.lit(0))
    # An unrelated row can have a corrupted value either as its true value or via the same error.
    u_probability = (
        F.when(is_match, target_frequency)
        .when(level == "emptied", copy_rate)
        .when(level == "different", 1)
        .otherwise(target_frequency + copy_rate * F.col("source_share"))
    )
    distortion = F.when(level != "equal", F.concat_ws(" ", "field", level))
    return (
        # Broadcast the model, which has only a few rows per field.
        fields.join(F.broadcast(model), ["field", "likeness"], "left")
        .groupBy(*pair_cols)
        .agg(
            F.sum(F.log(copy_rate / u_probability)).alias("evidence"),
            F.array_join(F.array_sort(F.collect_list(distortion)), ", ").alias(
                "distortion"
            ),
        )
    )
