"""Substring search using an inverted index to avoid a cross join of phrases and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.text import has_text
from crossfoot.operators.joins import splittable_join
from crossfoot.sources.scratch import materialize_parquet

BLOCK_WIDTHS = (12, 4, 1)
# Up to this many phrases, scanning every text is cheaper than an index lookup.
FEW_PHRASES = 64


def build_block_index(texts: DataFrame) -> DataFrame:
    """Split texts into fixed-width blocks and build an inverted index of `block` to `text_ids`."""
    block_arrays = [
        F.regexp_extract_all("text", F.lit(f"(?s).{{{width}}}"), 0)
        for width in BLOCK_WIDTHS
    ]
    blocks = F.explode(F.array_distinct(F.concat(*block_arrays))).alias("block")
    return (
        texts.repartition(texts.sparkSession.sparkContext.defaultParallelism, "text_id")
        .select("text_id", blocks)
        .groupBy("block")
        .agg(F.collect_list("text_id").alias("text_ids"))
    )


def find_substring_matches(
    phrases: DataFrame, texts: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Return every (`phrase`, `text_id`) where `text` contains the non-empty phrase literally.

    Each text is split into blocks of a fixed width w. Any occurrence of a phrase of at least
    2w - 1 characters covers a whole block, in one of w possible alignments to the block
    boundaries. For each alignment, only the rarest block the phrase would cover is looked up, and
    the few candidate texts containing it are verified in full. Shorter phrases use narrower blocks.

    There may be any number of phrases. The texts are a catalog whose IDs must fit in one row.
    For repeated searches, pass the stored output of `build_block_index` as `index`.
    """
    phrases = materialize_parquet(
        phrases.filter(has_text("phrase")).select("phrase").distinct()
    )
    if len(phrase_rows := phrases.take(FEW_PHRASES + 1)) <= FEW_PHRASES:
        phrase_array = F.lit([phrase for (phrase,) in phrase_rows]).cast(
            "array<string>"
        )
        matches = F.filter(phrase_array, lambda phrase: F.contains("text", phrase))
        return texts.select(F.explode(matches).alias("phrase"), "text_id")
    index = build_block_index(texts) if index is None else index
    frequencies = index.select("block", F.size("text_ids").alias("frequency"))

    length = F.length("phrase")
    width = F.coalesce(*[F.when(length >= 2 * size - 1, size) for size in BLOCK_WIDTHS])
    block = F.col("phrase").substr(F.col("start"), width).alias("block")
    ngrams = phrases.select(
        "phrase", F.explode(F.sequence(F.lit(1), length - width + 1)).alias("start")
    ).select("phrase", "start", (F.col("start") % width).alias("alignment"), block)
    probes = (
        splittable_join(ngrams, frequencies, ["block"])
        .groupBy("phrase", "alignment")
        .agg(F.min_by("start", F.coalesce("frequency", F.lit(0))).alias("start"))
        .select("phrase", block)
    )
    postings = splittable_join(probes, index, ["block"], "inner")
    postings = postings.select("phrase", F.explode_outer("text_ids").alias("text_id"))
    candidates = splittable_join(postings, texts, ["text_id"], "inner")
    return (
        candidates.filter(F.contains("text", "phrase"))
        .select("phrase", "text_id")
        .distinct()
    )
