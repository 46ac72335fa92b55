"""License detection by diagonal voting, using only Spark SQL functions.

Each word n-gram in a document is hashed and joined to an index of template n-grams. Each match
votes for a diagonal: its document position minus its template position. A verbatim copy puts all
its votes on one diagonal, and an edit shifts later votes to a nearby one, so neighbouring
diagonals are merged into a span. Only the votes are shuffled, never the document text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossfoot.llm.license_templates import TEMPLATES, LicenseTemplate
from crossfoot.operators.joins import lookup
from crossfoot.sources.scratch import materialize_parquet

NGRAM_SIZE = 3
# Limits the size of the broadcast index, which has one row per template word.
MAX_TEMPLATE_WORDS = 1_000_000

# List each character: Java regex uses one table lookup for these, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Scan for licenses, returning `doc_id`, `n_words`, `spans`, `labels` and `score` per row.

    Each span has `start` and `stop` (zero-based word offsets), its `template` index, that
    template's `label`, and `coverage`: the fraction of template words matched in order. Spans are
    sorted by these fields, and overlapping spans are all reported. `labels` are distinct and
    sorted, and `score` is the maximum coverage, or 0 without a match. ASCII case and punctuation
    are ignored.

    Null or empty texts have no words or spans, and long texts are not truncated. Duplicate rows
    get identical results, and rows with duplicate or null ids are scanned independently. Other
    columns are ignored, and empty input returns no rows.
    """
    word_counts = [
        len(re.findall(_WORD_PATTERN, template.text)) for template in templates
    ]
    if (
        not word_counts
        or min(word_counts) == 0
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    # A template shorter than `ngram_size` is treated as a single n-gram.
    sizes = sorted({min(length, ngram_size) for length in word_counts})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("document"),
        text.alias("text"),
    )
    templates_df = _build_template_table(docs.sparkSession, templates, ngram_size)
    spans = _verify_spans(_merge_diagonals(_count_votes(texts, templates_df, sizes)))

    span = F.struct("start", "stop", "template", "label", "coverage")
    spans_by_doc = spans.groupBy("document").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    doc_lengths = texts.select(
        "document", F.regexp_count("text", F.lit(_WORD_PATTERN)).alias("n_words")
    )
    joined_df = lookup(materialize_parquet(doc_lengths), spans_by_doc, ["document"])
    return joined_df.withColumn("spans", F.coalesce("spans", F.array())).select(
        "document.doc_id",
        F.col("n_words").cast("long"),
        "spans",
        F.sort_array(F.array_distinct("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def _extract_words() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _explode_ngrams(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode `words` into one row per n-gram of each size, with `place`, `size` and `hash`."""
    offsets, size = range(max(sizes)), F.col("size")
    shifted = [F.slice("words", offset + 1, F.size("words")) for offset in offsets]
    lookahead = [F.col("ahead")[str(offset)] for offset in offsets]
    hashes = [
        F.when((size == n) & lookahead[n - 1].isNotNull(), F.xxhash64(*lookahead[:n]))
        for n in sizes
    ]
    return (
        df.select("*", F.posexplode(F.arrays_zip(*shifted)).alias("place", "ahead"))
        .drop("words")
        .withColumn("size", F.explode(F.lit([*sizes])))
        .withColumn("hash", F.coalesce(*hashes))
    )


def _current_ngram() -> Column:
    return F.slice(F.array("ahead.*"), 1, F.col("size"))


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return one row per template, with its `words` and a `wording` struct of match metadata."""
    literals = [
        F.struct(
            F.lit(index).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(template.text).alias("text"),
            F.lit(float(template.min_coverage)).alias("min_coverage"),
            F.lit(template.drift).alias("drift"),
        )
        for index, template in enumerate(templates)
    ]
    templates_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*literals)))
    length = F.size("words").alias("length")
    effective_size = F.least(length, F.lit(ngram_size)).alias("gram_size")
    metadata = F.struct(
        "template", "label", "min_coverage", "drift", length, effective_size
    )
    return templates_df.select("*", _extract_words()).select(
        "words", metadata.alias("wording")
    )


def _count_votes(
    texts: DataFrame, templates_df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Collect n-gram matches into `votes`, grouped by document, template and `diagonal`."""
    index = (
        _explode_ngrams(templates_df, sizes)
        .filter((F.col("size") == F.col("wording.gram_size")) & F.isnotnull("hash"))
        .select(
            "hash",
            "wording",
            F.col("place").alias("template_place"),
            _current_ngram().alias("gram"),
        )
    )
    matches = _explode_ngrams(texts.select("document", _extract_words()), sizes).join(
        F.broadcast(index), "hash"
    )
    votes = matches.select(
        "document",
        "wording",
        (F.col("place") - F.col("template_place")).alias("diagonal"),
        F.struct(
            "place", "template_place", (_current_ngram() == F.col("gram")).alias("same")
        ).alias("vote"),
    )
    diagonals = votes.groupBy("document", "wording", "diagonal")
    return diagonals.agg(F.collect_set("vote").alias("votes"))


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge the `votes` of consecutive diagonals that are at most the template's `drift` apart."""
    window = Window.partitionBy("document", "wording").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    return (
        diagonals.withColumn("is_apart", gap > F.col("wording.drift"))
        .withColumn("span", F.count_if("is_apart").over(window))
        .groupBy("document", "wording", "span")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_spans(candidates: DataFrame) -> DataFrame:
    """Keep spans whose exact, in-order word matches reach the template's `min_coverage`.

    To rule out hash collisions, a vote counts only if its words equal the template's. It adds
    only the words by which it extends the alignment in both the document and the template.
    """
    ngram_size = F.col("wording.gram_size")

    def make_state(stop: Column, template_stop: Column, num_matched: Column) -> Column:
        return F.struct(
            stop.alias("stop"),
            template_stop.alias("reached"),
            num_matched.alias("words"),
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        stop = vote["place"] + ngram_size
        template_stop = vote["template_place"] + ngram_size
        gain = F.least(ngram_size, stop - acc["stop"], template_stop - acc["reached"])
        next_state = make_state(stop, template_stop, acc["words"] + gain)
        return F.when(vote["same"] & (gain > 0), next_state).otherwise(acc)

    alignment = F.aggregate(
        "votes", make_state(F.lit(0), F.lit(0), F.lit(0)), extend_alignment
    )
    spans = candidates.withColumn("aligned", alignment).select(
        "document",
        "wording.*",
        F.col("votes")[0]["place"].cast("long").alias("start"),
        F.col("aligned.stop").cast("long").alias("stop"),
        (F.col("aligned.words") / F.col("wording.length")).alias("coverage"),
    )
    return spans.filter(F.col("coverage") >= F.col("min_coverage"))
