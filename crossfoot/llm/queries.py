"""Predefined queries that run each operator with production settings on a directory of tables.

The directory contains `documents`, `labels` and `benchmark` as `<name>.parquet`. Large operator
outputs, such as token ids, are reported as checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.llm.batches import write_wide_stage
from crossfoot.llm.decontamination import measure_contamination
from crossfoot.llm.language import fit_language_model, identify_languages
from crossfoot.llm.license_templates import COMMON_NAMES, TEMPLATES
from crossfoot.llm.licenses import scan_licenses
from crossfoot.llm.near_duplicates import cluster_near_duplicates
from crossfoot.llm.packing import PackingResult, pack_documents
from crossfoot.llm.quality_classifier import fit_quality_classifier, score_quality
from crossfoot.llm.quality_rules import (
    REPORTED_COUNTS,
    QualityRules,
    apply_quality_rules,
    fit_quality_rules,
)
from crossfoot.llm.sharding import assign_shards
from crossfoot.llm.token_files import write_token_files
from crossfoot.llm.tokenizing import ids_checksum
from crossfoot.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from crossfoot.sources.scratch import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHARDS = 24
MIN_QUALITY = 0.3


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = _in_fold(0, of=5)
    model = fit_quality_classifier(
        docs, _read_labels(spark, sf_dir, "quality").filter(~is_holdout)
    )
    return _select_predictions(score_quality(docs, model), is_holdout, MIN_QUALITY)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return _select_predictions(scored, _is_toxicity_holdout(), THRESHOLD)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    contamination = measure_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    files = write_token_files(
        docs,
        create_scratch_folder(spark),
        _tokenizer_file(),
        end_id=2,
        metadata=[name for name in ("lang", "source") if name in docs.columns],
    )
    checksum = ids_checksum(spark, "ids").alias("ids_crc32")
    return write_wide_stage(
        files.documents().select("doc_id", "start", "n_tokens", checksum)
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return get_packed_pieces(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    docs = read_table(spark, sf_dir, "documents")
    results = apply_quality_rules(docs, learned_quality_rules(spark, sf_dir))
    return results.select("doc_id", *REPORTED_COUNTS, "base_failed", "kept", "score")


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count and stratified by source."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(records, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of common names."""
    common_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    base_spans = F.filter("spans", lambda span: span["template"].isin(common_ids))
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def learned_quality_rules(spark: SparkSession, sf_dir: str) -> QualityRules:
    """Fit quality rules on the labelled documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    return fit_quality_rules(docs, _read_labels(spark, sf_dir, "quality"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in `sf_dir`, excluding the holdout set."""
    labels = _read_labels(spark, sf_dir, "toxic").filter(~_is_toxicity_holdout())
    return fit_toxicity_model(read_table(spark, sf_dir, "documents"), labels)


def pack_for_training(docs: DataFrame) -> PackingResult:
    """Pack documents into training sequences."""
    return pack_documents(docs, _tokenizer_file(), end_id=0, capacity=SEQUENCE_TOKENS)


def get_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return each piece's checksum, sequence and offset in that sequence."""
    packing = pack_for_training(docs)
    pieces = packing.pieces.withColumn(
        "ids_crc32", ids_checksum(docs.sparkSession, "ids")
    )
    pieces = write_wide_stage(pieces.drop("ids"))
    return pieces.join(packing.placements, "piece_id").drop("piece_id")


def _read_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def _tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER}")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
