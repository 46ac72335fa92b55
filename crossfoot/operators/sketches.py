"""Theta sketches, Bloom filters and sampling for approximate comparison of table keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.logic import all_of, is_true
from crossfoot.operators.compare import TablePair
from crossfoot.operators.joins import lookup

# A theta sketch with 2 ** 16 entries takes about 0.5 MB and has a relative error of about 0.4%.
SKETCH_LOG_SIZE = 16
SKETCH_MERGE_GROUPS = 256

# A Bloom filter block is eight 64-bit words plus its index: 72 bytes for 20 keys. Each key sets
# one bit per word, giving a false positive rate of about 1 in 10,000.
FILTER_WORDS = 8
KEYS_PER_BLOCK = 20


def build_key_sketch(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with a theta `sketch` of the non-null keys.

    Partial sketches are merged in two stages so that no single task has to read them all.
    """
    partial_sketches = (
        df.select(
            key, (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(F.theta_sketch_agg(key, SKETCH_LOG_SIZE).alias("sketch"))
    )
    return partial_sketches.agg(
        F.theta_union_agg("sketch", SKETCH_LOG_SIZE).alias("sketch")
    )


def estimate_overlap(source_sketch: DataFrame, target_sketch: DataFrame) -> DataFrame:
    """Estimate each side's distinct key count and the number of keys found only on that side."""
    source = source_sketch.toDF("source")
    target = target_sketch.toDF("target")
    sketches = source.unionByName(target, allowMissingColumns=True).agg(
        F.max("source").alias("source"), F.max("target").alias("target")
    )
    measures = {
        "source_keys": F.col("source"),
        "target_keys": F.col("target"),
        "source_only": F.theta_difference("source", "target"),
        "target_only": F.theta_difference("target", "source"),
    }
    estimates = [
        F.theta_sketch_estimate(sketch).alias(name) for name, sketch in measures.items()
    ]
    return sketches.select(*estimates).unpivot(
        [], list(measures), "measure", "estimate"
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a split-block Bloom filter of the keys, as a table of blocks.

    The filter grows with the table, so it stays distributed: it is built by an aggregation and
    probed by a join. Every row repeats the block count in `blocks`, which Parquet stores once.
    """
    num_blocks = F.lit(max(1, math.ceil(df.count() / KEYS_PER_BLOCK))).cast("long")
    words = [F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks(key).items()]
    return (
        df.groupBy(_bloom_block_index(key, num_blocks))
        .agg(*words)
        .withColumn("blocks", num_blocks)
    )


def find_keys_not_in_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the non-null keys definitely absent from the filter, with their `source_rows` count.

    `bloom_filter` comes from `build_bloom_filter`. It is probed first, so only the few missing
    keys are shuffled for counting.
    """
    first_block = bloom_filter.select("blocks").first()
    num_blocks = F.lit(first_block.blocks if first_block else 1)
    keys = df.filter(F.col(key).isNotNull()).select(
        key, _bloom_block_index(key, num_blocks)
    )
    all_bits_set = all_of(
        F.col(word).bitwiseAND(mask) != 0
        for word, mask in _bloom_bit_masks(key).items()
    )
    missing_keys = lookup(keys, bloom_filter, ["block"]).filter(~is_true(all_bits_set))
    return missing_keys.groupBy(key).agg(F.count("*").alias("source_rows"))


def sample_keys(pair: TablePair, fraction: float, seed: int = 0) -> TablePair:
    """Filter both sides to the same hash-based sample of keys, before any shuffle."""
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *pair.keys), 11
    ) / float(1 << 53)
    return pair.on_both(lambda df: df.filter(normalized_hash < fraction))


def compute_bad_key_rate(verdicts: DataFrame) -> DataFrame:
    """Return a single row with the sampled key count and the count and rate of non-equal keys."""
    bad_keys = F.count_if(F.col("verdict") != "equal").alias("bad_keys")
    counts = verdicts.agg(F.count("*").alias("sampled_keys"), bad_keys)
    return counts.withColumn("bad_rate", F.try_divide("bad_keys", "sampled_keys"))


def _bloom_block_index(key: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks).alias("block")


def _bloom_bit_masks(key: str) -> dict[str, Column]:
    """Return a key's single-bit mask for each word, selected by six bits of a second hash."""
    bit_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    return {
        f"word_{word}": F.call_function(
            "shiftleft",
            one,
            F.shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int"),
        )
        for word in range(FILTER_WORDS)
    }
