"""Near-duplicate detection by weighted MinHash.

Exact duplicates are merged first. Texts are then converted to TF-IDF vectors of word shingles
(`shingles`), which down-weights boilerplate. LSH banding of consistent weighted samples generates
candidate pairs (`weighted_sampling`), which are verified by exact Jaccard similarity
(`neighbourhoods`). The clusters are the connected components of the verified pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.batches import unique_column_name, sanitize_text
from crossfoot.llm.neighbourhoods import PART_SHINGLES, verified_links
from crossfoot.llm.shingles import TfIdfWeighting, build_shingle_vectors, text_digest
from crossfoot.llm.weighted_sampling import band_keys
from crossfoot.operators.graph import connected_components
from crossfoot.operators.joins import lookup
from crossfoot.sources.scratch import materialize_with_shuffle_cleanup


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Two texts match if their TF-IDF weighted or unweighted shingle similarity reaches `threshold`.
    Weighted similarity tolerates differing boilerplate. However, the more often a page is copied,
    the less its shingles weigh relative to each copy's edits, whereas unweighted similarity is
    independent of the rest of the corpus.

    For a pair with weighted similarity `s`, the LSH false negative probability is at most
    `(1 - s ** band_size) ** bands`: by default 3 in a million at the threshold. Every shingle
    keeps at least the fraction `idf_floor` of a unique shingle's weight. With the defaults, a pair
    at the unweighted threshold therefore has `s >= 2/3` and is missed at most once in 90 times.
    That worst case requires edits shared with a few other texts. `block_bytes` and
    `part_shingles` limit memory use per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    bands: int = 32
    band_size: int = 5
    block_bytes: int = 4 << 20
    part_shingles: int = PART_SHINGLES


def cluster_near_duplicates(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `class_id`, `class_size` and `is_duplicate` per row.

    A cluster contains transitively connected near duplicates. Its `class_id` is the minimum
    `doc_id` (nulls last), and all its other documents are flagged as duplicates. ASCII case and
    punctuation are ignored, and the similarity threshold is inclusive.

    A text shorter than a shingle is treated as one shingle, and long texts are not truncated.
    Texts without words, including null or empty ones, cluster only with identical texts. Duplicate
    rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    return _build_clusters(docs, config).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep one unchanged row, the first by id, per cluster from `cluster_near_duplicates`.

    Only the duplicates' keys are joined back. If they fit within Spark's broadcast threshold, the
    documents are filtered without a shuffle.
    """
    join_key = unique_column_name(docs, "document")
    cluster_members = _build_clusters(docs, config).filter(F.col("class_size") > 1)
    key_counts = cluster_members.groupBy(
        F.struct("doc_id", "digest").alias(join_key), "is_duplicate"
    ).count()
    key_counts = materialize_with_shuffle_cleanup(key_counts)
    keyed_docs = docs.withColumn(join_key, F.struct("doc_id", text_digest()))
    # Deduplicate only if needed: it sorts every text twice, and most tables have no duplicate keys.
    if not key_counts.filter(F.col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates([join_key])
    return keyed_docs.join(
        key_counts.filter("is_duplicate").select(join_key), join_key, "anti"
    ).drop(join_key)


def _build_clusters(docs: DataFrame, config: MatchingConfig) -> DataFrame:
    doc_digests = materialize_with_shuffle_cleanup(
        docs.select(
            "doc_id", text_digest(), F.octet_length(sanitize_text()).alias("bytes")
        )
    )
    distinct_texts = doc_digests.select("digest", "bytes").distinct()
    num_texts, total_bytes = distinct_texts.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()

    weighting = TfIdfWeighting(num_texts, config.shingle_words, config.idf_floor)
    num_blocks = max(1, math.ceil(total_bytes / config.block_bytes))
    vectors = build_shingle_vectors(docs, weighting, config.threshold, num_blocks)
    buckets = band_keys(config.bands, config.band_size)
    edges = verified_links(vectors, buckets, config.threshold, config.part_shingles)
    components = connected_components(
        materialize_with_shuffle_cleanup(edges), "digest", "root"
    )
    return _assign_clusters(
        doc_digests, materialize_with_shuffle_cleanup(components.toDF("digest", "root"))
    )


def _assign_clusters(doc_digests: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each row to a cluster. `components` maps each non-root `digest` to its `root`."""
    doc_roots = materialize_with_shuffle_cleanup(
        lookup(doc_digests, components, ["digest"]).select(
            "doc_id", "digest", F.coalesce("root", "digest").alias("root")
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")
    clusters = doc_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    # Most documents form singleton clusters, which need no row in the lookup table.
    clusters = materialize_with_shuffle_cleanup(
        clusters.filter(F.col("class_size") > 1)
    )
    canonical_key = F.coalesce("first", sort_key)
    return lookup(doc_roots, clusters, ["root"]).select(
        "doc_id",
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (sort_key != canonical_key).alias("is_duplicate"),
        "digest",
    )
