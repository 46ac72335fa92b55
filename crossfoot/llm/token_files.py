"""Parquet storage for a tokenized corpus, laid out for predicate pushdown and column pruning.

`<location>/tokens` has one row per document in ascending `doc_id` order, with token ids in an array
column. Small row groups and pages, with page indexes on the sorted columns, let readers skip to
specific documents or token ranges; lengths and metadata can be read without scanning the ids.
`<location>/parts` stores the global token offset of each sorted partition. It is written last, so
it also serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossfoot.llm.batches import use_small_batches, sanitize_text
from crossfoot.llm.tokenizing import make_batch_encoder


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding settings. Offsets and lengths are always delta-encoded."""

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "snappy"

    def options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer, which always writes page indexes."""
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown id encoding: {self.id_encoding}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large, so check page sizes sooner than the default of 100 rows.
            "parquet.page.size.row.check.min": 4,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A reader for a corpus written by `write_token_files`."""

    spark: SparkSession
    location: str

    def documents(self) -> DataFrame:
        """Read `doc_id`, `start` (global token offset), `n_tokens`, `ids` and any `metadata`.

        Filters on `doc_id` and column projections are pushed down to the Parquet scan.
        """
        return self._placed(self._read("tokens"))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Read the `documents` that overlap the token range [start, stop), clipped to it."""
        parts = self._read("parts").filter(
            (F.col("base") < stop) & (F.col("limit") > start)
        )
        part_info = F.struct("part", "base")
        first, last = parts.agg(F.min(part_info), F.max(part_info)).first()
        if first is None or start >= stop:
            return self.documents().limit(0)
        part = F.col("part")
        in_range = self._read("tokens").filter(
            part.between(first.part, last.part)
            & ((part > first.part) | (F.col("part_stop") > start - first.base))
            & ((part < last.part) | (F.col("part_start") < stop - last.base))
        )
        clip_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - clip_start
        ids = F.slice(
            "ids", (clip_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return self._placed(in_range).withColumns(
            {"start": clip_start, "n_tokens": length, "ids": ids}
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # `parts` has one row per write task, so it is small enough to broadcast.
        with_offsets = tokens.join(F.broadcast(self._read("parts")), "part")
        start = (F.col("base") + F.col("part_start")).alias("start")
        metadata_cols = ["metadata"] if "metadata" in tokens.columns else []
        return with_offsets.select("doc_id", start, "n_tokens", "ids", *metadata_cols)


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Tokenize every text, append `end_id`, and write the token ids to a new location.

    Columns listed in `metadata` are nested in a struct to avoid name collisions; other columns are
    ignored. Null or empty texts encode to just `end_id`, and long texts are never split across
    rows. Rows are sorted by `doc_id`, nulls first, with a text hash as the tiebreaker. Duplicate
    rows are preserved. Empty input produces a readable, empty corpus.
    """
    spark = docs.sparkSession
    encode = make_batch_encoder(spark, tokenizer_path, end_id)
    metadata_cols = [F.struct(*metadata).alias("metadata")] if metadata else []
    sort_keys = ["doc_id", F.xxhash64("text")]
    # Sort before tokenizing, since texts are smaller than their token ids. Including the input
    # partition id spreads duplicate rows across partitions.
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text(), *metadata_cols)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, ids in encode(batches):
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            passthrough_cols = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            token_cols = {
                "part": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "part_start": offsets[:-1],
                "part_stop": offsets[1:],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
            yield pa.record_batch(passthrough_cols | token_cols)

    schema = (
        f"{sorted_docs.drop('text').schema.toDDL()}, "
        "part int, part_start long, part_stop long, n_tokens long, ids array<int>"
    )
    tokens = sorted_docs.mapInArrow(encode_partition, schema)
    with use_small_batches(spark):
        tokens.write.options(**layout.options()).parquet(f"{location}/tokens")

    stored_tokens = spark.read.parquet(f"{location}/tokens")
    part_sizes = stored_tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    limit = F.sum("size").over(Window.orderBy("part"))
    parts = part_sizes.select(
        "part", (limit - F.col("size")).alias("base"), limit.alias("limit")
    )
    parts.write.parquet(f"{location}/parts")
    return TokenFiles(spark, location)
