"""Helpers for processing a text column with NumPy in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.session import scoped_settings
from crossfoot.sources.scratch import materialize_with_shuffle_cleanup
from crossfoot.sources.shipping import ship_library

CHUNK_BYTES = 1 << 20

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def sanitize_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to row-aligned chunks of `text` and `extra_columns`."""
    ship_library(spark)

    @F.arrow_udf(return_type)
    def process_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_texts(columns[0], chunk_bytes)
        results = [func(*[column[chunk] for column in columns]) for chunk in chunks]
        release_memory()
        return pa.concat_arrays(results)

    return process_chunks(sanitize_text(), *extra_columns)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce batch sizes for wide rows, since Spark's defaults assume narrow ones."""
    return scoped_settings(spark, _SMALL_BATCH_CONF)


def write_wide_stage(df: DataFrame) -> DataFrame:
    """Run `materialize_with_shuffle_cleanup` with small batch sizes."""
    with use_small_batches(df.sparkSession):
        return materialize_with_shuffle_cleanup(df)


def release_memory() -> None:
    """Release unused Arrow memory, which a reused worker would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()


def with_struct_fields(
    docs: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns."""
    return docs.withColumns({name: struct[name] for name in field_names})


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices totalling at most `max_size`. Oversized items get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Chunk texts by byte length with `chunk_by_size`, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()
