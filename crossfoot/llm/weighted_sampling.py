"""Improved consistent weighted sampling (Ioffe, 2010) and LSH band keys built from its samples.

Two weighted sets draw the same sample with a probability equal to their weighted Jaccard
similarity.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from crossfoot.llm.batches import to_list_array, sizes_to_offsets, flatten_list_array
from crossfoot.llm.words import HASH_MULTIPLIER

_TABLE_BITS = 18
_KEY_BATCH_SIZE = 256
_UNSHARED_KEY = np.uint64(0)


def draw_consistent_samples(
    keys: np.ndarray, weights: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw `count` samples from positively weighted 64-bit hashes and return (keys, levels)."""
    min_log_a = np.full(count, np.inf, np.float32)
    sampled_keys = np.zeros(count, np.uint64)
    levels = np.zeros(count, np.int64)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    sample_indices = np.arange(count)
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch = slice(start, start + _KEY_BATCH_SIZE)
        r, log_c, beta = _draw_random_params(keys[batch], count)
        t = np.floor(log_weights[batch] / r + beta)
        log_a = log_c - r * (t - beta + 1)
        min_indices = log_a.argmin(0)
        is_new_min = log_a[min_indices, sample_indices] < min_log_a
        coords = min_indices[is_new_min], sample_indices[is_new_min]
        min_log_a[is_new_min], sampled_keys[is_new_min], levels[is_new_min] = (
            log_a[coords],
            keys[batch][coords[0]],
            t[coords],
        )
    return sampled_keys, levels


def band_keys(num_bands: int, band_size: int) -> Column:
    """Return the LSH band keys for each row of `build_shingle_vectors`.

    Bands that sampled shingles unique to the text cannot match another row and are dropped. Those
    shingles are weighted by only the mean IDF of the text's shared shingles, so a heavily
    duplicated text loses no more bands to edits than a rare one.
    """

    @F.arrow_udf("array<long>")
    def sample_bands(
        shingles: pa.Array, tf: pa.Array, idf: pa.Array, unshared_counts: pa.Array
    ) -> pa.Array:
        hashes, offsets = flatten_list_array(shingles)
        term_counts = flatten_list_array(tf)[0]
        tfidf = term_counts * flatten_list_array(idf)[0]
        band_hashes = []
        for start, stop, unshared_count in zip(
            offsets, offsets[1:], unshared_counts.to_numpy()
        ):
            keys = hashes[start:stop].view(np.uint64)
            weights = tfidf[start:stop]
            if unshared_count > 0:
                mean_idf = weights.sum() / term_counts[start:stop].sum()
                keys = np.append(keys, _UNSHARED_KEY)
                weights = np.append(weights, unshared_count * mean_idf)
            band_hashes.append(
                _hash_bands(
                    *draw_consistent_samples(keys, weights, num_bands * band_size),
                    num_bands,
                )
            )
        return to_list_array(
            np.concatenate(band_hashes).view(np.int64),
            sizes_to_offsets([*map(len, band_hashes)]),
        )

    return sample_bands("shingles", "tf", "idf", "private_count")


def _hash_bands(keys: np.ndarray, levels: np.ndarray, num_bands: int) -> np.ndarray:
    hashes = np.arange(num_bands, dtype=np.uint64)
    for samples in (keys + levels.view(np.uint64)).reshape(-1, num_bands):
        hashes = hashes * HASH_MULTIPLIER + samples
    return hashes[(keys.reshape(-1, num_bands) != _UNSHARED_KEY).all(0)]


def _draw_random_params(keys: np.ndarray, count: int) -> list[np.ndarray]:
    """Return `count` values of r, ln c and beta for each key.

    Separate bit ranges of the key give its offset into each table of random numbers, which is much
    cheaper than seeding a generator for every key and sample.
    """
    return [
        table[(keys >> table_index * _TABLE_BITS) % (1 << _TABLE_BITS)]
        for table_index, table in enumerate(_get_random_tables(count))
    ]


@cache
def _get_random_tables(count: int) -> list[np.ndarray]:
    # Unlike the newer generators, RandomState is reproducible across NumPy versions.
    rng = np.random.RandomState(0)
    size = (1 << _TABLE_BITS) + count
    tables = rng.gamma(2, size=size), np.log(rng.gamma(2, size=size)), rng.rand(size)
    return [sliding_window_view(table.astype(np.float32), count) for table in tables]
