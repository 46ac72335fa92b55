"""Join and deduplication helpers that preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.session import get_shuffle_partitions

# Minimum row count, estimated from a sample, for a key to be considered hot.
HOT_KEY_ROWS = 10_000
SAMPLE_FRACTION = 0.001
# Keys beyond this limit each hold under 0.5% of rows and are left to adaptive execution (AQE).
MAX_SALTED_KEYS = 256

_KEY_BIT, _SALT = "_key_bit", "_salt"

_MAX_CACHED_SAMPLES = 1024
# Keyed by application ID, semantic hash of the sample's plan and estimated input size.
_hot_hash_cache: dict[tuple[str, int, int], list[int]] = {}


def splittable_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions are always eligible for splitting by AQE.

    AQE splits only if both inputs come directly from a shuffle and nothing downstream relies on
    the join's partitioning. This rules out joins where `table` was just aggregated by the key, or
    where the result is. Adding one bit of the key's hash to the join key forces a separate
    partitioning.

    Null keys never match. The columns of `rows` come first, in their original order.
    """
    key_bit = (_hash_join_key(rows, table, on) < 0).alias(_KEY_BIT)
    joined = rows.select("*", key_bit).join(
        table.select("*", key_bit), [*on, _KEY_BIT], how
    )
    return joined.select(*_joined_columns(rows, table, on, how))


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left, inner, semi or anti join, salting the hot keys of `rows`.

    AQE detects skew by compressed size, so it misses large numbers of identical rows. Hot keys are
    salted by input partition ID, which is stable across task retries, and the matching `table` row
    is replicated for each salt value. Sampling only selects the keys to salt; no rows are lost.
    With no hot keys this is a plain join, so tables bucketed by the join key need no shuffle.

    Hot key detection rescans the key columns, so `rows` should be a scan or checkpoint.
    The detected keys are cached for later joins of the same rows on the same key.
    """
    hot_hashes = []
    if not _will_be_broadcast(table):
        key_hash = _hash_join_key(rows, table, on)
        hot_hashes = _find_hot_hashes(rows.select(*on), key_hash)
    if not hot_hashes:
        return rows.join(table, list(on), how).select(
            *_joined_columns(rows, table, on, how)
        )
    num_salts = F.when(
        key_hash.isin(hot_hashes), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_rows = rows.withColumn(_SALT, F.spark_partition_id() % num_salts)
    replicated_table = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return splittable_join(salted_rows, replicated_table, [*on, _SALT], how).drop(_SALT)


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Use `lookup` to keep rows whose key exists in `other`, which may have duplicate keys."""
    return lookup(rows, other.select(*on).distinct(), on, "semi")


def with_exists_flag(
    rows: DataFrame, other: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Use `lookup` to add a boolean column indicating whether each row's key exists in `other`."""
    existing_keys = other.select(*on).distinct().withColumn(flag_column, F.lit(True))
    return lookup(rows, existing_keys, on).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def repartition_for_fanout(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    AQE sizes tasks by their input, so it would allocate too few tasks to such a step.
    """
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), F.xxhash64(*columns)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order_by` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def _joined_columns(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> list[str]:
    right_columns = (
        []
        if how in ("semi", "anti")
        else [name for name in table.columns if name not in on]
    )
    return rows.columns + right_columns


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table is within the auto-broadcast threshold, avoiding a join shuffle."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def _estimated_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _hash_join_key(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key using both sides' common types, since int and bigint hash differently."""
    common_schema = rows.select(*on).union(table.select(*on)).schema
    return F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )


def _find_hot_hashes(keys_df: DataFrame, key_hash: Column) -> list[int]:
    # PySpark ignores the seed unless the fraction is also passed as a keyword argument.
    sample_counts = (
        keys_df.sample(fraction=SAMPLE_FRACTION, seed=0).groupBy(key_hash).count()
    )
    hot_keys = sample_counts.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    app_id = keys_df.sparkSession.sparkContext.applicationId
    cache_key = app_id, hot_keys.semanticHash(), _estimated_bytes(keys_df)
    if (hashes := _hot_hash_cache.get(cache_key)) is None:
        hashes = [
            row[0] for row in hot_keys.orderBy(F.desc("count")).take(MAX_SALTED_KEYS)
        ]
        if len(_hot_hash_cache) >= _MAX_CACHED_SAMPLES:
            _hot_hash_cache.clear()
        _hot_hash_cache[cache_key] = hashes
    return hashes


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate with an aggregate instead of a window, so each task shuffles one row per key."""
    values = F.struct(*[name for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )
