"""Shared utilities for running streaming jobs and updating their output tables.

No job uses a watermark, because dropping late rows would make the reconciliation incorrect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crossfoot.operators.joins import last_per_key
from crossfoot.session import scoped_settings
from crossfoot.sources.frames import create_empty_df
from crossfoot.sources.stored import StoredTable

# State grows with the number of keys, so it is kept on disk instead of the executors' heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_ID_COLUMN = "batch_id"
_INITIAL_BATCH_ID = -1


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler, checkpoint and result reader.

    Spark may replay the last batch after a restart, so `on_batch` must be idempotent.
    """

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    checkpoint: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint. Accepts `DataStreamWriter.trigger` arguments."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self.on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
        )
        spark = self.stream.sparkSession
        settings = {
            name: spark.conf.get(name, value) for name, value in STATE_DEFAULTS.items()
        }
        with scoped_settings(spark, settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        if not any(progress.numInputRows for progress in query.recentProgress):
            # An empty batch creates the tables if no data has ever arrived; otherwise it is a replay.
            self.on_batch(
                create_empty_df(self.stream.sparkSession, self.stream.schema),
                _INITIAL_BATCH_ID,
            )
        return self.result()


def append_batch(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch exactly once, then compact the table to avoid accumulating small folders."""
    if table.append(df, batch_id):
        table.compact()


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch appends only the keys it updates. Small batches are compacted together, and merged
    into the base data only once they match its row count. Reads return the row with the highest
    `version` for each key, which defaults to the row from the latest batch.
    """

    def __init__(
        self,
        table: StoredTable,
        keys: Sequence[str],
        version: Sequence[str] = (_BATCH_ID_COLUMN,),
    ) -> None:
        self.table = table
        self.keys = keys
        self.version = version

    def create(self, df: DataFrame) -> None:
        """Create the table from initial rows, one per key, if it does not exist."""
        self.table.create(
            df.withColumn(_BATCH_ID_COLUMN, F.lit(_INITIAL_BATCH_ID).cast("long"))
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have one row per key."""
        if self.table.append(
            df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("long")), batch_id
        ):
            self.table.compact(self._latest)
        else:
            # A replayed batch is already stored, but must still run for Spark to commit its state.
            df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Return the current rows, deduplicating only keys written after the base data."""
        version = self.table.version()
        df = self.table.read_folders(version, version.folders[:1])
        if version.folders[1:]:
            updates_df = self.table.read_folders(version, version.folders[1:])
            updated_keys_df = updates_df.select(
                *[F.col(key).alias(f"_{key}") for key in self.keys]
            )
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys
            ]
            candidates_df = df.join(updated_keys_df, join_condition, "semi").union(
                updates_df
            )
            df = df.join(updated_keys_df, join_condition, "anti").union(
                self._latest(candidates_df)
            )
        return df.drop(_BATCH_ID_COLUMN)

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, self.version)
