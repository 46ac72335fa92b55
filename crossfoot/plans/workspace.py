"""Workspace storage for the jobs' ledger, outboxes, reports and checkpoints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.operators import tracker
from crossfoot.operators.ledger import (
    get_max_id,
    build_ledger_entries,
    update_column_by_id,
)
from crossfoot.operators.numbering import add_row_numbers
from crossfoot.session import scoped_settings
from crossfoot.sources import schemas
from crossfoot.sources.files import Folder
from crossfoot.sources.scratch import create_scratch_folder, materialize_parquet
from crossfoot.sources.stored import Dates, StoredTable, collect_distinct_dates

# These settings let Spark compute a simple MIN, MAX or COUNT from Parquet footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Ledger(StoredTable):
    """The stored failure ledger, partitioned by cycle date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, date_column="cycle_date")

    def create_empty(self, schema: str = schemas.LEDGER) -> None:
        """Create an empty ledger with its seven-column schema if it does not exist.

        New rows get the next id. Status defaults to Unresolved and `created_at` to the insert time.
        """
        super().create_empty(schema)

    def last_id(self) -> int:
        """Return the maximum id, using Parquet statistics to avoid scanning rows."""
        with scoped_settings(self.spark, _AGGREGATE_PUSHDOWN_CONF):
            return get_max_id(self.read())

    def insert(self, failures_df: DataFrame, run_time: dt.datetime) -> None:
        """Append rows with new ids, ordered by all input columns. Missing columns get defaults."""
        numbered_df = add_row_numbers(failures_df, failures_df.columns, "position")
        self.append(build_ledger_entries(numbered_df, self.last_id(), run_time))

    def update(
        self, updates_df: DataFrame, column: str, dates: Dates | None = None
    ) -> None:
        """Update one column by id, rewriting only the affected date partitions.

        `updates_df` holds `id`, `cycle_date` and the new value. It is evaluated twice unless
        `dates` is given, so it should be cheap to compute.
        """
        if dates := (
            collect_distinct_dates(updates_df, "cycle_date") if dates is None else dates
        ):
            self.replace_dates(
                update_column_by_id(self.read(dates), updates_df, column), dates
            )


class Outbox(StoredTable):
    """An outbox of tracker requests in which each key is enqueued at most once.

    Jobs do not call the tracker directly: Spark retries tasks, and a retried call would create a
    duplicate ticket. A sender delivers the requests and stores the responses as receipts.

    If each key belongs to a single date, the outbox is partitioned by that date, and adding
    requests reads only the matching partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, date_column: str | None = None
    ) -> None:
        super().__init__(spark, path, date_column)
        self.key = key

    def add(self, requests_df: DataFrame, dates: Dates | None = None) -> None:
        """Append requests with new keys. Expects one row per key; pass their `dates` if known."""
        self.create_empty(requests_df.schema)
        if self.date_column is not None and dates is None and self.version().folders:
            requests_df = materialize_parquet(requests_df)
            dates = collect_distinct_dates(requests_df, self.date_column)
        if dates is None or dates:
            self.append(requests_df.join(self.read(dates), self.key, "anti"))
            self.compact()

    def unanswered(
        self, receipts_df: DataFrame, done: DataFrame | None = None
    ) -> DataFrame:
        """Return the requests pending delivery, each with its next `attempt` number.

        A request is pending if it was never accepted and either has no receipt or last failed with
        a timeout, throttling or a server error. A request may have succeeded even though its
        response was lost, so `done` can exclude keys that are known to be complete.
        """
        requests_df = self.read()
        if done is not None:
            requests_df = requests_df.join(
                done.select(self.key).distinct(), self.key, "anti"
            )
        states_df = requests_df.join(
            tracker.compute_delivery_states(receipts_df, self.key), self.key, "left"
        )
        pending_df = states_df.filter(
            F.isnull("attempts") | (F.col("action") == tracker.RETRY)
        )
        attempt = F.coalesce("attempts", F.lit(0)) + 1
        return pending_df.select(*requests_df.columns, attempt.alias("attempt"))


class Workspace:
    """The stored tables under one root folder, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.ledger = Ledger(spark, self.path("ledger"))
        self.check_outcomes = self.table("check_outcomes", "cycle_date")
        self.ticket_outbox = Outbox(
            spark, self.path("ticket_outbox"), "summary", "cycle_date"
        )
        self.comment_outbox = Outbox(
            spark, self.path("comment_outbox"), "issue_key", "cycle_date"
        )
        self.close_outbox = Outbox(spark, self.path("close_outbox"), "issue_key")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace that lasts for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of a table or streaming checkpoint."""
        return f"{self.root}/{name}"

    def new_model_path(self, name: str) -> str:
        """Return a timestamped path for a new model version, preserving earlier versions."""
        return self.path(
            f"models/{name}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
        )

    def table(self, name: str, date_column: str | None = None) -> StoredTable:
        """Return a handle to a table in this workspace, which may not exist yet."""
        return StoredTable(self.spark, self.path(name), date_column)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the rows read back from storage."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def unused_folders(self) -> list[str]:
        """List the folders no longer referenced by any table, for a retention job to delete."""
        tables = map(self.table, Folder(self.spark, self.root).names())
        return [
            path
            for table in tables
            if table.exists()
            for path in table.unused_folders()
        ]
