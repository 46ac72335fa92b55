"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old files first, so an interrupted write loses data and a
job cannot read the table it is replacing. Instead, every write goes to a new folder and then
commits a small manifest listing the folders, or individual files, that make up the table:

    <path>/data/write_id=<id>/[<column>=<date>/]part-*.parquet
    <path>/versions/<number>.json

Files are never deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossfoot.session import scoped_settings
from crossfoot.sources.files import Folder
from crossfoot.sources.frames import create_empty_df

Dates = Collection[dt.date | None]

# Appends are compacted once a table, or one of its date partitions, has more folders than this.
MAX_FOLDERS = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """The manifest of a table version. `batch_id` is the last committed micro-batch."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batch_id: int | None = None


class StoredTable:
    """A versioned Parquet table, optionally partitioned by a date column."""

    def __init__(
        self, spark: SparkSession, path: str, date_column: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.date_column = date_column
        self._versions = Folder(spark, f"{path}/versions")
        self._last_seen = Version()

    def version(self, number: int | None = None) -> Version:
        """Return a version, by default the latest. Version 0 is the table before any write."""
        number = self._latest_number() if number is None else number
        if number in (0, self._last_seen.number):
            return self._last_seen if number else Version()
        self._last_seen = Version(**json.loads(self._versions.read_text(_file(number))))
        return self._last_seen

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._versions.has(_file(1))

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the current snapshot, optionally only `dates`. Later writes do not affect it."""
        version = self.version()
        folders = (
            version.folders if dates is None else self._of_dates(version.folders, dates)
        )
        return self.read_folders(version, folders)

    def read_folders(
        self, version: Version, folders: Sequence[str], *metadata_cols: Column
    ) -> DataFrame:
        """Read the given folders of a version, adding `metadata_cols` such as the source file."""
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(version.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        # Use one file listing task per core instead of one per folder.
        cores = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores
        }
        with scoped_settings(self.spark, listing_conf):
            df = reader.parquet(*[f"{self.path}/data/{folder}" for folder in folders])
        return df.select(*schema.names, *metadata_cols)

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist."""
        if not self.exists():
            self._publish(Version(), rows.schema, self._write(rows))

    def create_empty(self, schema: StructType | str) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists():
            self.clear(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    def clear(self, schema: StructType) -> None:
        """Truncate the table and set its schema."""
        self._publish(self.version(), schema, [])

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace all rows. `rows` may be derived from this table."""
        self._publish(self.version(), rows.schema, self._write(rows), batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Append rows unless `batch_id` is already committed. Return whether they were written."""
        base = self.version()
        if None not in (batch_id, base.batch_id) and batch_id <= base.batch_id:
            # Spark replays only the last micro-batch, so a lower ID means the batch IDs were reset.
            if 0 <= batch_id < base.batch_id:
                raise ValueError(
                    f"{self.path} is ahead of its stream; was the checkpoint lost?"
                )
            return False
        rows = _align_schema(rows, base)
        self._publish(base, rows.schema, base.folders + self._write(rows), batch_id)
        return True

    def replace_dates(self, rows: DataFrame, dates: Dates) -> None:
        """Overwrite the given date partitions with `rows`. A date without new rows is emptied."""
        base = self.version()
        replaced_folders = set(self._of_dates(base.folders, dates))
        rows = _align_schema(rows, base)
        new_folders = self._write(rows)
        if self._of_dates(new_folders, dates) != new_folders:
            raise ValueError("some rows lie outside the dates that they are to replace")
        retained_folders = [
            folder for folder in base.folders if folder not in replaced_folders
        ]
        self._publish(base, rows.schema, retained_folders + new_folders)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Atomically delete the rows matching `keys` and insert `rows` in an unpartitioned table.

        Only the key columns are fully scanned. Only files with a matching key are rewritten.
        """
        if self.date_column is not None:
            raise ValueError(f"{self.path} is stored by date; use replace_dates")
        base, matched_files = self.version(), set()
        if base.folders:
            file_col = F.concat_ws(
                "/", _write_folder_name(), "_metadata.file_name"
            ).alias("_file")
            matched_df = self.read_folders(base, base.folders, file_col).join(
                keys, keys.columns, "semi"
            )
            matched_files = {
                name for (name,) in matched_df.select("_file").distinct().collect()
            }
        unmatched_df = self.read_folders(base, sorted(matched_files)).join(
            keys, keys.columns, "anti"
        )
        rows = _align_schema(unmatched_df.unionByName(rows), base)
        matched_folders = set(map(_parse_write_folder, matched_files))
        retained_paths = [
            entry
            for folder in base.folders
            for entry in (
                self._files_in(folder) if folder in matched_folders else [folder]
            )
            if entry not in matched_files
        ]
        self._publish(base, rows.schema, retained_paths + self._write(rows))

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact date partitions, or an unpartitioned table, with over `MAX_FOLDERS` folders.

        In an unpartitioned table, a write is skipped while it has more rows than all smaller ones
        combined. A row is thus rewritten only when its write doubles, regardless of batch count.
        """
        base = self.version()
        if self.date_column is not None:
            folder_counts = Counter(map(_parse_partition_date, base.folders))
            if fragmented_dates := [
                date for date, count in folder_counts.items() if count > MAX_FOLDERS
            ]:
                self.replace_dates(
                    transform(self.read(fragmented_dates)), fragmented_dates
                )
        elif len(set(map(_parse_write_folder, base.folders))) > MAX_FOLDERS:
            df = self.read_folders(
                base, base.folders, _write_folder_name().alias("_write")
            )
            large_writes = _find_dominant_writes(
                dict(df.groupBy("_write").count().collect())
            )
            retained_paths = [
                name
                for folder in large_writes
                for name in base.folders
                if _parse_write_folder(name) == folder
            ]
            paths_to_compact = [
                name
                for name in base.folders
                if _parse_write_folder(name) not in large_writes
            ]
            compacted_df = transform(self.read_folders(base, paths_to_compact))
            self._publish(
                base, compacted_df.schema, retained_paths + self._write(compacted_df)
            )

    def unused_folders(self) -> list[str]:
        """List paths from superseded or aborted writes, deletable once no job uses the table."""
        if not Folder(self.spark, self.path).has("data"):
            return []
        live_paths = set(self.version().folders)
        partly_live_folders, candidates = (
            set(map(_parse_write_folder, live_paths)) - live_paths,
            [],
        )
        for write_folder in Folder(self.spark, f"{self.path}/data").names():
            if self.date_column is None and write_folder not in partly_live_folders:
                candidates.append(write_folder)
            else:
                candidates += self._files_in(write_folder)
        return [
            f"{self.path}/data/{entry}"
            for entry in candidates
            if entry not in live_paths
        ]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; gapless numbering avoids a listing."""
        number, step = self._last_seen.number, 1
        while step:
            if self._versions.has(_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _write(self, rows: DataFrame) -> list[str]:
        write_folder = f"write_id=w{uuid.uuid4().hex}"
        location = f"{self.path}/data/{write_folder}"
        if self.date_column is None:
            rows.write.parquet(location)
        else:
            # Rebalancing writes few files per date while still splitting large partitions. Per-file
            # overhead dominates for small partitions, so avoid coalescing them into a single task.
            coalesce_conf = {
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
            }
            with scoped_settings(rows.sparkSession, coalesce_conf):
                rebalanced_df = rows.hint("rebalance", self.date_column)
                rebalanced_df.write.partitionBy(self.date_column).parquet(location)
        return (
            [write_folder] if self.date_column is None else self._files_in(write_folder)
        )

    def _files_in(self, write_folder: str) -> list[str]:
        """List the data files or date partition folders in a write folder."""
        names = Folder(self.spark, f"{self.path}/data/{write_folder}").names()
        return [
            f"{write_folder}/{name}"
            for name in names
            if not name.startswith(("_", "."))
        ]

    def _of_dates(self, folders: list[str], dates: Dates) -> list[str]:
        if self.date_column is None:
            raise ValueError(f"{self.path} is not stored by date")
        requested_dates = set(dates)
        return [
            folder
            for folder in folders
            if _parse_partition_date(folder) in requested_dates
        ]

    def _publish(
        self,
        base: Version,
        schema: StructType,
        folders: list[str],
        batch_id: int | None = None,
    ) -> None:
        version = Version(
            number=base.number + 1,
            schema=schema.toNullable().jsonValue(),
            folders=folders,
            batch_id=base.batch_id if batch_id is None else batch_id,
        )
        self._versions.publish_text(_file(version.number), json.dumps(asdict(version)))
        self._last_seen = version


def collect_distinct_dates(rows: DataFrame, column: str) -> list[dt.date | None]:
    """Collect a column's distinct dates: at most one per calendar day, regardless of row count."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def parse_partition_dates(folders: Collection[str]) -> set[dt.date | None]:
    """Parse partition dates from folder names without reading any data."""
    return set(map(_parse_partition_date, folders))


def is_in_dates(column: str, dates: Dates) -> Column:
    """Return a never-null predicate for whether `column` is in `dates`, which may include None."""
    in_dates = F.col(column).isin([date for date in dates if date is not None])
    return (
        F.isnull(column) | in_dates if None in dates else F.isnotnull(column) & in_dates
    )


def _file(number: int) -> str:
    return f"{number:012d}.json"


def _write_folder_name() -> Column:
    return F.concat(F.lit("write_id="), "write_id")


def _parse_write_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _find_dominant_writes(row_counts: dict[str, int]) -> list[str]:
    """Return writes, largest first, while each has more rows than all smaller ones combined."""
    large_writes = []
    remaining_rows = sum(row_counts.values())
    for write_folder in sorted(row_counts, key=row_counts.get, reverse=True)[
        : MAX_FOLDERS - 1
    ]:
        remaining_rows -= row_counts[write_folder]
        if row_counts[write_folder] <= remaining_rows:
            break
        large_writes.append(write_folder)
    return large_writes


def _parse_partition_date(folder: str) -> dt.date | None:
    partition_value = folder.rpartition("=")[2]
    return (
        None
        if partition_value == _NULL_PARTITION
        else dt.date.fromisoformat(partition_value)
    )


def _align_schema(rows: DataFrame, base: Version) -> DataFrame:
    """Align `rows` to the stored column order and types so old and new files share a schema."""
    if base.schema is None:
        return rows
    schema = StructType.fromJson(base.schema)
    if sorted(rows.columns) != sorted(schema.names):
        raise ValueError(f"expected the columns {schema.names}, got {rows.columns}")
    return rows.to(schema)
