"""Named Parquet inputs, read in batch or as streams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from crossfoot.sources.files import Folder
from crossfoot.sources.schemas import SCHEMAS
from crossfoot.sources.stored import StoredTable


class Tables(Mapping[str, DataFrame]):
    """Input tables by name, read with their declared schema or, if none, an inferred one.

    A location may also point to a `StoredTable`, such as a repaired target, in which case its
    latest version is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str],
        schemas: Mapping[str, str] = SCHEMAS,
    ) -> None:
        self.spark = spark
        self.locations = dict(locations)
        self.schemas = schemas

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, names: Iterable[str] = SCHEMAS
    ) -> Tables:
        """Map each table name to `<folder>/<name>.parquet`, which may be a file or a folder."""
        return cls(spark, {name: f"{folder}/{name}.parquet" for name in names})

    def __getitem__(self, name: str) -> DataFrame:
        if (stored_table := StoredTable(self.spark, self.locations[name])).exists():
            return stored_table.read()
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(self.locations[name])

    def __contains__(self, name: object) -> bool:
        return name in self.locations

    def __iter__(self) -> Iterator[str]:
        return iter(self.locations)

    def __len__(self) -> int:
        return len(self.locations)

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream that includes both existing and newly arriving files."""
        location = self.locations[name]
        if Folder(self.spark, location).is_file():
            # The file source rejects a single-file path but accepts a glob that matches it.
            location = re.sub(r"[^/]+$", r"{\g<0>}", location)
        reader = self.spark.readStream.schema(self.schemas[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(location)
