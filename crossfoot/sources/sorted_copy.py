"""A table copy that is sorted once to enable file pruning in selective key lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.sources.frames import create_empty_df
from crossfoot.sources.scratch import create_scratch_folder

ROWS_PER_FILE = 5_000_000


class SortedCopy:
    """A copy in shared storage, split by a unique integer key into files with disjoint ranges."""

    def __init__(
        self, rows: DataFrame, key: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self.key = key
        self.location = f"{create_scratch_folder(self.spark)}/rows"
        sorted_df = (
            rows.dropna(subset=key).repartitionByRange(key).sortWithinPartitions(key)
        )
        sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            self.location
        )
        # Only one row per file is collected to the driver.
        bounds = (
            self._read(self.location)
            .groupBy("_metadata.file_name")
            .agg(F.min(key))
            .collect()
        )
        bounds.sort(key=lambda row: row[1])
        self.files = [f"{self.location}/{name}" for name, _ in bounds]
        self.first_keys = self.spark.sparkContext.broadcast(
            np.array([min_key for _, min_key in bounds], np.int64)
        )

    def around(self, keys: DataFrame) -> DataFrame:
        """Return all rows from the files that may contain one of the given keys."""
        min_keys = self.first_keys

        def find_file_index(values: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(min_keys.value, values.to_numpy(), "right") - 1
            )

        indices = keys.dropna(subset=self.key).select(
            F.arrow_udf(find_file_index, "long")(self.key)
        )
        files = [
            self.files[index] for (index,) in indices.distinct().collect() if index >= 0
        ]
        return self._read(*files) if files else create_empty_df(self.spark, self.schema)

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)
