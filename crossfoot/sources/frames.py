"""Helpers for creating small DataFrames from in-memory values."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty and can optimize away."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(spark: SparkSession, schema: str, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    if not any(columns.values()):
        return create_empty_df(spark, schema)
    return spark.createDataFrame(pa.table(columns), schema)
