"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from crossfoot.session import scoped_settings
from crossfoot.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The application's own folder under `spark.checkpoint.dir`.

    Only a single-machine session may go without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if shared_folder is None and not re.match(r"local(-cluster)?(\[|$)", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_folder or tempfile.mkdtemp(prefix="crossfoot-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is shared by all executors and deleted on application exit."""
    return Folder(spark, get_checkpoint_folder(spark)).new_session_folder()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize to Parquet, which costs slightly more than `materialize` but gives size stats.

    Use this for typically small results, such as invalid keys, that are joined to a full table.
    Spark broadcasts the result if it is small enough, and shuffles both sides only otherwise.
    """
    location = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Run `materialize_parquet` on a shuffle-heavy step and free its shuffle files immediately."""
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_parquet(df)
