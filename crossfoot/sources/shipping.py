"""Distribute this package to the executors for jobs that run its Python code in tasks."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from crossfoot.sources.files import Folder
from crossfoot.sources.scratch import create_scratch_folder

_ARCHIVE = "crossfoot-sources.zip"


def ship_library(spark: SparkSession) -> None:
    """Make the package importable on executors, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    package_path = Path(__file__).parents[1]
    if not package_path.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_path.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_path.parent))
    folder = create_scratch_folder(spark)
    Folder(spark, folder).write_bytes(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder}/{_ARCHIVE}")
