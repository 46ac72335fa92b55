"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            location
        )
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._child(name))

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory as bytes."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically via rename. Raise `FileExistsError` if it exists."""
        temp_name = f"{uuid.uuid4().hex}.draft"
        self.write_bytes(temp_name, content)
        temp_path = self._child(temp_name)
        final_path = self._child(name)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{final_path.toString()} was written by another job")

    def publish_text(self, name: str, text: str) -> None:
        """Write a UTF-8 text file atomically using `publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def new_session_folder(self) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        child = self._child(f"crossfoot-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
