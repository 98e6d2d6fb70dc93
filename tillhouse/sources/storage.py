"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage Spark can read and write.
"""

import copy
import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def first_entry_of(self, subdir: str) -> "Location | None":
        """Return an arbitrary entry of `subdir`, or None if it is empty."""
        entries = self._fs.listStatusIterator(self._path.suffix(f"/{subdir}"))
        if not entries.hasNext():
            return None
        entry = copy.copy(self)
        entry._path = entries.next().getPath()
        return entry

    def read_json(self) -> dict | None:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return json.loads(
                bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream))
            )
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Atomically create a small JSON file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self._rename(temp_path, self._path)

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename_to(self, target: "Location") -> None:
        self._rename(self._path, target._path)

    def move_partitions_to(self, table: "Location") -> None:
        """Move each partition's data files into the matching partition directory of `table`."""
        for entry in self._fs.listStatus(self._path):
            if entry.isDirectory():
                target_dir = table._path.suffix(f"/{entry.getPath().getName()}")
                self._fs.mkdirs(target_dir)
                for file in self._fs.listStatus(entry.getPath()):
                    self._rename(
                        file.getPath(),
                        target_dir.suffix(f"/{file.getPath().getName()}"),
                    )

    def remove(self) -> None:
        """Recursively delete this directory. Use only if the caller created it in this run."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this directory on application exit. Use only if the caller just created it."""
        self._fs.deleteOnExit(self._path)

    def _rename(self, source, target) -> None:
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"Could not rename {source} to {target}.")
