"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from spindlecast.errors import SpindlecastError

# Unique suffix that distinguishes folders created by this process from pre-existing ones.
_OWN_MARK = uuid.uuid4().hex[:16]


def new_owned_folder_name(prefix: str) -> str:
    """Generate a unique folder name that marks the folder as owned by this process."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}-{_OWN_MARK}"


class Files:
    """A wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a folder's entries, sorted, excluding hidden and marker files. Return [] if the folder is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, file: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(file))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, content: str) -> bool:
        """Create a text file atomically. Return False without overwriting it if it already exists."""
        temp_path = self._path(f"{folder}/_{uuid.uuid4().hex}")
        final_path = self._path(f"{folder}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        return not self._system.exists(final_path) and self._system.rename(
            temp_path, final_path
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. `target` must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise SpindlecastError(f"{source} could not be renamed to {target}")

    def remove_if_own(self, folder: str, subpath: str = "") -> bool:
        """Delete a folder, or `subpath` within it, only if this process owns the folder. Return True if deleted."""
        return folder.endswith(_OWN_MARK) and self._system.delete(
            self._path(f"{folder}/{subpath}"), True
        )

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary folder under `parent` and delete it recursively on exit."""
        folder = f"{parent.rstrip('/')}/{new_owned_folder_name(prefix)}"
        self._system.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self.remove_if_own(folder)
