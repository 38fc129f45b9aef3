"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, as it appears in Spark's file listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}")
        target_path = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{path} was written by another run.")

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory under ``parent``. Only that directory is deleted on application exit."""
        temp_dir = f"{parent.rstrip('/')}/branchlens-{uuid4().hex}"
        self._fs.mkdirs(self._path(temp_dir))
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def remove_own_folder(self, directory: str) -> None:
        """Recursively delete a subdirectory of this application's temporary directory without waiting for exit."""
        self._fs.delete(self._path(directory), True)
