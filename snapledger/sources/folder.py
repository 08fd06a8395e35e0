"""Access to small metadata files through the same Hadoop file systems and credentials that Spark uses."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        folder_path = self._new_path(str(path))
        self._files = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(folder_path).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return (
            self.exists(name) and self._files.getFileStatus(self._path(name)).isFile()
        )

    def subfolders(self, name: str = "") -> list[str]:
        """Return the names of the immediate subfolders of `name`, or an empty list if it doesn't exist."""
        statuses = self._files.listStatus(self._path(name)) if self.exists(name) else []
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")
