"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path, resolved the way Spark's own readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        )

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def file_status(self) -> tuple[str, int, int]:
        """Return the file's name, size in bytes and modification time in epoch milliseconds."""
        status = self._fs.getFileStatus(self._path)
        return self._path.getName(), status.getLen(), status.getModificationTime()

    def folder_uri(self) -> tuple[str, str, str]:
        """Return the scheme, authority and absolute path of this directory, or of the parent if this is a file."""
        uri = self._fs.makeQualified(
            self._path.getParent() if self.is_file() else self._path
        ).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file, creating parent directories as needed."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(Location):
    """A directory created by the current run. This is the only kind of path a run may delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self.path = path

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class JsonState:
    """A small persistent JSON value. Writes alternate between two files so the last value survives a partial write."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = [Location(spark, f"{path}/{slot}.json") for slot in range(2)]

    def read(self, default: Any = None) -> Any:
        return max(self._versions(), default=[0, default])[1]

    def write(self, value: Any) -> None:
        version = max(self._versions(), default=[0])[0] + 1
        self._files[version % 2].write_text(json.dumps([version, value]) + "\n")

    def _versions(self) -> list[list]:
        return [
            json.loads(text)
            for file in self._files
            if (text := file.read_text()).endswith("\n")
        ]
