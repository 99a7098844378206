"""Lightweight metadata operations on the file system Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RUN_ID = uuid.uuid4().hex


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files_below(self, directory: str) -> list[str]:
        """Recursively list non-hidden files as paths relative to `directory`."""
        relative_paths = []
        for name in self.names_in(directory):
            path = f"{directory}/{name}"
            relative_paths += (
                [name]
                if self.is_file(path)
                else [f"{name}/{file}" for file in self.files_below(path)]
            )
        return relative_paths

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as reported by Spark readers."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def put_in_place(self, temp_path: str, path: str) -> None:
        """Rename a completed file or directory to `path` without overwriting an existing one."""
        if self.exists(path) or not self._hadoop.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under `parent` and delete it when the context exits."""
        temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._hadoop.delete(self._path(temp_dir), True)

    def folder_of_this_run(self, parent: str) -> str:
        """Create a run-scoped directory under `parent` that is deleted when the run ends."""
        run_dir = f"{parent}/steps-{_RUN_ID}"
        self._hadoop.mkdirs(self._path(run_dir))
        self._hadoop.deleteOnExit(self._path(run_dir))
        return run_dir

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if `path` already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.put_in_place(temp_path, path)
