"""File system operations that Spark's readers and writers do not cover.

These use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PUBLISH_LOCK = threading.Lock()


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a path that its readers accept."""
    return unquote(uri).replace(":///", ":/", 1)


def make_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under the ``parent`` directory."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def iter_path_and_ancestors(path: str) -> Iterator[str]:
    """Yield ``path`` followed by each of its ancestor directories."""
    while "/" in path:
        yield path
        path = path.rpartition("/")[0]


class HadoopFileSystem:
    """File system operations that use the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last glob match by name, or None, without fetching the other matches from the JVM."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path)
        return statuses[-1].getPath().toString() if statuses else None

    def size(self, path: str) -> int:
        """Return the size of a file or directory in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def larger_than(self, paths: Iterable[str], limit_bytes: int) -> bool:
        """Return whether the total size of ``paths`` exceeds ``limit_bytes``."""
        for path in paths:
            limit_bytes -= self.size(path)
            if limit_bytes < 0:
                return True
        return False

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def publish_text(self, path: str, text: str) -> bool:
        """Write ``text`` to a temporary file and rename it to ``path``. Return False if ``path`` already exists.

        Safety across applications depends on the file system's rename semantics: HDFS atomically
        rejects an existing target, while local disks and most object stores do not.
        """
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(make_unique_path(path.rpartition("/")[0], "draft"))
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        with _PUBLISH_LOCK:
            return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise OSError if ``target`` exists or the rename fails."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Generate a unique directory path under ``parent`` and track it so that ``remove_own`` can delete it."""
        directory = make_unique_path(parent, prefix)
        self._own_folders.add(directory)
        return directory

    def remove_own(self, paths: Collection[str]) -> list[str]:
        """Delete the ``paths`` tracked by ``new_folder``. Leave untracked paths in place and return them."""
        tracked_dirs = {
            directory for directory in [*self._own_folders] if directory in paths
        }
        for directory in tracked_dirs:
            fs, hadoop_path = self._locate(directory)
            fs.delete(hadoop_path, True)
            self._own_folders.discard(directory)
        return [path for path in paths if path not in tracked_dirs]

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named temporary directory under ``parent`` and delete it on exit."""
        temp_dir = make_unique_path(parent, "temporary")
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
