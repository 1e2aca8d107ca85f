"""A minimal wrapper around the Hadoop FileSystem API, for any path that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way in any session."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path)
        )

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Yield the qualified path and modification time (ms) of each zero-byte file at or under this path."""
        files = self._system.listFiles(self._hadoop_path, True)
        while files.hasNext():
            if not (file := files.next()).getLen():
                yield file.getPath().toString(), file.getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def read_text(self) -> str:
        with closing(self._system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_bytes(self, content: bytes) -> None:
        """Create this file, which must not exist."""
        with closing(self._system.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def create_text(self, text: str, draft: Location) -> None:
        """Create this file atomically by writing the temporary file ``draft`` and renaming it."""
        draft.create_bytes(text.encode())
        draft.move_to(self)

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Create a temporary subfolder and delete it when the context exits."""
        folder = self / f"temporary-{uuid.uuid4().hex}"
        self._system.mkdirs(folder._hadoop_path)
        try:
            yield folder
        finally:
            self._system.delete(folder._hadoop_path, True)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` with a clear message if ``path`` does not exist."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no input at {path}")
