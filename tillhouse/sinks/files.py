"""Hadoop FileSystem wrappers for file operations that PySpark does not expose."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def address(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._fs.exists(self._path_of(self._path, name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file. See `add_bytes`."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file, which must not already exist."""
        temp_path = self._path_of(self._path, f".{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self._reveal(temp_path, name)

    def add_parquet(self, name: str, df: DataFrame) -> None:
        """Write Parquet to a temporary directory and rename it to `name`, which must not exist."""
        temp_path = self._path_of(self._path, f"_{uuid4().hex}.tmp")
        df.write.parquet(temp_path.toString())
        self._reveal(temp_path, name)

    def _reveal(self, temp_path, name: str) -> None:
        target = self._path_of(self._path, name)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def new_subfolder(self, prefix: str) -> TemporaryFolder:
        """Return a uniquely named temporary subdirectory."""
        return TemporaryFolder(
            self._fs, self._path_of(self._path, f"{prefix}-{uuid4().hex}")
        )


class TemporaryFolder:
    """A temporary directory. As a context manager, it yields its path and is deleted on exit."""

    def __init__(self, file_system, path):
        self._fs = file_system
        self._path = path
        self.path: str = path.toString()

    def until_exit(self) -> str:
        """Create the directory and return its path. It is deleted when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        return self.path

    def __enter__(self) -> str:
        self._fs.mkdirs(self._path)
        return self.path

    def __exit__(self, *_exc_info) -> None:
        self._fs.delete(self._path, True)
