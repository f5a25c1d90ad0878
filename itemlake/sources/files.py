"""Utilities for small control files and directories on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration.

    Files are published by renaming. HDFS rejects a rename to an existing path; on object stores and local disks,
    concurrent writers publishing to the same path may both succeed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._name = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority, for use by other libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        tmp_file = SharedPath(self._spark, f"{self._name}.{uuid4().hex}.draft")
        tmp_file.write_text(text)
        tmp_file.move_to(self)

    def replace_text(self, text: str) -> None:
        """Overwrite this file by renaming a temporary file, so that an interruption never leaves partial content."""
        tmp_file = SharedPath(self._spark, f"{self._name}.{uuid4().hex}.draft")
        tmp_file.write_text(text)
        rename_enum = getattr(self._spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_cls = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileContext")
        context_cls.getFileContext(self._files.getUri(), self._files.getConf()).rename(
            tmp_file._path, self._path, options
        )

    def move_to(self, target: "SharedPath") -> None:
        if target.exists():
            raise FileExistsError(target._name)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self._name} to {target._name}")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def remove_folder(self) -> None:
        self._files.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._name)
        self.make_folder()
        self._files.deleteOnExit(self._path)
