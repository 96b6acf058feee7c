"""Directory and marker file operations using the session's Hadoop FileSystem."""

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path or URI on a local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def beside(self, suffix: str) -> Self:
        """Return the sibling location formed by appending ``suffix`` to this location's name."""
        return type(self)(self.spark, self.uri.rstrip("/") + suffix)

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def matches_anything(self) -> bool:
        """Like `exists`, but the location may be a glob."""
        return bool(self.file_system.globStatus(self.hadoop_path))

    def is_local(self) -> bool:
        return self.file_system.getUri().getScheme() == "file"

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location, which may be a glob."""
        matches = self.file_system.globStatus(self.hadoop_path) or ()
        return sum(
            self.file_system.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def modified_at(self) -> float:
        """Return the file's modification time in seconds since the Unix epoch."""
        return (
            self.file_system.getFileStatus(self.hadoop_path).getModificationTime()
            / 1000
        )

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write or overwrite a small file, creating parent directories as needed."""
        with closing(self.file_system.create(self.hadoop_path, True)) as stream:
            stream.write(text.encode())

    def touch(self) -> None:
        """Write an empty marker file."""
        self.write_text("")

    def rename(self, target: Self) -> None:
        """Rename this file or directory, creating parent directories as needed. ``target`` must not exist."""
        self.file_system.mkdirs(
            self.file_system.makeQualified(target.hadoop_path).getParent()
        )
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def claim(self) -> bool:
        """Create an empty marker file if it does not exist, and return whether this call created it."""
        try:
            self.file_system.create(self.hadoop_path, False).close()
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True
