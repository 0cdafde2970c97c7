"""Lightweight metadata operations on any file system accessible through the cluster's Hadoop configuration."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tallymill.errors import UnsupportedFileSystemError

# Matches relative paths with a component that Spark's readers ignore.
HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^=/]*(/|$))|\._COPYING_$"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A path accessed with the session's Hadoop configuration. Paths without a scheme use the default file system."""

    def __init__(
        self, spark: SparkSession, path: str, *, beside: Location | None = None
    ):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.settings = (
            beside.settings
            if beside
            else spark._jsparkSession.sessionState().newHadoopConf()
        )
        try:
            self.file_system = unqualified_path.getFileSystem(self.settings)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                == "UnsupportedFileSystemException"
            ):
                raise UnsupportedFileSystemError(
                    f"The session knows no file system for {path}."
                ) from None
            raise
        self.hadoop_path = self.file_system.makeQualified(unqualified_path)
        self.path: str = self.hadoop_path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self._spark, f"{self.path.rstrip('/')}/{child}", beside=self)

    @property
    def parent(self) -> Location:
        """The parent directory; the root of a file system is its own parent."""
        parent = self.hadoop_path.getParent()
        return (
            self
            if parent is None
            else Location(self._spark, parent.toString(), beside=self)
        )

    @property
    def is_mounted(self) -> bool:
        """Whether this path is resolved through a ViewFS mount table."""
        return ".viewfs." in self.file_system.getClass().getName()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes, including hidden files."""
        summary = self.file_system.getContentSummary(self.hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other.path}/".startswith(f"{self.path.rstrip('/')}/")

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        if not self.file_system.mkdirs(self.hadoop_path):
            raise OSError(f"Cannot create {self.path}")

    def move_to(self, target: Location) -> None:
        """Rename this path. If ``target`` is an existing directory, Hadoop moves the path into it."""
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        with closing(self.file_system.create(self.hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def visible_names(self) -> list[str]:
        """List this directory's non-hidden names in a single call. Return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(
            name for name in names if not re.search(HIDDEN_PATH_PATTERN, name)
        )
