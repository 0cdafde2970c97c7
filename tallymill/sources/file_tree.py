"""List and read directory trees from within Spark tasks.

Spark's built-in file sources skip hidden files, empty files and empty directories, which a copy must include.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import UnsupportedFileSystemError
from tallymill.functions.paths import join_path, path_depth
from tallymill.operators.ordering import add_row_numbers
from tallymill.session import create_local_df
from tallymill.sources.file_systems import Connector, get_connector
from tallymill.sources.folders import HIDDEN_PATH_PATTERN, Location, escape_glob
from tallymill.tasks import map_rows
from tallymill.workspace import materialize, materialize_and_aggregate

ENTRY_SCHEMA = "rel_path string, is_dir boolean, file_size bigint"

# Maximum number of subdirectories a task lists beyond its assigned directories. The rest are
# redistributed, so a deep tree needs few jobs and a skewed tree still uses all tasks.
EXTRA_DIRECTORIES_PER_TASK = 500
# A single task lists the root, so use a lower limit to redistribute the work sooner.
_EXTRA_DIRECTORIES_AT_ROOT = 50

_CHUNK_BYTES = 4 << 20
_DIRECTORY_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class TreeRoot:
    """A serializable reference to a directory tree that can be sent to tasks."""

    connect: Connector = field(repr=False)
    path: str

    @classmethod
    def at(cls, location: Location) -> TreeRoot:
        return cls(*get_connector(location))

    def holds(self, other: TreeRoot) -> bool:
        """Return whether ``other`` is this tree or one of its subtrees, after resolving mounts."""
        same_file_system = (self.connect.func, self.connect.args) == (
            other.connect.func,
            other.connect.args,
        )
        return same_file_system and f"{other.path}/".startswith(
            f"{self.path.rstrip('/')}/"
        )

    def open(self) -> Tree:
        return Tree(self.connect(), self.path)


@dataclass(frozen=True)
class Tree:
    """A directory tree on a connected file system, with entries accessed by relative path."""

    file_system: fs.FileSystem
    root: str
    _made: set[str] = field(default_factory=set)

    @property
    def is_object_store(self) -> bool:
        """Whether this is an object store, where files appear atomically and a rename requires a copy."""
        return self.file_system.type_name in ("s3", "gcs")

    def path(self, rel_path: str) -> str:
        return posixpath.join(self.root, rel_path) if rel_path else self.root

    def info(self, rel_path: str) -> fs.FileInfo:
        return self.file_system.get_file_info(self.path(rel_path))

    def children(self, rel_path: str) -> Iterator[tuple[str, bool, int | None]]:
        """Yield a directory's entries. On locally mounted file systems they are streamed, not held in memory."""
        try:
            if self.file_system.type_name == "local":
                with os.scandir(self.path(rel_path)) as entries:
                    for entry in entries:
                        size = (
                            None
                            if entry.is_dir()
                            else entry.stat(follow_symlinks=entry.is_file()).st_size
                        )
                        yield posixpath.join(rel_path, entry.name), entry.is_dir(), size
            else:
                for info in self.file_system.get_file_info(
                    fs.FileSelector(self.path(rel_path))
                ):
                    yield posixpath.join(
                        rel_path, info.base_name
                    ), not info.is_file, info.size
        except OSError as error:
            raise OSError(
                f"Cannot list the directory {self.path(rel_path)}: {error}"
            ) from error

    def chunks(self, rel_path: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks, without decompressing based on its extension."""
        # Only locally mounted file systems have pipes and devices, where a read might never finish.
        if self.file_system.type_name == "local" and not self.info(rel_path).is_file:
            raise OSError(f"Not a regular file: {self.path(rel_path)}")
        with self.file_system.open_input_stream(
            self.path(rel_path), compression=None
        ) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def sha256(self, rel_path: str) -> str:
        digest = hashlib.sha256()
        for chunk in self.chunks(rel_path):
            digest.update(chunk)
        return digest.hexdigest()

    def make_directory(self, path: str) -> None:
        """Create ``path`` and its parents, unless it is in this task's cache of created directories."""
        if path not in self._made:
            self.file_system.create_dir(path)
            if len(self._made) >= _DIRECTORY_CACHE_SIZE:
                self._made.clear()
            self._made.add(path)

    def receive(self, source_path: str, rel_path: str) -> None:
        """Move ``source_path``, which must be on the same file system, to ``rel_path`` in this tree."""
        self.make_directory(posixpath.dirname(self.path(rel_path)))
        self.file_system.move(source_path, self.path(rel_path))


def list_tree(
    spark: SparkSession, path: str, max_extra_dirs: int = EXTRA_DIRECTORIES_PER_TASK
) -> DataFrame:
    """Recursively list ``path``, including the root (empty ``rel_path``). Symlinks are followed."""
    root = TreeRoot.at(Location(spark, path))
    info = root.open().info("")
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"No such file or directory: {path}")
    entries_df = create_local_df(
        spark,
        [("", not info.is_file, info.size, not info.is_file)],
        f"{ENTRY_SCHEMA}, unlisted boolean",
    )

    listings = [entries_df.drop("unlisted")]
    num_pending = int(not info.is_file)
    while num_pending:
        pending_df = entries_df.filter("unlisted").select("rel_path")
        num_tasks = min(num_pending, 2 * spark.sparkContext.defaultParallelism)
        limit = (
            max_extra_dirs
            if len(listings) > 1
            else min(max_extra_dirs, _EXTRA_DIRECTORIES_AT_ROOT)
        )
        listing_df = _list_directories(
            pending_df.repartition(num_tasks) if num_tasks > 1 else pending_df,
            root,
            limit,
        )
        entries_df, num_pending = materialize_and_aggregate(
            listing_df, F.count_if("unlisted")
        )
        listings.append(entries_df.filter(~F.col("unlisted")).drop("unlisted"))
    return reduce(DataFrame.union, listings)


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_path`` and ``file_size`` of the files under ``path`` that Spark would read, without opening them.

    The listing is distributed across tasks. If they can't access the file system, this falls back to
    Spark's built-in listing, which holds all entries on the driver and omits empty files.
    """
    root = Location(spark, path)
    try:
        entries_df = list_tree(spark, path)
    except (UnsupportedFileSystemError, OSError):
        listing_df = spark.read.load(
            escape_glob(root.path), "binaryFile", recursiveFileLookup=True
        )
        return listing_df.select(
            F.col("path").alias("file_path"), F.col("length").alias("file_size")
        )
    files_df = entries_df.filter(
        ~F.col("is_dir") & ~F.col("rel_path").rlike(HIDDEN_PATH_PATTERN)
    )
    return files_df.select(
        join_path(F.lit(root.path), F.col("rel_path")).alias("file_path"), "file_size"
    )


def move_entries(entries_df: DataFrame, source: Location, target: Location) -> None:
    """Move each ``rel_path`` from ``source`` to ``target`` in parallel. Missing entries count as already moved."""
    roots = TreeRoot.at(source), TreeRoot.at(target)

    def move_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        source_tree, target_tree = (root.open() for root in roots)
        for (rel_path,) in rows:
            if source_tree.info(rel_path).type != fs.FileType.NotFound:
                target_tree.receive(source_tree.path(rel_path), rel_path)
                yield (rel_path,)

    map_rows(
        entries_df.select("rel_path"), move_partition, "rel_path string"
    ).write.format("noop").mode("append").save()


def with_depth_and_seq(entries_df: DataFrame) -> DataFrame:
    """Add each entry's ``depth`` and a zero-based row number ``seq``, in byte order of the paths."""
    return add_row_numbers(entries_df, ["rel_path"], "seq").select(
        "rel_path",
        "seq",
        path_depth(F.col("rel_path")).alias("depth"),
        "is_dir",
        "file_size",
    )


def with_digests(entries_df: DataFrame, path: str) -> DataFrame:
    """Eagerly read every file in a listing of ``path`` and add its SHA-256 ``digest``."""
    spark = entries_df.sparkSession
    root = TreeRoot.at(Location(spark, path))

    def hash_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        tree = root.open()
        for rel_path, is_dir, file_size in rows:
            yield rel_path, is_dir, file_size, None if is_dir else tree.sha256(rel_path)

    repartitioned_df = entries_df.repartition(
        spark.sparkContext.defaultParallelism, "rel_path"
    )
    return materialize(
        map_rows(repartitioned_df, hash_files, f"{ENTRY_SCHEMA}, digest string")
    )


def _list_directories(
    directories_df: DataFrame, root: TreeRoot, max_extra_dirs: int
) -> DataFrame:
    """List entries breadth-first, emitting an extra ``unlisted`` row for each directory deferred to the next pass."""

    def walk(rows: Iterator[tuple]) -> Iterator[tuple]:
        tree = root.open()
        remaining_budget = max_extra_dirs
        for row in rows:
            queue = deque(row)
            while queue:
                for rel_path, is_dir, file_size in tree.children(queue.popleft()):
                    yield rel_path, is_dir, file_size, False
                    if is_dir and remaining_budget:
                        remaining_budget -= 1
                        queue.append(rel_path)
                    elif is_dir:
                        yield rel_path, is_dir, file_size, True

    return map_rows(directories_df, walk, f"{ENTRY_SCHEMA}, unlisted boolean")
