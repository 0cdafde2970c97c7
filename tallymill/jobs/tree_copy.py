"""Copy, compare and mirror directory trees in parallel."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import permutations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.paths import parent_path
from tallymill.operators import trees
from tallymill.operators.joins import skew_join
from tallymill.plans.copying import balance_by_size
from tallymill.sources.file_tree import (
    ENTRY_SCHEMA,
    Tree,
    TreeRoot,
    list_tree,
    move_entries,
)
from tallymill.sources.folders import Location
from tallymill.tasks import map_rows
from tallymill.workspace import ScratchFolder, materialize

# On object stores, files up to this size are buffered in memory and uploaded directly to their final path.
# Larger files are staged as usual, because a streaming upload can't be aborted if the source read fails.
_DIRECT_UPLOAD_BYTES = 256 << 20


def copy_tree(
    spark: SparkSession,
    source: str,
    target: str,
    max_concurrency: int = 1,
    *,
    ignore_failures: bool = False,
    staging: str | None = None,
) -> DataFrame:
    """Copy a directory tree to ``target``, overwriting files. A single file is copied to exactly that path.

    Returns one row per source entry, with a null ``error`` on success. Unless ``ignore_failures`` is
    set, the first error fails the job. Files are written to a new directory under ``staging`` (by
    default the target's parent) and then renamed into place, so an interrupted copy leaves no partial
    files in the target and is safe to retry. ``staging`` and ``target`` must be on the same file system.
    On object stores, where uploads are atomic, only very large files are staged.
    """
    _require_disjoint_paths(spark, source, target)
    return _copy_entries(
        list_tree(spark, source),
        source,
        target,
        staging,
        max_concurrency,
        ignore_failures,
    )


def compare_trees(
    spark: SparkSession, source: str, target: str, max_concurrency: int = 1
) -> DataFrame:
    """List the paths at which ``target`` differs from ``source``."""
    return trees.list_differences(_join_trees(spark, source, target, max_concurrency))


def verify_copy(
    spark: SparkSession, source: str, target: str, max_concurrency: int = 1
) -> tuple[bool, DataFrame]:
    """Return whether two trees match, along with the ``outcome``, sizes and digests of each non-root path."""
    joined_df = _join_trees(spark, source, target, max_concurrency)
    outcomes_df = joined_df.filter(F.col("rel_path") != "").select(
        "rel_path",
        F.coalesce(trees.difference(), F.lit("same")).alias("outcome"),
        *(
            F.col(f"{side}_file_size").alias(f"{side}_size")
            for side in ("source", "target")
        ),
        *(
            F.col(f"{side}_digest").alias(f"{side}_sha256")
            for side in ("source", "target")
        ),
    )
    return trees.list_differences(joined_df).isEmpty(), outcomes_df


def mirror_tree(
    spark: SparkSession, source: str, target: str, backup: str, max_concurrency: int = 1
) -> DataFrame:
    """Sync the ``target`` directory to match ``source``, copying only the entries that differ.

    Target entries that are absent from the source or differ in type (file vs. directory) are moved
    to a new directory under ``backup``, which must be on the target's file system. Returns each path's
    ``outcome`` (``created``, ``replaced``, ``skipped``, or ``deleted`` from the target) and
    ``bytes_copied``. Retrying an interrupted run skips files that were already copied.
    """
    _require_disjoint_paths(spark, source, target, backup)
    if (
        TreeRoot.at(Location(spark, source)).open().info("").type
        != fs.FileType.Directory
    ):
        raise NotADirectoryError(f"Only a directory can be mirrored: {source}")
    Location(spark, target).make_folder()
    diff_df = _join_trees(spark, source, target, max_concurrency).withColumn(
        "difference", trees.difference()
    )
    difference = F.col("difference")

    _move_to_backup(
        diff_df.filter(difference.isin("extra", "kind")),
        target,
        backup,
        max_concurrency,
    )
    to_copy_df = diff_df.filter(difference != "extra").select(
        "rel_path",
        F.col("source_is_dir").alias("is_dir"),
        F.col("source_file_size").alias("file_size"),
    )
    _copy_entries(
        to_copy_df, source, target, backup, max_concurrency, ignore_failures=False
    )

    outcome = (
        F.when(difference.isNull(), "skipped")
        .when(difference == "missing", "created")
        .when(difference == "extra", "deleted")
        .otherwise("replaced")
    )
    bytes_copied = F.zeroifnull(
        F.when(difference.isNotNull(), F.col("source_file_size"))
    )
    non_root_df = diff_df.filter(F.col("rel_path") != "")
    return non_root_df.select(
        "rel_path", outcome.alias("outcome"), bytes_copied.alias("bytes_copied")
    )


def _require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    for outer, inner in permutations(
        [TreeRoot.at(Location(spark, path)) for path in paths], 2
    ):
        if outer.holds(inner):
            raise ValueError(f"{inner.path} must not lie within {outer.path}.")


def _default_staging(target: Location) -> Location:
    """Return the target's parent, or the target itself for a mounted directory.

    The parent of a mount point is on a different file system, so it can't be used for staging.
    """
    is_mounted_directory = target.is_mounted and target.file_system.isDirectory(
        target.hadoop_path
    )
    return target if is_mounted_directory else target.parent


def _copy_entries(
    entries_df: DataFrame,
    source: str,
    target: str,
    staging: str | None,
    num_workers: int,
    ignore_failures: bool,
) -> DataFrame:
    if num_workers < 1:
        raise ValueError("max_concurrency must be at least 1.")
    spark = entries_df.sparkSession
    destination = Location(spark, target)
    assigned_df = (
        balance_by_size(entries_df, "rel_path", num_workers)
        .repartitionById(num_workers, "worker_no")
        .drop("worker_no")
    )

    with ScratchFolder(
        Location(spark, staging) if staging else _default_staging(destination),
        ".copying",
    ) as staging_dir:
        roots = [
            TreeRoot.at(location)
            for location in (Location(spark, source), staging_dir, destination)
        ]

        def copy_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            opened_trees = [root.open() for root in roots]
            for rel_path, is_dir, file_size in rows:
                try:
                    _copy_entry(*opened_trees, rel_path, is_dir, file_size)
                    yield rel_path, is_dir, file_size, None
                except OSError as error:
                    if not ignore_failures:
                        raise OSError(f"Cannot copy {rel_path!r}: {error}") from error
                    yield rel_path, is_dir, file_size, str(error)

        return materialize(
            map_rows(assigned_df, copy_partition, f"{ENTRY_SCHEMA}, error string")
        )


def _copy_entry(
    source: Tree,
    staging: Tree,
    target: Tree,
    rel_path: str,
    is_dir: bool,
    file_size: int | None,
) -> None:
    conflicting_type = fs.FileType.File if is_dir else fs.FileType.Directory
    if target.info(rel_path).type == conflicting_type:
        raise FileExistsError(
            f"A {conflicting_type.name.lower()} is in the way at {target.path(rel_path)}"
        )
    if is_dir:
        target.make_directory(target.path(rel_path))
        return
    if target.is_object_store and file_size <= _DIRECT_UPLOAD_BYTES:
        chunks = list(source.chunks(rel_path))
        with target.file_system.open_output_stream(
            target.path(rel_path), compression=None
        ) as stream:
            stream.writelines(chunks)
        return
    temp_path = staging.path(uuid.uuid4().hex)
    with staging.file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in source.chunks(rel_path):
            stream.write(chunk)
    target.receive(temp_path, rel_path)


def _join_trees(
    spark: SparkSession, source: str, target: str, num_workers: int
) -> DataFrame:
    """Join two tree listings by path, computing digests only for files whose sizes match."""
    joined_df = trees.join_by_path(list_tree(spark, source), list_tree(spark, target))
    roots = [TreeRoot.at(Location(spark, path)) for path in (source, target)]

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        opened_trees = [root.open() for root in roots]
        for rel_path, *metadata, same_size in rows:
            yield rel_path, *metadata, *(
                tree.sha256(rel_path) if same_size else None for tree in opened_trees
            )

    flagged_df = joined_df.withColumn(
        "same_size", F.col("source_file_size") == F.col("target_file_size")
    )
    schema = f"{joined_df.schema.toDDL()}, source_digest string, target_digest string"
    return materialize(
        map_rows(
            flagged_df.repartition(num_workers, "rel_path"), compute_digests, schema
        )
    )


def _move_to_backup(
    entries_df: DataFrame, target: str, backup: str, num_workers: int
) -> None:
    spark = entries_df.sparkSession
    backup_dir = (
        Location(spark, backup)
        / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    # Moving a directory also moves its contents, so skip entries whose parent is being moved.
    children_df = entries_df.select(
        "rel_path", parent_path(F.col("rel_path")).alias("parent")
    )
    directories_df = entries_df.filter("target_is_dir").select(
        F.col("rel_path").alias("parent")
    )
    topmost_df = skew_join(children_df, directories_df, ["parent"], "left_anti").select(
        "rel_path"
    )
    move_entries(
        topmost_df.repartition(num_workers, "rel_path"),
        Location(spark, target),
        backup_dir,
    )
