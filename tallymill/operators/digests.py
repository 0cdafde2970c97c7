"""Merkle tree checksums for comparing directory replicas across sites by a single digest.

A directory's digest is the SHA-256 of one line per child, in name order: ``d`` or ``f``, the child's
digest and its name, separated by spaces.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.paths import base_name, parent_path, path_depth
from tallymill.tasks import map_rows
from tallymill.workspace import materialize, new_work_path

# Directories with more children than this are hashed as a stream instead of in memory.
MAX_COLLECTED_CHILDREN = 100_000


def compute_directory_digests(
    entries: DataFrame, max_gathered_children: int = MAX_COLLECTED_CHILDREN
) -> DataFrame:
    """Compute directory digests bottom-up from entries with resolved paths and file digests."""
    lines = _materialize_lines_by_depth(entries)
    child_counts = entries.groupBy(
        "side", parent_path(F.col("rel_path")).alias("parent")
    ).count()
    level_stats = child_counts.groupBy(path_depth(F.col("parent"))).agg(
        F.sum("count"), F.max("count")
    )
    counts_by_depth = {depth: counts for depth, *counts in level_stats.collect()}

    subdirectory_line = F.inline(F.array(_parent_digest_line("d")))
    digest_agg = F.sha2(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("name", "line")))["line"], ""
        ),
        256,
    )
    levels: list[DataFrame] = []
    for depth in reversed(range(len(counts_by_depth) + 1)):
        level = lines.filter(f"depth = {depth}").drop("depth")
        if levels:
            level = level.union(levels[-1].select("side", subdirectory_line))
        total_children, max_children = counts_by_depth.get(depth, (0, 0))
        if max_children > max_gathered_children:
            digests = _compute_streaming_digests(level)
        else:
            # Most levels of a deep tree are small, so coalesce those to avoid a shuffle.
            is_small = (
                total_children + counts_by_depth.get(depth - 1, (0, 0))[0]
                <= max_gathered_children
            )
            digests = (
                (level.coalesce(1) if is_small else level)
                .groupBy("side", "rel_path")
                .agg(digest_agg.alias("digest"))
            )
        levels.append(materialize(digests))
    return reduce(DataFrame.union, levels)


def _materialize_lines_by_depth(entries: DataFrame) -> DataFrame:
    """Write the initial digest lines partitioned by depth, so each level scans only its own partition."""
    # Give each directory an empty placeholder line so that empty directories are hashed too.
    placeholder_line = F.struct(
        "rel_path", F.lit("").alias("name"), F.lit("").alias("line")
    )
    line = F.when(F.col("is_dir"), placeholder_line).otherwise(_parent_digest_line("f"))
    lines = entries.select("side", F.inline(F.array(line))).withColumn(
        "depth", path_depth(F.col("rel_path"))
    )
    path = new_work_path(entries.sparkSession, "digest-lines")
    lines.write.parquet(path, partitionBy="depth")
    return entries.sparkSession.read.schema(lines.schema).parquet(path)


def _parent_digest_line(entry_type: str) -> Column:
    name = base_name(F.col("rel_path"))
    line = F.concat(F.lit(f"{entry_type} "), "digest", F.lit(" "), name, F.lit("\n"))
    return F.struct(
        parent_path(F.col("rel_path")).alias("rel_path"),
        name.alias("name"),
        line.alias("line"),
    )


def _compute_streaming_digests(lines: DataFrame) -> DataFrame:
    """Hash lines from Spark's external sort incrementally in constant memory, as SHA-256 can't be parallelized."""

    def hash_directories(rows: Iterator[tuple]) -> Iterator[tuple]:
        for directory, children in groupby(rows, key=lambda row: row[:2]):
            digest = hashlib.sha256()
            for *_, line in children:
                digest.update(line.encode())
            yield *directory, digest.hexdigest()

    sorted_lines = lines.repartition("side", "rel_path").sortWithinPartitions(
        "side", "rel_path", "name"
    )
    return map_rows(
        sorted_lines, hash_directories, "side string, rel_path string, digest string"
    )
