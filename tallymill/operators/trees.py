"""Directory trees as adjacency lists: ``entry_id``, ``parent_id``, ``side``, ``entry_name`` and ``is_dir``.

``side`` identifies the tree that an entry belongs to. The root has no row, and its ``rel_path`` is empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.paths import parent_path, path_and_ancestors
from tallymill.operators.joins import skew_join
from tallymill.workspace import materialize_and_aggregate


def with_size_and_digest(entries: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``file_size`` and a SHA-256 ``digest``, both null for directories."""
    content = F.when(~F.col("is_dir"), F.coalesce("file_bytes", F.lit(b"")))
    metadata_cols = {
        "file_size": F.octet_length(content).cast("bigint"),
        "digest": F.sha2(content, 256),
    }
    return entries.withColumns(metadata_cols).drop("file_bytes")


def with_paths(entries: DataFrame) -> DataFrame:
    """Add ``rel_path`` and drop entries that are unreachable from their root."""
    parents = _resolve_directory_paths(entries.filter("is_dir")).toDF(
        "parent_id", "parent_path"
    )
    return (
        skew_join(entries, parents, ["parent_id"], "left")
        .filter(F.col("parent_id").isNull() | F.col("parent_path").isNotNull())
        .select(
            *entries.columns,
            F.concat_ws("/", "parent_path", "entry_name").alias("rel_path"),
        )
    )


def compute_disk_usage(entries: DataFrame) -> DataFrame:
    """Compute recursive file, subdirectory and byte totals per directory from the output of ``with_paths``.

    Files are pre-aggregated by parent directory, so only those totals are rolled up to the ancestors.
    """
    dir_path = F.when(F.col("is_dir"), F.col("rel_path")).otherwise(
        parent_path(F.col("rel_path"))
    )
    direct_totals = entries.groupBy("side", dir_path.alias("home")).agg(
        F.count_if(~F.col("is_dir")).alias("files"),
        F.zeroifnull(F.sum("file_size")).alias("bytes"),
    )
    is_same_dir = F.col("rel_path") == F.col("home")
    return (
        direct_totals.withColumn(
            "rel_path", F.explode(path_and_ancestors(F.col("home")))
        )
        .groupBy("side", "rel_path")
        .agg(
            F.sum(F.when(is_same_dir, F.col("files")).otherwise(0)).alias(
                "direct_files"
            ),
            F.sum("files").alias("file_count"),
            F.count_if(~is_same_dir).alias("dir_count"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def join_by_path(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer join two listings on ``rel_path``, prefixing other columns with ``source_`` or ``target_``."""

    def prefix_columns(listing: DataFrame, side: str) -> DataFrame:
        return listing.withColumnsRenamed(
            {name: f"{side}_{name}" for name in listing.columns if name != "rel_path"}
        )

    return prefix_columns(source, "source").join(
        prefix_columns(target, "target"), "rel_path", "full"
    )


def difference() -> Column:
    """Classify how the target differs from the source at a joined path (null if identical). Requires digests."""
    return (
        F.when(F.col("target_is_dir").isNull(), "missing")
        .when(F.col("source_is_dir").isNull(), "extra")
        .when(F.col("source_is_dir") != F.col("target_is_dir"), "kind")
        .when(F.col("source_file_size") != F.col("target_file_size"), "size")
        .when(F.col("source_digest") != F.col("target_digest"), "content")
    )


def list_differences(joined: DataFrame) -> DataFrame:
    """Return the joined paths that differ, with their source and target file sizes."""
    return joined.select(
        "rel_path",
        difference().alias("difference"),
        F.col("source_file_size").alias("source_size"),
        F.col("target_file_size").alias("target_size"),
    ).dropna(subset="difference")


def _resolve_directory_paths(directories: DataFrame) -> DataFrame:
    """Resolve paths by pointer doubling, so a tree of depth d takes log2(d) joins.

    Each directory stores its path relative to the ancestor in ``above``. Each iteration prepends that
    ancestor's path and follows its pointer. If an iteration resolves nothing, only cycles remain.
    """
    paths = directories.select(
        "entry_id", F.col("parent_id").alias("above"), F.col("entry_name").alias("path")
    )
    unresolved_count = None
    while True:
        ancestors = paths.toDF("above", "further_above", "prefix")
        extended_paths = (
            skew_join(paths, ancestors, ["above"], "left")
            .filter(F.col("above").isNull() | F.col("prefix").isNotNull())
            .select("entry_id", "further_above", F.concat_ws("/", "prefix", "path"))
            .toDF(*paths.columns)
        )
        previous_count = unresolved_count
        paths, unresolved_count = materialize_and_aggregate(
            extended_paths, F.count("above")
        )
        if unresolved_count in (0, previous_count):
            return paths.filter(F.col("above").isNull()).select("entry_id", "path")
