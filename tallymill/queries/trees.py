"""Reports on the source and target directory trees in the ``fs_entries`` dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import trees
from tallymill.operators.digests import compute_directory_digests
from tallymill.plans import copying
from tallymill.session import create_local_df
from tallymill.sources.datasets import load

SOURCE_ROOT = "/data/src"
TARGET_ROOT = "/backup/dst"
COPY_WORKERS = 16


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return trees.with_size_and_digest(load(spark, data_dir, "fs_entries"))


def tree_copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a copy of the source tree without running it."""
    descendants = trees.with_paths(
        _load_entries(spark, data_dir).filter(F.col("side") == "source")
    )
    root = create_local_df(spark, [("", True)], "rel_path string, is_dir boolean")
    listing = descendants.select(root.columns).union(root)
    return copying.plan_round_robin(listing, SOURCE_ROOT, TARGET_ROOT, COPY_WORKERS)


def tree_copy_plan_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign source files to workers, balancing the load by file size."""
    files = _load_entries(spark, data_dir).filter(
        (F.col("side") == "source") & ~F.col("is_dir")
    )
    return copying.balance_by_size(
        files.select("entry_id", "file_size"), "entry_id", COPY_WORKERS
    )


def tree_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive file count and total size of each directory."""
    return trees.compute_disk_usage(
        trees.with_paths(_load_entries(spark, data_dir).drop("digest"))
    )


def tree_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paths that differ between the source and target."""
    entries_with_paths = trees.with_paths(_load_entries(spark, data_dir))
    source, target = (
        entries_with_paths.filter(F.col("side") == side).select(
            "rel_path", "is_dir", "file_size", "digest"
        )
        for side in ("source", "target")
    )
    return trees.list_differences(trees.join_by_path(source, target))


def tree_directory_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a recursive checksum of each directory's contents."""
    return compute_directory_digests(trees.with_paths(_load_entries(spark, data_dir)))
