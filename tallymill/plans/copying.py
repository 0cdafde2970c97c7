"""Copy plans for a directory tree: destination paths and worker assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.paths import join_path
from tallymill.operators.ordering import add_row_numbers


def plan_round_robin(
    entries: DataFrame, source_root: str, dest_root: str, num_workers: int
) -> DataFrame:
    """Number entries by path, map each to its destination and assign them to workers round-robin."""
    return add_row_numbers(
        entries.select("rel_path", "is_dir"), ["rel_path"], "seq"
    ).select(
        "seq",
        join_path(F.lit(source_root), F.col("rel_path")).alias("source_uri"),
        join_path(F.lit(dest_root), F.col("rel_path")).alias("dest_uri"),
        "is_dir",
        F.pmod("seq", F.lit(num_workers)).cast("int").alias("worker_no"),
    )


def balance_by_size(files: DataFrame, key: str, num_workers: int) -> DataFrame:
    """Assign ``worker_no`` round-robin by descending file size; the unique ``key`` breaks ties.

    File counts differ by at most one between workers, and no worker gets more bytes than the
    per-worker average plus the size of the largest file.
    """
    ranked = add_row_numbers(files, [F.desc("file_size"), key], "worker_no")
    return ranked.withColumn(
        "worker_no", F.pmod("worker_no", F.lit(num_workers)).cast("int")
    )
