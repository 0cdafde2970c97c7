"""Small-file compaction planning for multiple tables at once.

A *listing* has ``table_id``, ``relative_path``, ``file_name`` and ``file_size``. A *request* has
``table_id``, ``table_type``, a ``partition_spec`` and ``file_num``, the target file count (null or
0 to compact by size). A plan assigns each file a ``group_no``; each group becomes one output file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import integer_divide
from tallymill.operators.joins import skew_join
from tallymill.operators.ordering import add_row_numbers
from tallymill.operators.ranking import top_n
from tallymill.plans.packing import DIRECTORY, TARGET_FILE_BYTES, group_by_size
from tallymill.sizing import measured
from tallymill.workspace import materialize


def filter_data_files(listing: DataFrame) -> DataFrame:
    """Filter out marker and checksum files."""
    return listing.filter(
        ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith(".")
    )


def directory_sizes(files: DataFrame) -> DataFrame:
    """Compute the file count and the total, minimum and maximum file size per directory."""
    return files.groupBy(*DIRECTORY).agg(
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_size"),
        F.min("file_size").alias("min_size"),
        F.max("file_size").alias("max_size"),
    )


def directory_stats(files: DataFrame) -> DataFrame:
    """Return ``directory_sizes`` with each table's total file count."""
    directories = measured(directory_sizes(files))
    table_counts = directories.groupBy("table_id").agg(
        F.sum("file_count").alias("table_file_count")
    )
    return skew_join(directories, table_counts, ["table_id"])


def estimate_size_quantiles(
    files: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of each table's file sizes, to a rank error of about 0.1 percent."""
    size_quantiles = F.percentile_approx("file_size", list(quantiles.values()), 1000)
    return files.groupBy("table_id").agg(
        F.count("*").alias("file_count"),
        *(size_quantiles[i].alias(name) for i, name in enumerate(quantiles))
    )


def rank_hotspots(
    tables: DataFrame,
    files: DataFrame,
    limit: int,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rank the directories of managed tables by how many files compaction could remove."""
    target_count = F.greatest(
        integer_divide(F.col("total_size") - 1, target_bytes) + 1, F.lit(1)
    )
    hotspots = (
        directory_sizes(files)
        .withColumn("excess_files", F.col("file_count") - target_count)
        .filter("excess_files > 0")
    )
    managed_tables = tables.filter(F.col("table_type") == "MANAGED").select(
        "table_id", "table_name"
    )
    managed_hotspots = skew_join(hotspots, managed_tables, ["table_id"]).select(
        "table_name", "relative_path", "file_count", "total_size", "excess_files"
    )
    return top_n(
        managed_hotspots, [F.desc("excess_files"), "table_name", "relative_path"], limit
    )


def select_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Select files whose path has a ``column=value`` segment for every fully specified partition spec entry."""
    segments = F.transform(
        "partition_spec",
        lambda entry: F.concat(entry.spec_column, F.lit("="), entry.spec_value),
    )
    specs = requests.select("table_id", F.array_compact(segments).alias("segments"))
    unmatched = F.array_except("segments", F.split("relative_path", "/"))
    return (
        skew_join(files, specs, ["table_id"])
        .filter(F.zeroifnull(F.array_size(unmatched)) == 0)
        .drop("segments")
    )


def request_status() -> Column:
    """Derive a request's status from its ``table_type``, ``file_num``, ``file_count`` and ``dir_count``."""
    target_count = F.zeroifnull("file_num")
    return (
        F.when(F.col("table_type") == "EXTERNAL", "external")
        .when(F.col("file_count") == 0, "no_files")
        .when(target_count == 0, "by_size")
        .when(target_count > F.col("file_count"), "too_few_files")
        .when(target_count < F.col("dir_count"), "too_many_partitions")
        .otherwise("by_count")
    )


def validate_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Count the files and directories that each request selects, and add its ``request_status``."""
    return (
        requests.join(
            _table_sizes(directory_sizes(select_files(requests, files))),
            "table_id",
            "left",
        )
        .withColumns(
            {
                "file_count": F.zeroifnull("table_files"),
                "dir_count": F.zeroifnull("table_dirs"),
            }
        )
        .select("table_id", "file_count", "dir_count", request_status().alias("status"))
    )


def allocate_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Allocate each feasible ``file_num`` across the table's directories, as ``file_share``.

    Every directory gets one output file. The rest are allocated by the largest remainder method, in
    proportion to ``file_count - 1``, so no directory has more output files than input files.
    """
    directories = measured(directory_sizes(files).select(*DIRECTORY, "file_count"))
    table_totals = (
        _table_sizes(directories)
        .join(requests.select("table_id", "file_num"), "table_id")
        .filter(F.col("file_num").between(F.col("table_dirs"), F.col("table_files")))
        .select(
            "table_id",
            (F.col("file_num") - F.col("table_dirs")).alias("spare"),
            F.greatest(F.col("table_files") - F.col("table_dirs"), F.lit(1)).alias(
                "claims"
            ),
        )
    )
    numerator = F.col("spare") * (F.col("file_count") - 1)
    quotas = materialize(
        skew_join(directories, table_totals, ["table_id"]).withColumns(
            {
                "quota": integer_divide(numerator, F.col("claims")),
                "remainder": F.pmod(numerator, F.col("claims")),
            }
        )
    )
    unallocated = quotas.groupBy("table_id").agg(
        (F.max("spare") - F.sum("quota")).alias("left_over")
    )
    ranked = add_row_numbers(
        quotas, [F.desc("remainder"), "relative_path"], "rank", within=["table_id"]
    )
    file_share = 1 + F.col("quota") + (F.col("rank") < F.col("left_over")).cast("int")
    return skew_join(ranked, unallocated, ["table_id"]).select(
        *DIRECTORY, "file_count", file_share.alias("file_share")
    )


def split_into_groups(
    files: DataFrame, allocations: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Split each key's ``file_count`` sorted files into ``file_share`` contiguous groups of near-equal count."""
    sort_columns = [name for name in ("relative_path", "file_name") if name not in keys]
    numbered = add_row_numbers(
        skew_join(files, measured(allocations), keys),
        sort_columns,
        "file_no",
        within=keys,
    )
    group_no = integer_divide(
        F.col("file_no") * F.col("file_share"), F.col("file_count")
    )
    return numbered.select(*files.columns, group_no.alias("group_no"))


def group_whole_tables(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Split each table's files into exactly ``file_num`` groups, ignoring directory boundaries."""
    allocations = (
        files.groupBy("table_id")
        .agg(F.count("*").alias("file_count"))
        .join(
            requests.select("table_id", F.col("file_num").alias("file_share")),
            "table_id",
        )
        .filter(F.col("file_share").between(1, F.col("file_count")))
    )
    return split_into_groups(files, allocations, ("table_id",))


def group_by_count(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Split each table's files into ``file_num`` groups that don't cross directory boundaries."""
    return split_into_groups(files, allocate_files(requests, files), DIRECTORY)


def plan_outputs(requests: DataFrame, files: DataFrame) -> DataFrame:
    """List the output files for all valid requests, each with a summary of its input files."""
    eligible_requests = requests.filter(F.col("table_type") != "EXTERNAL")
    size_requests = eligible_requests.filter(F.zeroifnull("file_num") == 0)
    count_requests = eligible_requests.filter(F.col("file_num") > 0)
    grouped_by_size = group_by_size(select_files(size_requests, files))
    grouped = grouped_by_size.unionByName(
        group_by_count(count_requests, select_files(count_requests, files))
    )
    return grouped.groupBy(*DIRECTORY, "group_no").agg(
        F.count("*").alias("input_files"),
        F.sum("file_size").alias("input_bytes"),
        F.min("file_name").alias("first_file"),
    )


def _table_sizes(directories: DataFrame) -> DataFrame:
    aggregates = F.sum("file_count").alias("table_files"), F.count("*").alias(
        "table_dirs"
    )
    return directories.groupBy("table_id").agg(*aggregates)
