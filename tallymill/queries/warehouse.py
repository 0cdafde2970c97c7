"""Compaction planning over the ``catalog_tables`` and ``table_files`` datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans import compaction, packing
from tallymill.sources.datasets import load

HOTSPOT_LIMIT = 100
SIZE_QUANTILES = {"size_p10": 0.1, "size_p50": 0.5, "size_p90": 0.9}


def _load_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return compaction.filter_data_files(load(spark, data_dir, "table_files"))


def directory_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data files and bytes in each directory of every table."""
    return compaction.directory_stats(_load_data_files(spark, data_dir))


def file_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles for each table."""
    return compaction.estimate_size_quantiles(
        _load_data_files(spark, data_dir), SIZE_QUANTILES
    )


def small_file_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the directories where compaction would remove the most files."""
    return compaction.rank_hotspots(
        load(spark, data_dir, "catalog_tables"),
        _load_data_files(spark, data_dir),
        HOTSPOT_LIMIT,
    )


def compact_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending compaction request against the files it selects."""
    return compaction.validate_requests(
        load(spark, data_dir, "catalog_tables"), _load_data_files(spark, data_dir)
    )


def compact_groups_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack each directory's files into groups of at most 128 MiB."""
    return packing.group_by_size(_load_data_files(spark, data_dir))


def compact_file_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each table's target file count across its directories."""
    return compaction.allocate_files(
        load(spark, data_dir, "catalog_tables"), _load_data_files(spark, data_dir)
    )


def compact_groups_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the files of each unpartitioned table into the requested number of groups."""
    unpartitioned_tables = load(spark, data_dir, "catalog_tables").filter(
        F.size("partition_columns") == 0
    )
    return compaction.group_whole_tables(
        unpartitioned_tables, _load_data_files(spark, data_dir).drop("file_size")
    )


def compact_warehouse_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the output files for all pending compaction requests."""
    return compaction.plan_outputs(
        load(spark, data_dir, "catalog_tables"), _load_data_files(spark, data_dir)
    )
