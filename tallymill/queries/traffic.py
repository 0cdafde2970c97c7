"""Reports on the ``traffic_log`` dataset. Invalid lines are excluded unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import traffic as jobs
from tallymill.operators import traffic
from tallymill.operators.segments import cluster_by_usage
from tallymill.sources.datasets import load
from tallymill.sources.store import Store
from tallymill.workspace import new_work_path

TOP_PHONES_LIMIT = 100


def _load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.parse_valid_records(load(spark, data_dir, "traffic_log"))


def flow_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum upload and download bytes per phone directly from the raw dataset."""
    return traffic.aggregate_flows(_load_valid_records(spark, data_dir)).drop(
        "line_count"
    )


def traffic_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log as typed records, quarantine invalid lines, and return every line with its status."""
    store = Store(spark, new_work_path(spark, "traffic-records"))
    jobs.ingest_lines(load(spark, data_dir, "traffic_log"), store)
    records = store.read(jobs.RECORDS).withColumn("status", F.lit("ok"))
    return (
        store.read(jobs.QUARANTINE)
        .drop("raw_line")
        .unionByName(records, allowMissingColumns=True)
    )


def traffic_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate lines per log file, and the bytes that duplicates would double-bill."""
    return traffic.compute_file_quality(load(spark, data_dir, "traffic_log"))


def traffic_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of bytes per phone and day, assigning late-arriving records to their event date."""
    path = new_work_path(spark, "daily-usage")
    jobs.write_daily_usage(load(spark, data_dir, "traffic_log"), path)
    return jobs.read_daily_usage(spark, path)


def traffic_top_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top phones by total bytes transferred."""
    return traffic.rank_top_phones(
        _load_valid_records(spark, data_dir), TOP_PHONES_LIMIT
    )


def traffic_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each phone's peak five-hour window, for fair-use checks."""
    return traffic.find_peak_windows(_load_valid_records(spark, data_dir))


def traffic_active_phones_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary per log file, and estimate distinct phones from the summaries alone."""
    store = Store(spark, new_work_path(spark, "phone-summaries"))
    jobs.store_phone_summaries(load(spark, data_dir, "traffic_log"), store)
    return traffic.estimate_active_phones(store.read(jobs.PHONE_SUMMARIES))


def traffic_heavy_phones_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: phones that account for at least 0.1% of all lines."""
    return traffic.find_heavy_hitters(_load_valid_records(spark, data_dir))


def traffic_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster phones into four segments by their typical upload and download sizes."""
    return cluster_by_usage(_load_valid_records(spark, data_dir))
