"""Jobs that build reports and tables from traffic logs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import to_long_checked, to_wide_integer
from tallymill.operators import traffic
from tallymill.operators.joins import skew_join
from tallymill.operators.upsert import add_stored_totals
from tallymill.session import iter_batches, create_local_df
from tallymill.sizing import measured
from tallymill.sources.file_tree import list_data_files
from tallymill.sources.folders import Location, escape_glob
from tallymill.sources.store import Store, Table
from tallymill.sources.text_files import read_delimited, read_lines, write_delimited
from tallymill.workspace import materialize_and_aggregate

_FLOW_SCHEMA = "up_flow bigint, down_flow bigint, sum_flow bigint"
_TOTAL_COLUMNS = ("line_count", "up_flow", "down_flow", "sum_flow")

RECORDS = Table(
    "records", f"log_file string, line_no bigint, phone string, {_FLOW_SCHEMA}"
)
QUARANTINE = Table(
    "quarantine", "log_file string, line_no bigint, status string, raw_line string"
)
TOTALS = Table(
    "totals", f"phone string, line_count bigint, {_FLOW_SCHEMA}", keys=("phone",)
)
PHONE_SUMMARIES = Table(
    "phone_summaries",
    "log_file string, line_count bigint, phone_sketch binary",
    keys=("log_file",),
)

_INGESTED_FILES = Table("ingested_files", "log_file string")
_MERGED_FILES = Table("merged_files", "file_path string")
_COUNTED_LINES = Table(
    "counted_lines",
    "usage_day string, digest binary, phone string, up_flow bigint, down_flow bigint",
    partition_by="usage_day",
)


def write_totals_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    strict: bool = True,
    single_file: bool = False,
) -> int:
    """Aggregate the logs in ``input_path`` and write upload, download and total bytes as text, sorted by phone.

    In strict mode, the first invalid line fails the job. Otherwise invalid lines are dropped and their
    count is returned. The output directory must not already exist.
    """
    if Location(spark, output_path).exists():
        raise FileExistsError(f"The output folder already exists: {output_path}")
    records_df = traffic.parse_lines(
        read_lines(spark, input_path).withColumnRenamed("line", "raw_line")
    )
    if strict:
        error_message = F.format_string(
            "Invalid line (%s) in %s: %s", "status", "file_path", "raw_line"
        )
        records_df = records_df.withColumn(
            "phone", F.coalesce("phone", F.raise_error(error_message))
        )

    # Invalid lines are grouped under a null phone. Observing that row in the final stage keeps the count
    # exact when upstream tasks are retried.
    invalid_observation = Observation()
    report_df = (
        traffic.aggregate_flows(records_df)
        .orderBy("phone")
        .observe(
            invalid_observation,
            F.max(F.when(F.col("phone").isNull(), F.col("line_count"))).alias("lines"),
        )
        .filter(F.col("phone").isNotNull())
    )
    write_delimited(
        report_df,
        output_path,
        ["phone", "up_flow", "down_flow", "sum_flow"],
        single_file=single_file,
    )
    return invalid_observation.get["lines"] or 0


def read_totals_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by ``write_totals_report``."""
    return read_delimited(spark, path, f"phone string, {_FLOW_SCHEMA}")


def ingest_lines(lines_df: DataFrame, store: Store) -> None:
    """Write valid lines to ``RECORDS`` and invalid lines, unchanged, to ``QUARANTINE``.

    ``lines_df`` contains complete log files as ``log_file``, ``line_no`` and ``raw_line``. Both tables are
    updated atomically, and previously ingested files are skipped.
    """
    transaction = store.begin()
    new_lines_df = skew_join(
        lines_df, transaction.read(_INGESTED_FILES), ["log_file"], "left_anti"
    )
    parsed_df = traffic.parse_lines(new_lines_df).withColumn(
        "sum_flow", to_long_checked(traffic.record_total_bytes())
    )
    parsed_df = measured(
        parsed_df.withColumn(
            "raw_line", F.when(F.col("status") != "ok", F.col("raw_line"))
        )
    )
    valid_df = transaction.write(RECORDS, parsed_df.filter(F.col("status") == "ok"))
    invalid_df = transaction.write(
        QUARANTINE, parsed_df.filter(F.col("status") != "ok")
    )
    transaction.write(
        _INGESTED_FILES,
        valid_df.select("log_file").union(invalid_df.select("log_file")).distinct(),
    )
    transaction.commit()


def merge_new_logs(
    input_path: str, store: Store, files_per_commit: int = 100_000
) -> int:
    """Merge unprocessed log files into ``TOTALS`` and return the number of files merged.

    Valid lines are deduplicated within and across files and runs. Totals, counted lines and merged
    files are committed atomically, so an interrupted run is safe to retry.
    """
    input_files_df = list_data_files(store.spark, input_path).filter(
        F.col("file_size") > 0
    )
    unmerged_df = input_files_df.join(
        store.read(_MERGED_FILES), "file_path", "left_anti"
    )
    merged_count = 0
    for batch in iter_batches(
        unmerged_df.select("file_path").hint("rebalance"), files_per_commit
    ):
        _merge_files([row.file_path for row in batch], store)
        merged_count += len(batch)
    return merged_count


def _merge_files(paths: list[str], store: Store) -> None:
    transaction = store.begin()
    lines_df = read_lines(
        store.spark, [escape_glob(path) for path in paths]
    ).withColumnRenamed("line", "raw_line")
    deduplicated_df = (
        traffic.parse_valid_records(lines_df)
        .withColumns(
            {"usage_day": traffic.usage_day(), "digest": traffic.line_digest()}
        )
        .select("usage_day", "digest", "phone", "up_flow", "down_flow")
        .distinct()
    )
    if transaction.was_written(_COUNTED_LINES):
        # A duplicate line keeps its original timestamp, so only the incoming days' partitions need to be read.
        incoming_df, days = materialize_and_aggregate(
            deduplicated_df, F.collect_set("usage_day")
        )
        existing_df = transaction.read(_COUNTED_LINES, F.col("usage_day").isin(days))
        deduplicated_df = incoming_df.join(existing_df, "digest", "left_anti")
    increments_df = traffic.aggregate_flows(
        transaction.write(_COUNTED_LINES, deduplicated_df)
    )

    widened_df = increments_df.withColumns(
        {name: to_wide_integer(name) for name in _TOTAL_COLUMNS}
    )
    totals_df = add_stored_totals(widened_df, transaction.read(TOTALS), TOTALS.keys)
    transaction.write(
        TOTALS,
        totals_df.withColumns(
            {name: to_long_checked(F.col(name)) for name in _TOTAL_COLUMNS}
        ),
    )
    transaction.write(
        _MERGED_FILES,
        create_local_df(store.spark, zip(paths), _MERGED_FILES.schema).coalesce(1),
    )
    transaction.commit()


def write_daily_usage(
    lines_df: DataFrame, path: str, days: Collection[str] | None = None
) -> None:
    """Write the bytes per phone and day to a table partitioned by ``usage_day``.

    ``lines_df`` must contain all lines, including late arrivals, for the days being built: those in ``days``,
    or by default every day in the input. Dynamic partition overwrite replaces only the days that have rows.
    """
    records_df = traffic.parse_valid_records(lines_df).withColumn(
        "usage_day", traffic.usage_day()
    )
    if days is not None:
        records_df = records_df.filter(F.col("usage_day").isin(list(days)))
    usage_df = traffic.aggregate_flows(records_df, "usage_day").hint(
        "rebalance", "usage_day"
    )
    usage_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "usage_day"
    )


def read_daily_usage(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_daily_usage``."""
    usage_df = spark.read.schema(
        f"phone string, line_count bigint, {_FLOW_SCHEMA}, usage_day string"
    ).parquet(path)
    return usage_df.select("phone", "usage_day", *_TOTAL_COLUMNS)


def store_phone_summaries(lines_df: DataFrame, store: Store) -> None:
    """Upsert a summary of each complete log file in ``lines_df`` into ``PHONE_SUMMARIES``."""
    store.write(
        PHONE_SUMMARIES,
        traffic.build_phone_sketches(traffic.parse_valid_records(lines_df)),
    )
