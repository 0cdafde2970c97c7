"""Spend reports over streams of transactions."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions import clock
from tallymill.functions.numbers import split_high_low, truncated_mean
from tallymill.jobs.spend_report import REPORT, merge_batch
from tallymill.operators import spend
from tallymill.operators.lateness import WATERMARK_DELAY_SECONDS
from tallymill.operators.sliding import WINDOW_HOURS, aggregate_windows
from tallymill.session import override_conf
from tallymill.sources.folders import escape_glob
from tallymill.sources.jdbc import JdbcTable
from tallymill.sources.store import Batch, Store, Table
from tallymill.sources.topics import read_messages
from tallymill.streaming.batches import (
    cache_batch,
    make_table_writer,
    with_compaction,
    start_foreach_batch,
)
from tallymill.workspace import materialize_and_aggregate

CLOSED_WINDOWS = Table(
    "closed_windows",
    "account_id bigint, log_ts timestamp_ntz, amount bigint",
    keys=("account_id", "log_ts"),
)
# The same table with per-source counts, for reports backfilled from an archive.
COUNTED_WINDOWS = replace(
    CLOSED_WINDOWS,
    schema=f"{CLOSED_WINDOWS.schema}, archive_count bigint, stream_count bigint",
)
INVALID_MESSAGES = Table("invalid_messages", "status string, csv_line string")
TRANSACTIONS = Table(
    "transactions",
    "message_id bigint, account_id bigint, amount bigint, transaction_time timestamp_ntz",
)
QUARANTINE = Table("quarantine", "message_id bigint, status string, csv_line string")
HOURLY_ACTIVITY = Table(
    "hourly_activity", "hour bigint, txn_count bigint, accounts binary", keys=("hour",)
)

_PARTIAL_SUMS = ("sum_high", "sum_low", "archive_count", "stream_count")
# Hourly partial sums per account for an archive's open windows, timestamped with their latest transaction.
_OPEN_HOURS = Table(
    "open_hours",
    "account_id bigint, transaction_time timestamp_ntz, "
    + ", ".join(f"{name} bigint" for name in _PARTIAL_SUMS),
)
_ARCHIVE_BATCH = Batch("archive", 0)

# By default Spark filters late rows using the previous batch's watermark, in case another stateful
# operator follows. With a single stateful operator it can use the current watermark, so lateness
# doesn't depend on whether the stream happened to be idle between two batches.
_CURRENT_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# Spark's watermark starts at 1970, which would mark earlier timestamps as late before any data arrives.
# Event time is therefore shifted forward by 2000 years; progress reports show 2024 as 4024.
_EVENT_TIME_OFFSET_MICROS = 730_485 * 24 * clock.MICROS_PER_HOUR


def compute_closed_window_averages(
    transactions: DataFrame,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Average amounts per account and window, emitting each window and evicting its state once the watermark passes.

    ``carried`` is a stream of partial sums from an archive, whose transactions are counted in ``archive_count``.
    """
    partial_sum_columns = dict(
        zip(_PARTIAL_SUMS, (*split_high_low(F.col("amount")), F.lit(0), F.lit(1)))
    )
    partial_sums = transactions.withColumns(partial_sum_columns).select(
        "account_id", "transaction_time", *_PARTIAL_SUMS
    )
    event_time = F.timestamp_micros(
        clock.to_epoch_micros(F.col("transaction_time")) + _EVENT_TIME_OFFSET_MICROS
    )
    return _compute_window_averages(
        (partial_sums if carried is None else partial_sums.unionByName(carried))
        .withColumn("event_time", event_time)
        .withWatermark("event_time", f"{delay_seconds} seconds")
        .groupBy(
            "account_id", F.window("event_time", f"{WINDOW_HOURS} hours", "1 hour")
        )
        .agg(*(F.sum(name).alias(name) for name in _PARTIAL_SUMS))
        .withColumn(
            "log_ts",
            clock.micros_to_timestamp(
                F.unix_micros("window.start") - _EVENT_TIME_OFFSET_MICROS
            ),
        )
    )


def start_spend_report(
    spark: SparkSession,
    source: str,
    sink: Store | JdbcTable,
    checkpoint_path: str,
    interval: str | None = None,
    *,
    strict: bool = False,
    archive: DataFrame | None = None,
    **source_options: object,
) -> list[StreamingQuery]:
    """Aggregate CSV messages from a topic or directory and upsert the closed windows into a keyed report.

    Given an ``archive`` of historical transactions, backfill its closed windows first and seed the stream
    with its open ones, so that windows spanning the cutover include both sources. Pass the archive on
    every restart from this checkpoint; it is read only once.

    In strict mode, an invalid message fails the query. Otherwise a second query quarantines invalid
    messages, which are available through ``read_invalid_messages``.
    """
    messages = read_messages(spark, source, "csv_line", **source_options)
    upsert = _make_report_writer(
        sink, CLOSED_WINDOWS if archive is None else COUNTED_WINDOWS
    )
    archive_sums, is_after_backfill = None, F.lit(True)
    if archive is not None:
        archive_sums, is_after_backfill = _backfill_from_archive(
            archive, upsert, Store(spark, f"{checkpoint_path}/handover")
        )

    averages = compute_closed_window_averages(
        spend.decode_messages(messages).filter(_is_valid(strict)), carried=archive_sums
    )
    with override_conf(spark, _CURRENT_WATERMARK_SETTINGS):
        windows_checkpoint = f"{checkpoint_path}/windows"
        queries = [
            start_foreach_batch(
                averages,
                lambda batch_df, batch: upsert(
                    batch_df.filter(is_after_backfill), batch
                ),
                windows_checkpoint,
                interval,
            )
        ]
    if not strict:
        quarantine_writer = make_table_writer(
            _get_quarantine_store(spark, checkpoint_path), INVALID_MESSAGES
        )
        quarantine_checkpoint = f"{checkpoint_path}/screening"
        queries.append(
            start_foreach_batch(
                spend.find_invalid_messages(messages),
                quarantine_writer,
                quarantine_checkpoint,
                interval,
            )
        )
    return queries


def read_invalid_messages(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Return the messages quarantined by the report that uses ``checkpoint_path``."""
    return _get_quarantine_store(spark, checkpoint_path).read(INVALID_MESSAGES)


def start_live_report(
    transactions: DataFrame,
    store: Store,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge every batch into the ``jobs.spend_report`` report, including open windows and late rows.

    Windows are never finalized here, so the stored report serves as the state instead of a state store.
    """
    handler = with_compaction(
        lambda batch_df, batch: merge_batch(batch_df, store, batch), store, REPORT
    )
    return start_foreach_batch(transactions, handler, checkpoint_path, interval)


def start_topic_ingest(
    messages: DataFrame, store: Store, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest each ``message_id`` and ``csv_line`` exactly once, into ``TRANSACTIONS`` if valid or else ``QUARANTINE``."""

    def ingest_batch(decoded_df: DataFrame, batch: Batch) -> None:
        transaction = store.begin(batch)
        if not transaction.is_replay:
            with cache_batch(decoded_df):
                transaction.write(
                    TRANSACTIONS, decoded_df.filter(F.col("status") == "ok")
                )
                transaction.write(
                    QUARANTINE, decoded_df.filter(F.col("status") != "ok")
                )
            transaction.commit()

    handler = with_compaction(ingest_batch, store, TRANSACTIONS, QUARANTINE)
    return start_foreach_batch(
        spend.decode_messages(messages), handler, checkpoint_path, interval
    )


def start_account_activity(
    transactions: DataFrame,
    store: Store,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a fixed-size sketch per hour in ``HOURLY_ACTIVITY``, for ``spend.estimate_active_accounts``."""
    upsert = make_table_writer(store, HOURLY_ACTIVITY)
    return start_foreach_batch(
        spend.summarize_hourly_activity(transactions),
        upsert,
        checkpoint_path,
        interval,
        "update",
    )


def _compute_window_averages(windows: DataFrame) -> DataFrame:
    amount = truncated_mean(
        F.col("sum_high"),
        F.col("sum_low"),
        F.col("archive_count") + F.col("stream_count"),
    )
    return windows.select(
        "account_id", "log_ts", amount.alias("amount"), "archive_count", "stream_count"
    )


def _backfill_from_archive(
    archive: DataFrame,
    upsert: Callable[[DataFrame, Batch], None],
    backfill_store: Store,
) -> tuple[DataFrame, Column]:
    """Upsert the archive's closed windows into the report, unless an earlier run already did.

    Return a stream of hourly partial sums for the open windows, and a predicate matching windows after
    the backfill. The entire stream arrives in the first batch, so it also initializes the watermark.
    """
    transaction = backfill_store.begin(_ARCHIVE_BATCH)
    if not transaction.is_replay:
        sums = (
            expr.alias(name)
            for name, expr in zip(_PARTIAL_SUMS, spend.amount_aggregates().values())
        )
        hourly_sums, last_closed_hour = materialize_and_aggregate(
            spend.filter_complete_transactions(archive)
            .groupBy(
                "account_id",
                clock.to_epoch_hour(F.col("transaction_time")).alias("hour"),
            )
            .agg(
                F.max("transaction_time").alias("transaction_time"),
                *sums,
                F.lit(0).alias("stream_count"),
            ),
            _last_closed_window(),
        )
        windows = aggregate_windows(
            hourly_sums,
            "account_id",
            F.col("hour"),
            {name: F.sum(name) for name in _PARTIAL_SUMS},
        )
        closed_windows = windows.filter(F.col("window_hour") <= last_closed_hour)
        upsert(
            _compute_window_averages(
                closed_windows.withColumn(
                    "log_ts", clock.epoch_hour_to_timestamp(F.col("window_hour"))
                )
            ),
            _ARCHIVE_BATCH,
        )
        transaction.write(
            _OPEN_HOURS, hourly_sums.filter(F.col("hour") > last_closed_hour)
        )
        transaction.commit()

    (segment_path,) = backfill_store.segments_in_use(_OPEN_HOURS).values()
    last_closed_hour = (
        backfill_store.read(_OPEN_HOURS).agg(_last_closed_window()).first()[0]
    )
    is_after_backfill = (
        F.lit(True)
        if last_closed_hour is None
        else clock.to_epoch_hour(F.col("log_ts")) > last_closed_hour
    )
    return (
        backfill_store.spark.readStream.schema(_OPEN_HOURS.schema).parquet(
            escape_glob(segment_path)
        ),
        is_after_backfill,
    )


def _last_closed_window() -> Column:
    watermark = (
        F.max(clock.to_epoch_micros(F.col("transaction_time")))
        - WATERMARK_DELAY_SECONDS * clock.MICROS_PER_SECOND
    )
    return clock.micros_to_epoch_hour(watermark) - WINDOW_HOURS


def _make_report_writer(
    sink: Store | JdbcTable, table: Table
) -> Callable[[DataFrame, Batch], None]:
    """Return a batch handler that upserts windows. The count columns are optional in a JDBC table."""
    if isinstance(sink, Store):
        return make_table_writer(sink, table)

    def upsert(windows: DataFrame, _batch: Batch) -> None:
        missing_columns = {"archive_count", "stream_count"} - set(
            map(str.lower, sink.read(windows.sparkSession).columns)
        )
        sink.upsert(windows.drop(*missing_columns), table.keys)

    return upsert


def _is_valid(strict: bool) -> Column:
    is_valid = F.col("status") == "ok"
    error_expr = F.raise_error(
        F.format_string("Invalid message (%s): %s", "status", "csv_line")
    )
    return F.when(is_valid, True).otherwise(error_expr) if strict else is_valid


def _get_quarantine_store(spark: SparkSession, checkpoint_path: str) -> Store:
    return Store(spark, f"{checkpoint_path}/set-aside")
