"""Batch analysis of late transactions dropped by a streaming watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import clock
from tallymill.functions.numbers import truncated_mean
from tallymill.operators.joins import skew_join
from tallymill.operators.ordering import add_prefix_max
from tallymill.operators.sliding import WINDOW_HOURS
from tallymill.operators.spend import (
    TRANSACTION_COLUMNS,
    WINDOW_SUMS,
    amount_aggregates,
    filter_complete_transactions,
    compute_window_sums,
)
from tallymill.sizing import measured

WATERMARK_DELAY_SECONDS = 5


def find_late_messages(
    messages: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Return decoded messages whose batch (``batch_no``) arrived after at least one of their windows closed."""
    return _filter_late_messages(_get_valid_messages(messages), delay_seconds)


def _get_valid_messages(messages: DataFrame) -> DataFrame:
    """Return valid messages for reuse across multiple passes, so a large topic is decoded only once."""
    return measured(
        filter_complete_transactions(messages).select(
            "message_id", "batch_no", *TRANSACTION_COLUMNS
        )
    )


def _filter_late_messages(valid_messages: DataFrame, delay_seconds: int) -> DataFrame:
    batch_max_times = valid_messages.groupBy("batch_no").agg(
        clock.to_epoch_micros(F.max("transaction_time")).alias("newest")
    )
    running_max_times = add_prefix_max(
        batch_max_times, ["batch_no"], "newest", "frontier"
    )
    watermark = F.col("frontier") - delay_seconds * clock.MICROS_PER_SECOND
    # A message's windows end at the five hour boundaries following its event time.
    closed_windows = clock.micros_to_epoch_hour(watermark) - clock.to_epoch_hour(
        F.col("transaction_time")
    )
    return (
        skew_join(valid_messages, running_max_times, ["batch_no"])
        .filter(closed_windows > 0)
        .select(
            "message_id",
            *TRANSACTION_COLUMNS,
            clock.micros_to_timestamp(watermark).alias("watermark_ts"),
            F.least(closed_windows, F.lit(WINDOW_HOURS))
            .cast("int")
            .alias("lost_windows"),
        )
    )


def reconcile_report(
    messages: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Find windows whose streaming average is missing or incorrect because of late messages."""
    valid_messages = _get_valid_messages(messages)
    first_window = clock.to_epoch_hour(F.col("transaction_time")) - (WINDOW_HOURS - 1)
    dropped_sums = (
        _filter_late_messages(valid_messages, delay_seconds)
        .withColumn(
            "window_hour",
            F.explode(
                F.sequence(first_window, first_window + F.col("lost_windows") - 1)
            ),
        )
        .groupBy("account_id", "window_hour")
        .agg(
            F.struct(
                *(
                    agg_expr.alias(name)
                    for name, agg_expr in amount_aggregates().items()
                )
            ).alias("lost")
        )
    )
    streamed_sums = [F.col(name) - F.col("lost")[name] for name in WINDOW_SUMS]
    return (
        compute_window_sums(valid_messages)
        .join(dropped_sums, ["account_id", "window_hour"])
        .select(
            "account_id",
            clock.epoch_hour_to_timestamp(F.col("window_hour")).alias("log_ts"),
            truncated_mean(*streamed_sums).alias("streamed_amount"),
            truncated_mean(*map(F.col, WINDOW_SUMS)).alias("full_amount"),
            F.col("lost.txn_count").alias("lost_messages"),
        )
        .filter(~F.col("streamed_amount").eqNullSafe(F.col("full_amount")))
    )


def evaluate_watermark_delays(
    transactions: DataFrame, delays_seconds: Sequence[int]
) -> DataFrame:
    """For each watermark delay, count transactions that would be late, miss a window, or miss all windows.

    Transactions are processed in ``received_at`` order. All delays are evaluated in a single pass.
    """
    event_times = filter_complete_transactions(transactions).select(
        "received_at",
        clock.to_epoch_micros(F.col("transaction_time")).alias("time"),
        F.spark_partition_id().alias("split"),
    )
    # Rows with the same arrival time are ordered by event time, so none can make another late. This also
    # spreads a hot timestamp across tasks, and the input partition id does the same for identical rows.
    lag = F.col("frontier") - F.col("time")
    lags = add_prefix_max(event_times, event_times.columns, "time", "frontier").select(
        lag.alias("behind"),
        (lag + F.pmod("time", F.lit(clock.MICROS_PER_HOUR))).alias("hour_behind"),
    )
    delay_metrics = []
    for seconds in delays_seconds:
        delay_micros = seconds * clock.MICROS_PER_SECOND
        delay_metrics.append(
            F.struct(
                F.lit(seconds).alias("delay_seconds"),
                F.count("*").alias("total_rows"),
                F.count_if(F.col("behind") > delay_micros).alias("late_rows"),
                F.count_if(
                    F.col("hour_behind") >= delay_micros + clock.MICROS_PER_HOUR
                ).alias("clipped_rows"),
                F.count_if(
                    F.col("hour_behind")
                    >= delay_micros + WINDOW_HOURS * clock.MICROS_PER_HOUR
                ).alias("dropped_rows"),
            )
        )
    return lags.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
