"""Sliding-window aggregates of transactions (``account_id``, ``amount`` in cents, ``transaction_time``).

A window is identified by its start: ``log_ts`` as a timestamp, ``window_hour`` as an epoch hour.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.functions.clock import to_epoch_hour, epoch_hour_to_timestamp
from tallymill.functions.numbers import (
    parse_long,
    sum_high_low,
    truncated_mean,
    to_wide_integer,
)
from tallymill.functions.sketches import distinct_sketch
from tallymill.functions.text import evaluate_once, is_full_match
from tallymill.operators.joins import skew_join
from tallymill.operators.sliding import (
    WINDOW_HOURS,
    aggregate_windows,
    explode_window_starts,
)

TRANSACTION_COLUMNS = ("account_id", "amount", "transaction_time")
# Partial aggregates for a window's average. Unlike averages, these are additive.
WINDOW_SUMS = ("sum_high", "sum_low", "txn_count")

# yyyy-MM-dd HH:mm:ss with up to three fractional digits. Year 0 is not a valid calendar year.
_TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?"
)
# Matches messages known to be valid without decoding. Excludes numbers near the 64-bit limits and 29 February.
_VALID_MESSAGE_PATTERN = (
    r"(-?\d{1,18},){2}[1-9]\d{3}-(?!02-(29|3)|(0[469]|11)-31)(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01]) "
    r"([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,3})?"
)
# KLL quantile sketch size, giving a maximum rank error of about 0.15 percent.
_QUANTILE_SKETCH_SIZE = 2048


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode ``csv_line`` as ``account_id,amount,time``. Supports streaming DataFrames.

    ``status`` is ``ok``, ``empty``, ``field_count``, ``bad_number`` or ``bad_time``, and the decoded
    columns are null unless it is ``ok``. Quoted or padded fields are rejected.
    """
    line = F.col("csv_line")
    raw_timestamp = F.get("_fields", 2)
    account_id = parse_long(F.get("_fields", 0))
    amount = parse_long(F.get("_fields", 1))
    timestamp = F.when(
        is_full_match(raw_timestamp, _TIME_PATTERN),
        raw_timestamp.try_cast("timestamp_ntz"),
    )
    split_messages = messages.withColumn(
        "_fields", F.split(line, ",", len(TRANSACTION_COLUMNS) + 1)
    )
    decoded = F.struct(
        account_id.alias("account_id"),
        amount.alias("amount"),
        timestamp.alias("transaction_time"),
    )
    status = (
        F.when(line.isNull() | (line == ""), "empty")
        .when(F.size("_fields") != len(TRANSACTION_COLUMNS), "field_count")
        .when(
            F.col("_decoded.account_id").isNull() | F.col("_decoded.amount").isNull(),
            "bad_number",
        )
        .when(F.col("_decoded.transaction_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    return split_messages.withColumn("_decoded", evaluate_once(decoded)).select(
        *messages.columns,
        status.alias("status"),
        *(
            F.when(status == "ok", F.col("_decoded")[name]).alias(name)
            for name in TRANSACTION_COLUMNS
        ),
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that ``decode_messages`` rejects, decoding only those that fail a regex pre-check."""
    candidates = messages.filter(
        ~is_full_match(F.col("csv_line"), _VALID_MESSAGE_PATTERN).eqNullSafe(True)
    )
    return decode_messages(candidates).filter(F.col("status") != "ok")


def filter_complete_transactions(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a non-null account ID, amount and timestamp."""
    has_account, has_amount, has_timestamp = (
        F.col(name).isNotNull() for name in TRANSACTION_COLUMNS
    )
    return transactions.filter(has_account & has_amount & has_timestamp)


def amount_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for the ``WINDOW_SUMS`` columns."""
    return dict(zip(WINDOW_SUMS, (*sum_high_low(F.col("amount")), F.count("*"))))


def compute_window_sums(transactions: DataFrame) -> DataFrame:
    """Compute the ``WINDOW_SUMS`` for each account and window."""
    return aggregate_windows(
        filter_complete_transactions(transactions),
        "account_id",
        to_epoch_hour(F.col("transaction_time")),
        amount_aggregates(),
    )


def with_averages(window_sums: DataFrame) -> DataFrame:
    """Add ``log_ts`` and the average ``amount``, truncated toward zero, to the output of ``compute_window_sums``."""
    average = truncated_mean(*map(F.col, WINDOW_SUMS))
    return window_sums.withColumns(
        {"log_ts": epoch_hour_to_timestamp(F.col("window_hour")), "amount": average}
    )


def detect_spikes(transactions: DataFrame, factor: int = 10) -> DataFrame:
    """Find transactions above ``factor`` times the account's average in the last completed window."""
    baselines = (
        with_averages(compute_window_sums(transactions))
        .select("account_id", "window_hour", F.col("amount").alias("baseline"))
        .filter(F.col("baseline") > 0)
    )
    candidates = (
        filter_complete_transactions(transactions)
        .filter(F.col("amount") > factor)
        .select(
            *TRANSACTION_COLUMNS,
            (to_epoch_hour(F.col("transaction_time")) - WINDOW_HOURS).alias(
                "window_hour"
            ),
        )
    )
    return (
        skew_join(candidates, baselines, ["account_id", "window_hour"])
        .filter(F.col("amount") > to_wide_integer("baseline") * factor)
        .withColumn("log_ts", epoch_hour_to_timestamp(F.col("window_hour")))
        .select("account_id", "transaction_time", "amount", "log_ts", "baseline")
    )


def estimate_window_quantiles(
    transactions: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of ``amount`` across all accounts per window by merging hourly sketches."""
    hourly = (
        filter_complete_transactions(transactions)
        .groupBy(to_epoch_hour(F.col("transaction_time")).alias("hour"))
        .agg(
            F.count("*").alias("txn_count"),
            F.kll_sketch_agg_bigint("amount", _QUANTILE_SKETCH_SIZE).alias("amounts"),
        )
    )
    windows = _group_by_window(hourly).agg(
        F.sum("txn_count").alias("txn_count"),
        F.kll_merge_agg_bigint("amounts", _QUANTILE_SKETCH_SIZE).alias("amounts"),
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank))
        for name, rank in quantiles.items()
    }
    return windows.withColumns(estimates).drop("amounts")


def summarize_hourly_activity(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and an HLL sketch of accounts per hour. Supports streaming DataFrames."""
    return (
        filter_complete_transactions(transactions)
        .groupBy(to_epoch_hour(F.col("transaction_time")).alias("hour"))
        .agg(
            F.count("*").alias("txn_count"),
            distinct_sketch("account_id").alias("accounts"),
        )
    )


def estimate_active_accounts(hourly: DataFrame) -> DataFrame:
    """Estimate the distinct account count per window from the output of ``summarize_hourly_activity``."""
    return _group_by_window(hourly).agg(
        F.sum("txn_count").alias("txn_count"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("account_count"),
    )


def _group_by_window(hourly: DataFrame) -> GroupedData:
    windows = hourly.withColumn("window_hour", explode_window_starts(F.col("hour")))
    return windows.groupBy(
        epoch_hour_to_timestamp(F.col("window_hour")).alias("log_ts")
    )
