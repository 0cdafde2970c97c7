"""Maintain the spend report: each account's average amount per sliding window.

Each row stores its sum and count, so averages can be updated exactly as later transactions arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import is_in_values
from tallymill.operators import spend
from tallymill.operators.joins import skew_join
from tallymill.operators.upsert import add_stored_totals
from tallymill.sources.store import Batch, Store, Table, Transaction
from tallymill.workspace import materialize_and_aggregate

REPORT = Table(
    "spend_windows",
    "account_id bigint, log_ts timestamp_ntz, amount bigint, txn_count bigint, "
    "sum_high bigint, sum_low bigint, window_hour bigint, window_day bigint",
    keys=("account_id", "log_ts"),
    layout=lambda df: df.sortWithinPartitions("window_day", "window_hour"),
    partition_by="window_day",
)
_MERGED_LOADS = Table("merged_loads", "load_no int")


def read_report(store: Store) -> DataFrame:
    """Return the report, with one row per ``account_id`` and ``log_ts``."""
    return store.read(REPORT).select("account_id", "log_ts", "amount", "txn_count")


def merge_loads(transactions_df: DataFrame, store: Store) -> None:
    """Merge complete loads into the report, skipping any ``load_no`` that was already merged."""
    transaction = store.begin()
    projected_df = transactions_df.select("load_no", *spend.TRANSACTION_COLUMNS)
    unmerged_df = skew_join(
        projected_df, transaction.read(_MERGED_LOADS), ["load_no"], "left_anti"
    )
    _upsert_windows(transaction, unmerged_df)
    transaction.write(_MERGED_LOADS, unmerged_df.select("load_no").distinct())
    transaction.commit()


def merge_batch(transactions_df: DataFrame, store: Store, batch: Batch) -> None:
    """Merge a streaming micro-batch into the report. Replayed batches are skipped."""
    transaction = store.begin(batch)
    if not transaction.is_replay:
        _upsert_windows(transaction, transactions_df)
        transaction.commit()


def diff_reports(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each row of ``after_df`` as ``inserted``, ``updated`` or ``kept`` relative to ``before_df``."""
    previous_df = before_df.withColumnsRenamed(
        {"amount": "previous_amount", "txn_count": "previous_count"}
    )
    outcome = (
        F.when(F.col("previous_count").isNull(), "inserted")
        .when(F.col("txn_count") > F.col("previous_count"), "updated")
        .otherwise("kept")
    )
    return after_df.join(previous_df, list(REPORT.keys), "left").select(
        *REPORT.keys, "amount", "previous_amount", outcome.alias("outcome")
    )


def _upsert_windows(transaction: Transaction, transactions_df: DataFrame) -> None:
    """Upsert the windows affected by ``transactions_df``, reading only the matching day partitions of the report."""
    sums_df = spend.compute_window_sums(transactions_df)
    if transaction.was_written(REPORT):
        new_sums_df, hours = materialize_and_aggregate(
            sums_df, F.collect_set("window_hour")
        )
        days = {hour // 24 for hour in hours}
        stored_df = transaction.read(
            REPORT,
            is_in_values("window_day", days) & is_in_values("window_hour", hours),
        )
        sums_df = add_stored_totals(
            new_sums_df, stored_df, ["account_id", "window_hour"]
        )
    transaction.write(
        REPORT,
        spend.with_averages(sums_df).withColumn(
            "window_day", F.floor(F.col("window_hour") / 24)
        ),
    )
