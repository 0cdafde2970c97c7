"""Reports on the ``account_transactions`` archive and the ``transaction_topic`` messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import spend_report
from tallymill.operators import lateness, spend
from tallymill.operators.forecast import backtest_forecast
from tallymill.sources.datasets import load
from tallymill.sources.store import Store
from tallymill.workspace import new_work_path

INITIAL_LOAD_CUTOFF = 40
CANDIDATE_DELAYS_SECONDS = (5, 60, 600, 3600, 21600)
AMOUNT_QUANTILES = {"amount_p50": 0.5, "amount_p95": 0.95}


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "account_transactions")


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.decode_messages(load(spark, data_dir, "transaction_topic"))


def spend_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored spend report from the whole archive."""
    store = Store(spark, new_work_path(spark, "spend-report"))
    spend_report.merge_loads(_load_transactions(spark, data_dir), store)
    return spend_report.read_report(store)


def spend_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from the initial loads, upsert the remaining loads, and return each window's outcome."""
    store = Store(spark, new_work_path(spark, "spend-report"))
    transactions = _load_transactions(spark, data_dir)
    spend_report.merge_loads(
        transactions.filter(F.col("load_no") <= INITIAL_LOAD_CUTOFF), store
    )
    initial_report = spend_report.read_report(store)
    spend_report.merge_loads(
        transactions.filter(F.col("load_no") > INITIAL_LOAD_CUTOFF), store
    )
    return spend_report.diff_reports(initial_report, spend_report.read_report(store))


def spend_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions above ten times the account's average in the last completed window."""
    return spend.detect_spikes(_load_transactions(spark, data_dir))


def spend_window_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of the amounts in each window."""
    return spend.estimate_window_quantiles(
        _load_transactions(spark, data_dir), AMOUNT_QUANTILES
    )


def spend_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's average amount on the archive's last day from the preceding days."""
    return backtest_forecast(_load_transactions(spark, data_dir))


def spend_watermark_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived transactions that each candidate watermark delay would have dropped."""
    return lateness.evaluate_watermark_delays(
        _load_transactions(spark, data_dir), CANDIDATE_DELAYS_SECONDS
    )


def spend_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that the streaming report drops from some or all of their windows."""
    return lateness.find_late_messages(_load_messages(spark, data_dir))


def spend_report_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows of the streaming report that are wrong or missing because of late messages."""
    return lateness.reconcile_report(_load_messages(spark, data_dir))
