"""Next-day forecasts of each account's average transaction amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import wide_sum
from tallymill.operators.spend import filter_complete_transactions


def daily_averages(transactions: DataFrame) -> DataFrame:
    """Return each account's ``txn_count`` and ``mean_amount`` per ``day``."""
    return (
        filter_complete_transactions(transactions)
        .groupBy("account_id", F.col("transaction_time").cast("date").alias("day"))
        .agg(
            F.count("*").alias("txn_count"),
            (wide_sum("amount").cast("double") / F.count("*")).alias("mean_amount"),
        )
    )


def fit_forecast(daily_stats: DataFrame) -> DataFrame:
    """Forecast each account's amount as the median of its ``daily_averages``.

    The median is the constant that minimizes absolute error, and it is robust to outliers.
    """
    return daily_stats.groupBy("account_id").agg(
        F.sum("txn_count").alias("train_count"),
        F.percentile_approx("mean_amount", 0.5).alias("predicted_amount"),
    )


def backtest_forecast(transactions: DataFrame) -> DataFrame:
    """Fit on all days but the last, and join the predictions to the holdout day's actual averages."""
    daily_stats = daily_averages(transactions)
    last_day = (
        filter_complete_transactions(transactions)
        .agg(F.max("transaction_time").cast("date"))
        .scalar()
    )
    actual = daily_stats.filter(F.col("day") == last_day).select(
        "account_id", F.col("mean_amount").alias("actual_amount")
    )
    return (
        fit_forecast(daily_stats.filter(F.col("day") < last_day))
        .join(actual, "account_id")
        .select("account_id", "train_count", "actual_amount", "predicted_amount")
    )
