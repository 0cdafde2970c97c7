from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallymill.jobs import spend_report
from tallymill.operators import sliding, spend
from tallymill.operators.forecast import backtest_forecast
from tallymill.queries import spend as reports
from tallymill.queries.spend_sql import COMPLETE_TRANSACTIONS, TRANSACTION_WINDOWS
from tallymill.sources.store import Transaction
from tests.support import (
    SimulatedCrash,
    assert_quantile,
    assert_rows_equal,
    at,
    make_dataset,
    connect_duckdb,
    get_query_plan,
    sample_dir,
    stop,
)


def archive(spark, *rows):
    return make_dataset(
        spark,
        "account_transactions",
        [(*row[:2], at(row[2]), at(row[2]), row[3]) for row in rows],
    )


def test_partition_size_stays_bounded_as_archive_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sliding, "_INPUT_BYTES_PER_TASK", 1000, raising=False)
    max_partition_sizes = []
    for num_accounts in (5_000, 25_000):
        path = str(tmp_path / str(num_accounts))
        archive(
            spark, *((i, i, "2024-05-01 10:00", 1) for i in range(num_accounts))
        ).coalesce(1).write.parquet(path)
        sums_df = spend.compute_window_sums(spark.read.parquet(path))
        partition_sizes = [
            row["count"]
            for row in sums_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 5 * num_accounts
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_merge_loads_is_idempotent_and_weights_averages_by_count(
    spark, store, tmp_path, monkeypatch
):
    first_df = archive(
        spark,
        (1, 10, "2024-05-01 10:00", 1),
        (1, 20, "2024-05-01 10:59", 1),
        (2, 5, "2024-05-01 10:00", 1),
    )
    second_df = archive(spark, (1, 100, "2024-05-01 14:00", 2))
    spend_report.merge_loads(first_df, store)
    rows_before_crash = spend_report.read_report(store).collect()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Transaction, "commit", stop)
        spend_report.merge_loads(second_df, store)
    assert_rows_equal(spend_report.read_report(store), rows_before_crash)

    for input_df in (second_df, first_df.union(second_df)):
        spend_report.merge_loads(input_df, store)
        assert_rows_equal(
            spend_report.read_report(store).select(
                "account_id", F.hour("log_ts"), "amount", "txn_count"
            ),
            [
                *((1, hour, 15, 2) for hour in range(6, 10)),
                (1, 10, 43, 3),
                *((1, hour, 100, 1) for hour in range(11, 15)),
                *((2, hour, 5, 1) for hour in range(6, 11)),
            ],
        )


def test_window_sums_may_exceed_64_bits(spark):
    sums_df = spend.compute_window_sums(
        archive(spark, *[(1, 2**63 - 1, "2024-05-01 10:00", 1)] * 2)
    )
    assert_rows_equal(spend.with_averages(sums_df).select("amount"), [(2**63 - 1,)] * 5)
    assert get_query_plan(sums_df).count("Arguments: hashpartitioning") == 2


def test_window_quantiles_are_observed_amounts_at_expected_rank(spark, data_dir):
    amounts_sql = f"SELECT log_ts, list(amount) FROM ({TRANSACTION_WINDOWS}) GROUP BY 1"
    amounts_by_window = dict(connect_duckdb(data_dir).sql(amounts_sql).fetchall())
    rows = reports.spend_window_quantiles_approx(spark, data_dir).collect()
    assert {row.log_ts: row.txn_count for row in rows} == {
        start: len(amounts) for start, amounts in amounts_by_window.items()
    }
    for row in rows:
        for name, quantile in reports.AMOUNT_QUANTILES.items():
            assert_quantile(row[name], amounts_by_window[row.log_ts], quantile)


def test_window_quantiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    timestamp = F.expr("TIMESTAMP_NTZ '2024-05-01 10:00:00'")
    large_df = spark.range(500_000).select(
        F.lit(1).alias("account_id"), F.col("id").alias("amount")
    )
    estimates = spend.estimate_window_quantiles(
        large_df.withColumn("transaction_time", timestamp), {"p95": 0.95}
    ).collect()
    assert [row.p95 for row in estimates] == [pytest.approx(475_000, abs=5000)] * 5


def test_forecast_beats_global_median_baseline_on_holdout_day(spark):
    data_dir = sample_dir("sf0.01")
    split_sql = f"""
        SELECT *, transaction_time::DATE < max(transaction_time::DATE) OVER () AS train
        FROM ({COMPLETE_TRANSACTIONS})"""
    expected_sql = f"""
        SELECT account_id, count(*) FILTER (train) AS seen, avg(amount) FILTER (NOT train) AS actual
        FROM ({split_sql}) GROUP BY 1 HAVING seen > 0 AND actual NOTNULL"""
    forecast_df = reports.spend_forecast_model(spark, data_dir)
    assert_rows_equal(
        forecast_df.drop("predicted_amount"),
        connect_duckdb(data_dir).sql(expected_sql).fetchall(),
    )

    (baseline,) = (
        connect_duckdb(data_dir)
        .sql(f"SELECT median(amount) FROM ({split_sql}) WHERE train")
        .fetchall()[0]
    )
    rows = forecast_df.collect()
    median_abs_error = median(
        abs(row.actual_amount - row.predicted_amount) for row in rows
    )
    assert median_abs_error <= 0.8 * median(
        abs(row.actual_amount - baseline) for row in rows
    )


def test_forecast_excludes_holdout_day_from_training(spark):
    daily_rows = [
        (1, amount, f"2024-05-0{day} 12:00", 1)
        for day, amount in enumerate([10, 2**40, 30, 999], start=1)
    ]
    assert_rows_equal(
        backtest_forecast(archive(spark, *daily_rows, (2, 5, "2024-05-04 12:00", 1))),
        [(1, 3, 999.0, 30.0)],
    )


def test_incremental_load_reads_only_affected_day_partitions(spark, store):
    spend_report.merge_loads(
        archive(spark, (1, 10, "2024-05-01 12:00", 1), (1, 20, "2024-05-09 12:00", 1)),
        store,
    )
    (segment_dir,) = store.segments_in_use(spend_report.REPORT).values()
    # Corrupt the first day's partition so that any attempt to read it fails.
    for path in min(Path(segment_dir.removeprefix("file:")).glob("window_day=*")).glob(
        "part-*"
    ):
        path.write_bytes(b"not Parquet")
    spend_report.merge_loads(archive(spark, (1, 40, "2024-05-09 12:00", 2)), store)
    recent_df = store.read(
        spend_report.REPORT,
        F.col("window_day") > (at("2024-05-02") - at("1970-01-01")).days,
    )
    assert_rows_equal(recent_df.select("amount", "txn_count"), [(30, 2)] * 5)


def test_validation_and_decoding_reject_same_messages(spark):
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in ("0000", 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    lines = [None, "", *(f"1,-2,{date} 23:59:59.5" for date in dates)]
    lines += ["1,2,2024-01-01 24:00:00", f"{2**63},2,2024-01-01 00:00:00"]
    messages_df = make_dataset(
        spark, "transaction_topic", [(i, 1, line) for i, line in enumerate(lines)]
    )
    assert_rows_equal(
        spend.find_invalid_messages(messages_df),
        spend.decode_messages(messages_df).filter("status <> 'ok'").collect(),
    )
