"""Tests that stop each streaming job, replay its last micro-batch, and resume it with new input."""

import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallymill.jobs import spend_report
from tallymill.jobs.cell_table import REJECTED_MUTATIONS, CellTable
from tallymill.operators.spend import estimate_active_accounts
from tallymill.session import create_local_df, override_conf
from tallymill.sources.datasets import SCHEMAS
from tallymill.sources.jdbc import JdbcTable, build_upsert_statements
from tallymill.sources.table_files import FileTable
from tallymill.sources.topics import read_messages, parse_source_settings
from tallymill.streaming import append, batches, cells, index, lookup, spend, traffic
from tallymill.streaming.batches import await_all
from tests.odd_rows import make_log_line
from tests.support import (
    assert_rows_equal,
    at,
    make_dataset,
    remove_last_batch_commit,
    write_lines,
)

NOON = at("2024-05-01 12:00")
TRANSACTION_SCHEMA = "account_id bigint, amount bigint, transaction_time timestamp_ntz"


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_with_replay(spark, tmp_path):
    def run(start_query, schema, *input_batches):
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = tmp_path / "progress"
        for rows in input_batches:
            if checkpoint_dir.exists():
                remove_last_batch_commit(checkpoint_dir)
            create_local_df(spark, rows, schema).coalesce(1).write.parquet(
                input_dir, "append"
            )
            start_query(
                spark.readStream.schema(schema).parquet(input_dir), str(checkpoint_dir)
            ).awaitTermination()

    return run


def test_traffic_totals(run_with_replay, store):
    run_with_replay(
        lambda lines_df, checkpoint_dir: traffic.start_traffic_totals(
            lines_df, store, checkpoint_dir
        ),
        "raw_line string",
        zip([make_log_line("", 1, 2), make_log_line("2", 5, 5), ""]),
        zip([make_log_line("", 1, 2), "", make_log_line("2", "x", 1)]),
    )
    assert_rows_equal(
        traffic.read_totals(store), [("", 2, 2, 4, 6), ("2", 1, 5, 5, 10)]
    )
    assert_rows_equal(
        traffic.read_invalid_counts(store), [("short", 2), ("bad_number", 1)]
    )


def test_name_lookup_deduplicates_retried_requests(
    spark, run_with_replay, store, large_data_plans, tmp_path
):
    students_df = make_dataset(spark, "students", [(1, "Ann")])
    run_with_replay(
        lambda requests_df, checkpoint_dir: lookup.start_name_lookup(
            requests_df, students_df, store, checkpoint_dir
        ),
        SCHEMAS["name_requests"],
        [(10, 1, NOON), (10, 1, NOON)],
        [(10, 1, NOON), (11, None, NOON)],
    )
    assert_rows_equal(
        store.read(lookup.ANSWERS),
        [(10, 1, NOON, "Ann", True), (11, None, NOON, None, False)],
    )
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()


def test_late_put_does_not_undo_delete(spark, run_with_replay, tmp_path):
    table = CellTable.create_if_absent(spark, str(tmp_path / "cells"))
    run_with_replay(
        lambda mutations_df, checkpoint_dir: cells.start_mutation_stream(
            mutations_df, table, checkpoint_dir
        ),
        SCHEMAS["cell_mutations"],
        [
            (1, "a", "delete", None, None, None, NOON),
            (2, "a", "put", "housing", "q", "refused", NOON),
        ],
        [
            (3, "a", "put", "info", "q", "late", NOON),
            (4, "a", "put", "info", "r", "new", at("2024-05-02")),
        ],
    )
    assert_rows_equal(table.cells().select("cell_value"), [("new",)])
    assert_rows_equal(
        table.store.read(REJECTED_MUTATIONS).select("cell_value"), [("refused",)]
    )


def test_term_counts_accumulate_per_file_across_batches(run_with_replay, store):
    run_with_replay(
        lambda lines_df, checkpoint_dir: index.start_indexing(
            lines_df, store, checkpoint_dir
        ),
        SCHEMAS["text_lines"],
        [(1, 1, "a a b")],
        [(1, 2, "a"), (2, 1, "a")],
    )
    assert_rows_equal(
        store.read(index.LIVE_POSTINGS), [("a", 1, 3), ("b", 1, 1), ("a", 2, 1)]
    )


def test_running_stream_compacts_its_segments(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 4)
    num_batches = batches.BATCHES_PER_MERGE + 2
    for i in range(num_batches):
        write_lines(tmp_path / f"inbox/{i}.log", [make_log_line("1", i, 1)])
    lines_df = read_messages(
        spark, str(tmp_path / "inbox"), "raw_line", maxFilesPerTrigger=1
    )
    query = traffic.start_traffic_totals(
        lines_df, store, str(tmp_path / "progress"), interval="10 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    upload_total = sum(range(num_batches))
    assert_rows_equal(
        traffic.read_totals(store),
        [("1", num_batches, upload_total, num_batches, upload_total + num_batches)],
    )
    assert (
        len({os.path.dirname(path) for path in traffic.read_totals(store).inputFiles()})
        == 3
    )


def test_live_report_updates_past_windows_with_late_data(run_with_replay, store):
    run_with_replay(
        lambda transactions_df, checkpoint_dir: spend.start_live_report(
            transactions_df, store, checkpoint_dir
        ),
        TRANSACTION_SCHEMA,
        [(1, 100, NOON), (2, 1, at("2024-06-01"))],
        [(1, 103, NOON)],
    )
    assert_rows_equal(
        spend_report.read_report(store).drop("log_ts"), [(1, 101, 2), (2, 1, 1)] * 5
    )


def test_account_activity_is_estimated_from_bounded_state(run_with_replay, store):
    run_with_replay(
        lambda transactions_df, checkpoint_dir: spend.start_account_activity(
            transactions_df, store, checkpoint_dir
        ),
        TRANSACTION_SCHEMA,
        [(account_id, 1, NOON) for account_id in range(40_000)],
        [(account_id, 1, NOON) for account_id in range(20_000, 60_000)],
    )
    hourly_df = store.read(spend.HOURLY_ACTIVITY)
    assert len(hourly_df.first().accounts) < 17_000
    windows = estimate_active_accounts(hourly_df).drop("log_ts").collect()
    assert windows == [(80_000, pytest.approx(60_000, rel=0.05))] * 5


def test_topic_ingest_writes_each_message_exactly_once(run_with_replay, store):
    # The malformed messages are synthetic test data.
    run_with_replay(
        lambda messages_df, checkpoint_dir: spend.start_topic_ingest(
            messages_df, store, checkpoint_dir
        ),
        "message_id bigint, csv_line string",
        [(1, "7,-5,2024-05-01 12:00:00"), (2, "7, 5,2024-05-01 12:00:00")],
        [(3, "7,-5,2024-05-01 12:00:00"), (4, None)],
    )
    assert_rows_equal(
        store.read(spend.TRANSACTIONS), [(1, 7, -5, NOON), (3, 7, -5, NOON)]
    )
    assert_rows_equal(
        store.read(spend.QUARANTINE),
        [(2, "bad_number", "7, 5,2024-05-01 12:00:00"), (4, "empty", None)],
    )


def test_batch_replay_after_compaction_does_not_duplicate_rows(
    spark, run_with_replay, database
):
    table = f"{database}.appended"
    spark.sql(
        f"CREATE TABLE {table} (value int, day string) USING parquet PARTITIONED BY (day)"
    )
    input_batches = [[("a", 1), ("b's 1/2%", 1)], [("a", 1)], [("a", 1), (None, 2)]]
    run_with_replay(
        lambda df, checkpoint_dir: append.start_compacting_append(
            df, table, checkpoint_dir, compact_every=2
        ),
        "day string, value int",
        *input_batches,
    )
    assert_rows_equal(
        spark.table(table).select("day", "value"),
        [row for rows in input_batches for row in rows],
    )
    file_counts_df = FileTable(spark, table).files().groupBy("partition_key").count()
    assert_rows_equal(
        file_counts_df, [('["a"]', 2), ("""["b's 1/2%"]""", 1), ("[null]", 1)]
    )


def run_report_with_restart(spark, tmp_path, sink):
    """Run the spend report across a restart with synthetic late, open-window and malformed messages."""
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "progress"
    first_batch = [
        "1,100,2024-01-01 00:30:00",
        "1,101,2024-01-01 03:10:00",
        "2,50,2024-01-01 07:00:05",
        "x",
    ]
    write_lines(input_dir / "1.csv", first_batch)
    await_all(
        spend.start_spend_report(spark, str(input_dir), sink, str(checkpoint_dir))
    )
    remove_last_batch_commit(checkpoint_dir / "windows")
    remove_last_batch_commit(checkpoint_dir / "screening")
    write_lines(
        input_dir / "2.csv",
        [
            "1,999,2024-01-01 00:40:00",
            "1,1,2024-01-01 03:59:00",
            "3,1,2024-01-01 09:00:05",
        ],
    )
    await_all(
        spend.start_spend_report(spark, str(input_dir), sink, str(checkpoint_dir))
    )
    assert_rows_equal(
        spend.read_invalid_messages(spark, str(checkpoint_dir)), [("field_count", "x")]
    )


EXPECTED_CLOSED_WINDOWS = [
    *((1, hour, 100) for hour in (20, 21, 22, 23, 0)),
    (1, 1, 101),
    (1, 2, 101),
    (1, 3, 51),
    (2, 3, 50),
    (2, 4, 50),
]


def test_spend_report_closes_windows_and_drops_late_messages(spark, tmp_path, store):
    run_report_with_restart(spark, tmp_path, store)
    assert_rows_equal(
        store.read(spend.CLOSED_WINDOWS).select(
            "account_id", F.hour("log_ts"), "amount"
        ),
        EXPECTED_CLOSED_WINDOWS,
    )


def test_late_messages_are_dropped_in_back_to_back_batches(spark, tmp_path, store):
    input_batches = [["2,1,2024-01-02 00:00:00"], ["1,1,2024-01-01 00:00:00"]]
    for i, lines in enumerate(input_batches):
        write_lines(tmp_path / f"inbox/{i}.csv", lines)
        os.utime(tmp_path / f"inbox/{i}.csv", (1000 + i, 1000 + i))
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")
    (query,) = spend.start_spend_report(
        spark, input_dir, store, checkpoint_dir, strict=True, maxFilesPerTrigger=1
    )
    await_all([query])
    assert store.read(spend.CLOSED_WINDOWS).isEmpty()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 5


def test_archive_is_backfilled_exactly_once(spark, tmp_path, store):
    archive_df = create_local_df(
        spark,
        [(1, 10, at("2024-01-01 00:30")), (1, 30, at("2024-01-01 03:00:05"))],
        TRANSACTION_SCHEMA,
    )
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "progress"
    for i, message in enumerate(
        ["1,80,2024-01-01 00:10:00", "2,1,2024-01-01 06:00:05"]
    ):
        write_lines(input_dir / f"{i}.csv", [message])
        await_all(
            spend.start_spend_report(
                spark,
                str(input_dir),
                store,
                str(checkpoint_dir),
                strict=True,
                archive=archive_df,
            )
        )
        remove_last_batch_commit(checkpoint_dir / "windows")
    report_df = store.read(spend.COUNTED_WINDOWS).select(
        F.hour("log_ts"), "amount", "archive_count", "stream_count"
    )
    assert_rows_equal(
        report_df,
        [
            *((hour, 10, 1, 0) for hour in (20, 21, 22)),
            (23, 40, 2, 1),
            (0, 40, 2, 1),
            (1, 30, 1, 0),
        ],
    )


def test_strict_spend_report_fails_on_invalid_message(spark, tmp_path, store):
    write_lines(tmp_path / "inbox/1.csv", ["1,2,yesterday"])
    with pytest.raises(StreamingQueryException, match=r"Invalid message \(bad_time\)"):
        await_all(
            spend.start_spend_report(
                spark, str(tmp_path / "inbox"), store, str(tmp_path / "p"), strict=True
            )
        )


@pytest.fixture
def relational_report(spark):
    """Create a table in an in-memory Derby database, which runs in the test JVM and opens no port."""
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    table = JdbcTable(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "spend_report"
    )
    columns = "account_id BIGINT, log_ts TIMESTAMP, amount BIGINT CHECK (amount < 1000)"
    table.execute(
        spark,
        f"CREATE TABLE spend_report ({columns}, PRIMARY KEY (account_id, log_ts))",
    )
    return table


def test_spend_report_supports_jdbc_sink(spark, tmp_path, relational_report):
    run_report_with_restart(spark, tmp_path, relational_report)
    assert_rows_equal(
        relational_report.read(spark).select("account_id", F.hour("log_ts"), "amount"),
        EXPECTED_CLOSED_WINDOWS,
    )


def test_jdbc_upsert_is_atomic(spark, relational_report):
    def upsert(*rows):
        relational_report.upsert(
            create_local_df(spark, rows, spend.CLOSED_WINDOWS.schema),
            spend.CLOSED_WINDOWS.keys,
        )

    upsert((1, NOON, 1), (2, NOON, 1))
    upsert((2, NOON, 2), (3, NOON, 2))
    with pytest.raises(Py4JJavaError, match="check constraint"):
        upsert((1, NOON, 3), (2, NOON, 5000))
    assert_rows_equal(
        relational_report.read(spark), [(1, NOON, 1), (2, NOON, 2), (3, NOON, 2)]
    )


def test_upsert_uses_native_syntax_for_mysql_and_postgres():
    (mysql_statement,) = build_upsert_statements(
        "jdbc:mysql://host/db", "t", "staged", ["k", "v"], ["k"]
    )
    assert mysql_statement.endswith("FROM staged) s ON DUPLICATE KEY UPDATE v = s.v")
    (postgres_statement,) = build_upsert_statements(
        "jdbc:postgresql://host/db", "t", "staged", ["k", "v"], ["k"]
    )
    assert postgres_statement.endswith("ON CONFLICT (k) DO UPDATE SET v = EXCLUDED.v")


def test_kafka_uri_is_parsed_into_connector_options():
    source_format, options = parse_source_settings(
        "kafka://a.example:9092,b.example:9092/payments"
    )
    assert source_format == "kafka"
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "a.example:9092,b.example:9092",
        "payments",
    )
    with pytest.raises(ValueError, match="Expected kafka"):
        parse_source_settings("kafka://a.example:9092")
