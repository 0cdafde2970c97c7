from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tallymill.errors import ConcurrentChangeError
from tallymill.jobs.online_compaction import compact_small_segments
from tallymill.session import create_local_df
from tallymill.sources.folders import Location
from tallymill.sources.store import Batch, Store, Table
from tests.support import assert_rows_equal

SCHEMA = "id int, value string"
KEYED_TABLE = Table("keyed", SCHEMA, keys=("id",))
LOG_TABLE = Table("log", SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA).coalesce(1)


def test_new_store_is_empty(store):
    assert store.read(KEYED_TABLE).dtypes == [("id", "int"), ("value", "string")]
    assert store.read(KEYED_TABLE).isEmpty()


def test_read_returns_latest_row_per_key(spark, tmp_path, rows):
    store = Store(spark, str(tmp_path / "odd [name] 100%"))
    store.write(KEYED_TABLE, rows((1, "a"), (2, "a"), (3, "a")))
    snapshot_df = store.read(KEYED_TABLE)
    store.write(KEYED_TABLE, rows((2, "b"), (3, "b"), (4, "b")))
    store.write(KEYED_TABLE, rows((3, None)))

    expected = [(1, "a"), (2, "b"), (3, None), (4, "b")]
    assert_rows_equal(store.read(KEYED_TABLE), expected)
    assert_rows_equal(store.read(KEYED_TABLE, F.col("id") > 2), expected[2:])
    store.compact(KEYED_TABLE)
    assert_rows_equal(store.read(KEYED_TABLE), expected)
    assert_rows_equal(snapshot_df, [(1, "a"), (2, "a"), (3, "a")])


def test_replayed_batch_is_skipped_after_compaction(store, rows):
    assert store.write(LOG_TABLE, rows((1, "a")), Batch("one", 0))
    assert store.write(LOG_TABLE, rows((1, "a")), Batch("other", 0))
    store.compact(LOG_TABLE)
    assert not store.write(LOG_TABLE, rows((1, "a")), Batch("one", 0))
    assert_rows_equal(store.read(LOG_TABLE), [(1, "a")] * 2)


def test_writes_become_visible_atomically_on_commit(store, rows):
    txn = store.begin()
    txn.write(KEYED_TABLE, rows((1, "a")))
    txn.write(LOG_TABLE, rows((1, "a")))
    assert store.read(KEYED_TABLE).isEmpty() and store.read(LOG_TABLE).isEmpty()
    txn.commit()
    assert store.read(KEYED_TABLE).count() == store.read(LOG_TABLE).count() == 1


def test_write_based_on_stale_read_is_rejected(store, rows):
    stale_txn = store.begin()
    stale_txn.write(KEYED_TABLE, stale_txn.read(KEYED_TABLE).union(rows((1, "slow"))))
    store.write(KEYED_TABLE, rows((1, "quick")))
    with pytest.raises(ConcurrentChangeError):
        stale_txn.commit()
    assert_rows_equal(store.read(KEYED_TABLE), [(1, "quick")])


def test_concurrent_attempts_write_batch_exactly_once(store, rows):
    attempts = [store.begin(Batch("writer", 0)) for _ in range(2)]
    for attempt in attempts:
        attempt.write(LOG_TABLE, rows((1, "a")))
        attempt.commit()
    assert_rows_equal(store.read(LOG_TABLE), [(1, "a")])


def test_merge_preserves_concurrent_writes_and_conflicts_with_concurrent_merge(
    store, rows
):
    store.write(KEYED_TABLE, rows((1, "a"), (2, "a")))
    store.write(KEYED_TABLE, rows((2, "b")))
    first_txn = store.begin()
    second_txn = store.begin()
    for txn in (first_txn, second_txn):
        txn.merge(KEYED_TABLE, txn.segments(KEYED_TABLE))
    store.write(KEYED_TABLE, rows((2, "c")))
    first_txn.commit()
    with pytest.raises(ConcurrentChangeError):
        second_txn.commit()
    assert_rows_equal(store.read(KEYED_TABLE), [(1, "a"), (2, "c")])


def test_small_upserts_and_compaction_do_not_rewrite_large_base_segment(
    spark, store, rows
):
    store.write(
        KEYED_TABLE,
        spark.range(5000, numPartitions=1).selectExpr("id", "md5(string(id)) AS value"),
    )
    (base_segment,) = store.segments_in_use(KEYED_TABLE).values()
    for i in range(20):
        store.write(KEYED_TABLE, rows((i % 5, str(i))))
    first_segment, *small_segments = store.segments_in_use(KEYED_TABLE).values()
    assert (first_segment, len(small_segments), store.unused_folders()) == (
        base_segment,
        20,
        [],
    )

    assert compact_small_segments(store, KEYED_TABLE, target_bytes=100_000) == 20
    assert list(store.segments_in_use(KEYED_TABLE).values())[:-1] == [base_segment]
    assert store.unused_folders() == sorted(small_segments)
    assert_rows_equal(
        store.read(KEYED_TABLE, F.col("id") < 5),
        [(i % 5, str(i)) for i in range(15, 20)],
    )
    assert store.read(KEYED_TABLE).count() == 5000


def test_online_compaction_preserves_concurrent_appends(store, rows):
    for i in range(3):
        store.write(LOG_TABLE, rows((i, "early")))
    snapshot_df = store.read(LOG_TABLE)
    concurrent_batches = [rows((i, "late")) for i in range(4)]
    with ThreadPoolExecutor(5) as pool:
        compaction = pool.submit(compact_small_segments, store, LOG_TABLE)
        assert all(
            pool.map(
                lambda batch_df: store.write(LOG_TABLE, batch_df), concurrent_batches
            )
        )
    assert compaction.result() >= 3
    assert snapshot_df.count() == 3
    assert_rows_equal(
        store.read(LOG_TABLE),
        [*((i, "early") for i in range(3)), *((i, "late") for i in range(4))],
    )


def test_online_compaction_skips_large_segments(spark, store, rows):
    store.write(
        LOG_TABLE,
        spark.range(5000, numPartitions=1).select(
            "id", F.md5(F.col("id").cast("string")).alias("value")
        ),
    )
    (large_segment,) = store.segments_in_use(LOG_TABLE)
    store.write(LOG_TABLE, rows((1, "a")))
    store.write(LOG_TABLE, rows((1, "a")))

    assert compact_small_segments(store, LOG_TABLE, target_bytes=100_000) == 2
    assert compact_small_segments(store, LOG_TABLE, target_bytes=100_000) == 0
    segments = store.segments_in_use(LOG_TABLE)
    assert large_segment in segments
    assert [
        len(Location(spark, segment_dir).visible_names())
        for segment_dir in segments.values()
    ] == [1, 1]
    assert store.read(LOG_TABLE).count() == 5002
