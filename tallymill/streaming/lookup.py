"""Look up student names for a stream of requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.lookup import join_student_names, require_unique_ids
from tallymill.session import override_conf
from tallymill.sources.store import Batch, Store, Table
from tallymill.streaming.batches import (
    cache_batch,
    with_compaction,
    start_foreach_batch,
    write_batch,
)

ANSWERS = Table(
    "answers",
    "request_id bigint, student_id bigint, requested_at timestamp_ntz, student_name string, found boolean",
)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_name_lookup(
    requests: DataFrame,
    students: DataFrame,
    store: Store,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests by ``request_id`` and append their lookup results to ``ANSWERS``.

    Retries can arrive at any time, so every ID is retained in the state store, which RocksDB keeps off-heap.
    The join runs per batch so that skewed student IDs can be salted.
    """
    require_unique_ids(students)

    def write_lookup_results(batch_df: DataFrame, batch: Batch) -> None:
        with cache_batch(batch_df):
            write_batch(store, ANSWERS, join_student_names(batch_df, students), batch)

    deduplicated_requests = requests.dropDuplicates(["request_id"])
    with override_conf(requests.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_foreach_batch(
            deduplicated_requests,
            with_compaction(write_lookup_results, store, ANSWERS),
            checkpoint_path,
            interval,
        )
