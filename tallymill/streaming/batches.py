"""Shared streaming helpers for checkpoints, triggers and uniquely identified micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.errors import ConcurrentChangeError
from tallymill.jobs.online_compaction import compact_small_segments
from tallymill.sources.store import Batch, Store, Table

BATCHES_PER_MERGE = 16


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, Batch], object],
    checkpoint_path: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each batch, resuming from ``checkpoint_path``.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; without one it processes the
    available input and stops. Spark may replay the last batch after a restart. The replay gets
    the same ``Batch``, which lets a store detect it.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(rows, Batch(query_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def with_compaction(
    handler: Callable[[DataFrame, Batch], object], store: Store, *tables: Table
) -> Callable[[DataFrame, Batch], None]:
    """Wrap a batch handler to periodically compact small segments in ``tables``."""

    def process_and_compact(rows: DataFrame, batch: Batch) -> None:
        handler(rows, batch)
        for table in tables if (batch.number + 1) % BATCHES_PER_MERGE == 0 else ():
            # A conflict with a concurrent compaction of the same segments leaves the table correct.
            with suppress(ConcurrentChangeError):
                compact_small_segments(store, table)

    return process_and_compact


def make_table_writer(store: Store, table: Table) -> Callable[[DataFrame, Batch], None]:
    """Return a batch handler that writes each batch to ``table`` exactly once."""
    return with_compaction(
        lambda rows, batch: write_batch(store, table, rows, batch), store, table
    )


def write_batch(store: Store, table: Table, rows: DataFrame, batch: Batch) -> None:
    """Write a batch idempotently. A replay is still evaluated so that Spark commits the streaming state."""
    if not store.write(table, rows, batch):
        rows.write.format("noop").mode("append").save()


@contextmanager
def cache_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse within the block, so that its source and state are read only once."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
