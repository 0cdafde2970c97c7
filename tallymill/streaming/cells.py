"""Apply a stream of mutations to a cell table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs.cell_table import CELL_LOG, REJECTED_MUTATIONS, CellTable
from tallymill.sources.store import Batch
from tallymill.streaming.batches import (
    cache_batch,
    with_compaction,
    start_foreach_batch,
)


def start_mutation_stream(
    mutations: DataFrame,
    table: CellTable,
    checkpoint_path: str,
    interval: str | None = None,
    *,
    strict: bool = False
) -> StreamingQuery:
    """Apply each batch of puts and row deletes to ``table``.

    The table retains versions and tombstones, so mutations can arrive arbitrarily late and the query is stateless.
    """

    def apply_mutations(batch_df: DataFrame, batch: Batch) -> None:
        with cache_batch(batch_df):
            table.apply(batch_df, strict=strict, batch=batch)

    return start_foreach_batch(
        mutations,
        with_compaction(apply_mutations, table.store, CELL_LOG, REJECTED_MUTATIONS),
        checkpoint_path,
        interval,
    )
