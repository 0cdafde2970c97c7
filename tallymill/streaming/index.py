"""Incrementally build an inverted index from a stream of file lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs.text_index import sort_by_word
from tallymill.operators.index import merge_postings, count_terms
from tallymill.sources.store import Batch, Store, Table
from tallymill.streaming.batches import with_compaction, start_foreach_batch

LIVE_POSTINGS = Table(
    "live_postings",
    "word string, file_id bigint, occurrences bigint",
    combine=merge_postings,
    layout=sort_by_word,
)


def start_indexing(
    lines: DataFrame, store: Store, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Add the word counts of each batch of ``file_id`` and ``line_text`` to ``LIVE_POSTINGS``.

    Counts are additive, so batches are stateless and don't need to read the stored index.
    """

    def write_term_counts(batch_df: DataFrame, batch: Batch) -> None:
        store.write(LIVE_POSTINGS, count_terms(batch_df), batch)

    return start_foreach_batch(
        lines,
        with_compaction(write_term_counts, store, LIVE_POSTINGS),
        checkpoint_path,
        interval,
    )
