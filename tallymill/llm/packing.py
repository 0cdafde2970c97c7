"""Build padding-free training sequences by splitting documents into chunks with power-of-two lengths.

A document of 4,109 tokens becomes chunks of 4,096, 8, 4 and 1. Each chunk is its own sequence, so no
sequence crosses a document boundary. Sequences of equal length form a bucket from which batches are sampled.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import map_batches, iter_slices
from tallymill.llm.corpus import broadcast_if_small, texts
from tallymill.llm.tokenizing import Encoder
from tallymill.operators.ordering import add_prefix_sum
from tallymill.sizing import needs_shuffle
from tallymill.workspace import persist_as_table

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def decompose(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into power-of-two chunks, longest first.

    Returns one row per chunk with ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``,
    and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text produces one chunk containing
    only ``end_id``. Each row is a separate document, even if its id is null or duplicated. Other columns
    are ignored. Empty input returns an empty DataFrame. ``tokenizer_file`` only needs to exist on the driver.
    """
    return _tokenize_and_chunk(texts(documents), tokenizer_file, end_id, max_length)


def bucket_sequences(chunks: DataFrame) -> DataFrame:
    """Make each chunk a sequence by adding a consecutive ``sequence_id``, longest bucket first, and ``offset`` 0.

    To avoid a global sort, each partition sorts its own chunks by length and looks up its starting offset
    in each bucket, which needs only one value per partition and length. The order within a bucket
    therefore depends on the input partitioning.
    """
    sorted_chunks = chunks.sortWithinPartitions(F.desc("length"), "doc_id", "start")
    return _assign_sequence_ids(
        sorted_chunks.withColumn("_part", F.spark_partition_id())
    )


def pack_in_order(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Combine ``decompose`` and ``bucket_sequences``, preserving the order of ``documents`` within each bucket.

    For a file-backed table, this is the order in which the rows were written.
    """
    chunks = _tokenize_and_chunk(
        texts(documents).withColumn("_part", _input_order_key(documents)),
        tokenizer_file,
        end_id,
        max_length,
    )
    indexed_chunks = chunks.withColumn("_arrival", F.monotonically_increasing_id())
    return _assign_sequence_ids(
        indexed_chunks.sortWithinPartitions(F.desc("length"), "_part", "_arrival").drop(
            "_arrival"
        )
    )


def _input_order_key(df: DataFrame) -> Column:
    """Return a key that identifies each row's partition or file split and sorts in input order."""
    if needs_shuffle(df):
        return F.spark_partition_id()
    # Spark assigns files to partitions by size, so only the file names preserve the order.
    # Compare name lengths first so that longer part numbers sort later.
    file_name = F.input_file_name()
    block_start = F.input_file_block_start()
    return F.format_string(
        "%05d%s%020d%010d",
        F.length(file_name),
        file_name,
        block_start,
        F.spark_partition_id(),
    )


def _tokenize_and_chunk(
    df: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row's ``text`` and split it into chunks, passing the other columns through."""
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    # Python workers reuse broadcast values across tasks, so the cache of encoded words is reused too.
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_file).read_text(encoding="utf-8"), {})
    )
    eos_bytes = end_id.to_bytes(4, "little")
    passthrough_dtypes = df.drop("doc_id", "text").dtypes

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        encoder = Encoder(*tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                encoded = (
                    ids + eos_bytes for ids in encoder.encode(batch["text"][row_slice])
                )
                chunks = [
                    (
                        row_index,
                        start,
                        length,
                        len(ids) // 4,
                        ids[4 * start : 4 * (start + length)],
                    )
                    for row_index, ids in enumerate(encoded, row_slice.start)
                    for start, length in iter_power_of_two_chunks(
                        len(ids) // 4, max_length
                    )
                ]
                row_indices, *columns = zip(*chunks)
                row_indices = pa.array(row_indices)
                yield [
                    batch["doc_id"].take(row_indices),
                    *columns,
                    *(batch[name].take(row_indices) for name, _ in passthrough_dtypes),
                ]

    return map_batches(
        df,
        chunk_batches,
        ", ".join([_CHUNK_SCHEMA, *map(" ".join, passthrough_dtypes)]),
    )


def _assign_sequence_ids(sorted_chunks: DataFrame) -> DataFrame:
    """Assign a consecutive ``sequence_id`` to each chunk.

    Each partition must be sorted by descending ``length`` and then ``_part``, and a ``_part`` value must
    not appear in more than one partition.
    """
    indexed_chunks = persist_as_table(
        sorted_chunks.withColumn("_place", F.monotonically_increasing_id())
    )
    group_stats = indexed_chunks.groupBy("length", "_part").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    id_offsets = add_prefix_sum(
        group_stats, [F.desc("length"), "_part"], "size", "before"
    ).select("length", "_part", (F.col("before") - F.col("first")).alias("_shift"))
    return indexed_chunks.join(
        broadcast_if_small(id_offsets), ["length", "_part"]
    ).select(
        *sorted_chunks.drop("_part").columns,
        (F.col("_place") + F.col("_shift")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )


def iter_power_of_two_chunks(
    token_count: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Yield each chunk's start and length: ``max_length`` chunks first, then one per set bit of the remainder."""
    start = 0
    while start < token_count:
        length = min(max_length, 1 << ((token_count - start).bit_length() - 1))
        yield start, length
        start += length
