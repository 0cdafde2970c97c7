"""Exact top-k search by inner product over a bit-sliced index.

For each block of rows, the index stores one bitmap per dimension and bit position of the quantised
values. Summing the bitmaps selected by a query's set bits gives the bit slices of all scores at once,
64 rows per machine word. The top rows are then selected starting from the most significant bit.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.session import get_shuffle_partitions
from tallymill.tasks import register_pickle_by_value
from tallymill.workspace import persist_as_table

_INDEX_SCHEMA = "block int, ids binary, lows binary, bits int, slices binary"
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
# Query batches are sized so that one bitmap for the whole batch fits in the CPU cache.
_WORDS_PER_BATCH = 4096
_MAX_COMPONENT = float(1 << 61)
_SCORE_LIMITS = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with floor(scale * x) for each x of ``embedding``.

    A row is dropped if its id or embedding is null, or if a component is null, is not finite, or
    exceeds 61 bits after scaling. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        scaled, lambda x: F.abs(x) < _MAX_COMPONENT
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Index ``vectors`` as one row per block of about ``block_rows``. Duplicate ids keep the smallest vector."""
    register_pickle_by_value()
    blocks, _ = _assign_blocks(vectors, block_rows, "block")
    return persist_as_table(
        blocks.groupBy("block").applyInArrow(_build_bit_slices, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 512
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` rows, excluding its own id.

    Ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned; an empty index
    returns none. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    Each pair of query block and index block is processed in a task of bounded size.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    register_pickle_by_value()
    last_block = index.agg(F.max("block")).first()[0] or 0
    batches, batch_count = _assign_blocks(queries, block_queries, "batch")
    num_partitions = get_shuffle_partitions(index.sparkSession)

    def replicate(rows: DataFrame, column: str, max_id: int) -> DataFrame:
        return rows.withColumn(
            column, F.explode(F.sequence(F.lit(0), F.lit(max_id)))
        ).repartition(num_partitions, "block", "batch")

    hits = (
        replicate(index, "batch", batch_count - 1)
        .groupBy("block", "batch")
        .cogroup(replicate(batches, "block", last_block).groupBy("block", "batch"))
        .applyInArrow(
            lambda block, batch: _search_block(block, batch, k),
            from_arrow_schema(_HITS_SCHEMA),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _assign_blocks(
    vectors: DataFrame, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    num_blocks = max(1, math.ceil(vectors.count() / block_size))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    partitioned = vectors.withColumn(block_col, block).repartition(block_col)
    return (
        partitioned.groupBy(block_col, "vec_id").agg(F.min("vector").alias("vector")),
        num_blocks,
    )


def _build_bit_slices(rows: pa.Table) -> pa.Table:
    """Bit-slice each value's offset from its dimension's minimum, with rows sorted by id."""
    rows = rows.sort_by("vec_id")
    values = _to_matrix(rows["vector"].combine_chunks())
    minima = values.min(axis=0)
    offsets = np.ascontiguousarray((values - minima).T)
    num_bits = max(1, int(offsets.max(initial=0)).bit_length())
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy().tobytes()],
            "lows": [minima.tobytes()],
            "bits": pa.array([num_bits], pa.int32()),
            "slices": [
                np.stack(
                    [_pack_bits(offsets >> bit & 1) for bit in range(num_bits)]
                ).tobytes()
            ],
        }
    )


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(queries):
        return _HITS_SCHEMA.empty_table()
    (entry,) = block.to_pylist()
    ids = np.frombuffer(entry["ids"], np.int64)
    minima = np.frombuffer(entry["lows"], np.int64)
    num_words = math.ceil(len(ids) / 64)
    slices = np.frombuffer(entry["slices"], np.uint64).reshape(
        entry["bits"], len(minima), num_words
    )
    # A negative weight adds the complement of a dimension, and a query with no remaining terms adds zeros.
    operands = np.concatenate(
        [slices, ~slices, np.zeros((len(slices), 1, num_words), np.uint64)], axis=1
    )
    all_weights = _to_matrix(queries["vector"].combine_chunks(), len(minima))[
        :, : len(minima)
    ]
    all_query_ids = queries["vec_id"].to_numpy()

    hits = []
    batch_size = max(1, _WORDS_PER_BATCH // num_words)
    for start in range(0, len(all_query_ids), batch_size):
        weights = all_weights[start : start + batch_size]
        query_ids = all_query_ids[start : start + batch_size]
        score_slices = _add_bitmaps(_iter_partial_products(operands, weights))
        query_idx, row_idx = _select_top_k(
            score_slices, _pack_bits(ids != query_ids[:, None]), k
        )
        # Minima and complements add a constant offset per query. Use Python integers to avoid overflow.
        exact_weights = weights.astype(object)
        scores = (
            exact_weights * minima.astype(object)
            + np.minimum(exact_weights, 0) * ((1 << len(slices)) - 1)
        ).sum(axis=1)[query_idx]
        for bit, bitmap in score_slices.items():
            scores += (
                bitmap.view(np.uint8)[query_idx, row_idx // 8] >> row_idx % 8 & 1
            ).astype(object) << bit
        scores = np.clip(scores, _SCORE_LIMITS.min, _SCORE_LIMITS.max).astype(np.int64)
        hits.append(
            pa.table([query_ids[query_idx], ids[row_idx], scores], schema=_HITS_SCHEMA)
        )
    return pa.concat_tables(hits).combine_chunks()


def _iter_partial_products(
    operands: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the scores' partial products as (bit position, bitmap) pairs, with one bitmap row per query."""
    num_dims = weights.shape[1]
    operand_idx = np.arange(num_dims) + num_dims * (weights < 0)
    magnitudes = np.abs(weights)
    zero_idx = 2 * num_dims
    for shift in range(int(magnitudes.max(initial=0)).bit_length()):
        for selected_idx in np.sort(
            np.where(magnitudes >> shift & 1, operand_idx, zero_idx), axis=1
        ).T:
            if selected_idx.min() == zero_idx:
                break
            yield from enumerate(operands.take(selected_idx, axis=1), shift)


def _add_bitmaps(terms: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Return the sum's bitmap for each bit position. Full adders reduce three bitmaps to a sum and a carry."""
    pending = defaultdict(list)

    def add(bit: int, bitmap: np.ndarray) -> None:
        while len(pending[bit]) == 2:
            a, b = pending[bit]
            partial_sum = a ^ b
            pending[bit] = [partial_sum ^ bitmap]
            bit = bit + 1
            bitmap = (a & b) | (partial_sum & bitmap)
        pending[bit].append(bitmap)

    for term in terms:
        add(*term)
    while unreduced_bits := [
        bit for bit, bitmaps in pending.items() if len(bitmaps) == 2
    ]:
        add(min(unreduced_bits), np.uint64(0))
    return {bit: bitmap for bit, (bitmap,) in pending.items()}


def _select_top_k(
    score_slices: dict[int, np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the top ``k`` hits per query, breaking ties by row order."""
    selected, tied = np.zeros_like(candidates), candidates
    for bit in sorted(score_slices, reverse=True):
        tentative = selected | (tied & score_slices[bit])
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, score_slices[bit], ~score_slices[bit])
    rows = [
        np.concatenate([_find_set_bits(top), _find_set_bits(ties)])[:k]
        for top, ties in zip(selected, tied)
    ]
    return np.repeat(
        np.arange(len(rows)), [len(hits) for hits in rows]
    ), np.concatenate(rows)


def _to_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((len(vectors), max(min_width, lengths.max())), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return values


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), ((0, 0), (0, -flags.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _find_set_bits(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
