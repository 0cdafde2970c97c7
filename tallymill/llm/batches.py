"""Utilities for processing text on executors in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.tasks import register_pickle_by_value

_SLICE_BYTES = 4 << 20

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, which yields output columns in ``schema`` order."""
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused Arrow pool memory, which the reused Python worker would otherwise retain after a task."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` that each contain a few megabytes of the ``by`` column."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield from (func(batch[row_slice]) for row_slice in iter_slices(batch[by]))

    return map_batches(df, process_slices, schema)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a string array, each covering a few megabytes plus at most one longer string."""
    if len(values):
        slice_ids = (
            np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([*find_run_starts(slice_ids).tolist(), len(values)])
        )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all ``keys`` are constant. The arrays must have equal length."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into running 64-bit hashes. The result is order-dependent."""
    state = (state ^ values) * HASH_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """The words in a batch of texts, dictionary-encoded so that each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray  # index into ``distinct`` for each occurrence, in order
    rows: np.ndarray  # row index of the source text for each occurrence

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Words":
        """Flatten and dictionary-encode the token lists, dropping empty strings."""
        tokens = token_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        row_indices = token_lists.value_parent_indices().filter(is_non_empty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace: U+0009 to U+000D and U+0020."""
        return cls.of(pc.ascii_split_whitespace(texts))

    def bounds(self, text_count: int) -> np.ndarray:
        """Return the offsets into ``codes`` that delimit each text's words."""
        return np.searchsorted(self.rows, np.arange(text_count + 1))
