"""Convert texts to sets of hashed word shingles, sorted by estimated frequency, rarest first."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    Words,
    map_batches,
    combine_hashes,
    find_run_starts,
    iter_slices,
)

_WORD_HASH_BUCKETS = 1 << 20
_HASH_BITS = 56
# The sum of five log counts at this cap still fits in the seven bits above a shingle's hash.
_MAX_LOG_COUNT = 25


def compute_word_log_counts(corpus: DataFrame) -> np.ndarray:
    """Count words across all documents and return their log2 counts in a 1 MB hash table.

    For very large corpora, counts are scaled down uniformly so they still distinguish rare shingles from common ones.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        bucket_counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words, hashes = _hash_words(batch["text"][row_slice])
                np.add.at(
                    bucket_counts, hashes % _WORD_HASH_BUCKETS, np.bincount(words.codes)
                )
        buckets = np.flatnonzero(bucket_counts)
        yield buckets.astype(np.int32), bucket_counts[buckets]

    partial_counts = map_batches(
        corpus.select("text"), count_words, "cell int, count bigint"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
        .toArrow()
    )
    log_totals = np.log2(totals["count"].to_numpy()).astype(np.int64)
    excess = log_totals.max(initial=_MAX_LOG_COUNT) - _MAX_LOG_COUNT
    word_log_counts = np.zeros(_WORD_HASH_BUCKETS, np.uint8)
    word_log_counts[totals["cell"].to_numpy()] = np.maximum(log_totals - excess, 0)
    return word_log_counts


def build_shingle_sets(
    texts: pa.Array, size: int, word_log_counts: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``size`` words. A shorter text has one shingle; a blank text has none.

    A shingle is a 56-bit hash with its words' summed log counts in the high bits, so rare shingles sort first.
    """
    words, hashes = _hash_words(texts)
    # Zero padding stops shingles from crossing text boundaries and fills out a short text's single shingle.
    positions = np.arange(len(words.codes)) + words.rows * (size - 1)
    padded_length = len(words.codes) + len(texts) * (size - 1)
    padded_hashes = np.zeros(padded_length + size, np.uint64)
    padded_weights = np.zeros(padded_length + size, np.uint8)
    padded_hashes[positions] = hashes[words.codes]
    padded_weights[positions] = word_log_counts[hashes % _WORD_HASH_BUCKETS][
        words.codes
    ]

    shingles = np.zeros(padded_length, np.uint64)
    weights = np.zeros(padded_length, np.uint16)
    for offset in range(size):
        shingles = combine_hashes(
            shingles, padded_hashes[offset : offset + padded_length]
        )
        weights += padded_weights[offset : offset + padded_length]
    tokens = np.minimum(weights, 127).astype(np.int64) << _HASH_BITS | (
        shingles >> (64 - _HASH_BITS)
    ).view(np.int64)

    bounds = words.bounds(len(texts))
    lengths = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(texts)) * (size - 1)
    ends = starts + np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    sorted_tokens = (
        np.sort(tokens[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [text_tokens[find_run_starts(text_tokens)] for text_tokens in sorted_tokens]


def _hash_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words.between_spaces(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return words, np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
