"""Two-stage suffix sorting for the few megabytes that a substring deduplication task handles at a time.

Based on Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays" (1999).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.llm.batches import find_run_starts

_SUFFIXES_PER_BATCH = 8192


def sort_suffixes(data: np.ndarray, mask: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return the positions selected by ``mask``, sorted by the first ``prefix_length`` bytes of their suffixes.

    Only S-type suffixes (smaller than their successors) are sorted by comparison. Each L-type suffix is
    induced when a scan of the first-byte buckets reaches its successor, which is smaller and so already sorted.
    ``data`` is padded with a zero sentinel byte followed by ones.
    """
    padded = np.concatenate(
        [data, np.zeros(1, np.uint8), np.ones(prefix_length, np.uint8)]
    )
    text = padded[: len(data) + 1]
    # A run of equal bytes has the suffix type of its last byte. The zero sentinel makes the last run S-type.
    run_starts = find_run_starts(text)
    run_lengths = np.diff(run_starts, append=len(text))
    is_s_type = np.repeat(
        text[run_starts] < padded[run_starts + run_lengths], run_lengths
    )

    # Inducing a selected suffix requires all its successors up to the first S-type suffix.
    mask = np.append(mask, False)
    is_required = mask.copy()
    frontier = np.flatnonzero(mask[:-1] & ~mask[1:])
    while len(frontier := frontier[~is_s_type[frontier]] + 1):
        frontier = frontier[~is_required[frontier]]
        is_required[frontier] = True

    s_suffixes = np.flatnonzero(is_required & is_s_type)
    s_suffixes = s_suffixes[
        sliding_window_view(padded, prefix_length)[s_suffixes]
        .view(f"S{prefix_length}")
        .ravel()
        .argsort()
    ]
    suffix_array = _induced_sort(
        text, s_suffixes, follows_induced=np.append(False, is_required & ~is_s_type)
    )
    return suffix_array[mask[suffix_array]]


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous one in ``suffix_array``.

    Lengths are capped at ``prefix_length``. Every suffix must have at least that many bytes.
    """
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _SUFFIXES_PER_BATCH):
        prefixes = sliding_window_view(data, prefix_length)[
            suffix_array[start - 1 : start + _SUFFIXES_PER_BATCH]
        ]
        differs = prefixes[1:] != prefixes[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start : start + len(first_diff)] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, prefix_length
        )
    return lcp


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, follows_induced: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes in an ascending bucket scan. Within a bucket, they precede the S-type suffixes."""
    bucket_offsets = np.searchsorted(text[s_suffixes], np.arange(257))
    queues = [[s_suffixes[:0]] for _ in range(256)]
    sorted_buckets = [s_suffixes[:0]]
    for byte, queue in enumerate(queues):
        if len(queue) == 1 and bucket_offsets[byte] == bucket_offsets[byte + 1]:
            continue
        induced_batches = [np.concatenate(queue)]
        while len(induced_batches[-1]):
            predecessors = induced_batches[-1][follows_induced[induced_batches[-1]]] - 1
            induced_batches.append(predecessors[text[predecessors] == byte])
        bucket = np.concatenate(
            [
                *induced_batches,
                s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]],
            ]
        )
        sorted_buckets.append(bucket)

        predecessors = bucket[follows_induced[bucket]] - 1
        predecessors = predecessors[text[predecessors] > byte]
        predecessors = predecessors[text[predecessors].argsort(kind="stable")]
        starts = find_run_starts(text[predecessors]).tolist()
        for start, end in zip(starts, [*starts[1:], len(predecessors)]):
            queues[text[predecessors[start]]].append(predecessors[start:end])
    return np.concatenate(sorted_buckets)
