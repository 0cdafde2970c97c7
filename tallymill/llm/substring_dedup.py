"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is a substring of ``min_bytes`` bytes. Equal windows have equal anchors (see ``fragments``), so
partitioning by anchor lets each shard identify first occurrences independently:

1. Count anchor occurrences. Windows with a unique anchor can't be duplicates and skip the shuffle.
2. Shuffle the remaining windows by anchor. For hot anchors, identical fragments are deduplicated
   before the shuffle and the rest are split again using longer anchors.
3. Build a suffix array for about a megabyte of fragments at a time. Adjacent suffixes with a common
   prefix of ``min_bytes`` mark duplicate windows, of which only the earliest is kept.

Hashes are used only for partitioning. Window equality is always checked by comparing bytes.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import fragments
from tallymill.llm.batches import (
    get_bytes_and_offsets,
    map_batches,
    map_slices,
    find_run_starts,
)
from tallymill.llm.corpus import get_texts_by_id
from tallymill.llm.suffix_array import compute_lcp_array, sort_suffixes
from tallymill.operators.joins import skew_join
from tallymill.session import get_shuffle_partitions
from tallymill.workspace import persist_as_table

_FRAGMENTS_PER_SORT = 8192
_PASSAGE_COLUMNS = ["doc_id", "start", "bytes"]
_RUN_SCHEMA = "doc_id bigint, start int, windows int"
_FRAGMENT_LOCATION_SCHEMA = "anchor bigint, doc_id bigint, start int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, crowd: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset. They may overlap, never span documents, and
    are matched against the original input. Returns one row per document with ``doc_id``, ``n_bytes``, the
    maximal ``removed`` spans (``start``, ``end``), and the ``kept`` bytes, which may begin or end mid-character.
    ``crowd`` is the skew threshold: anchors with more fragments are split. It does not affect the result.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids are deduplicated by
    keeping the minimum text. Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < fragments.MIN_ANCHOR_LENGTH or crowd < 1:
        raise ValueError(
            f"min_bytes must be at least {fragments.MIN_ANCHOR_LENGTH}, and crowd at least 1."
        )
    anchor_lengths = sorted(
        {
            max(fragments.MIN_ANCHOR_LENGTH, min_bytes * percent // 100)
            for percent in (24, 64, 92, 100)
        }
    )
    corpus = get_texts_by_id(documents).selectExpr(
        "doc_id", "0 AS start", "binary(text) AS bytes"
    )

    is_unique = F.col("places") == 1
    is_hot = F.col("places") > crowd
    anchor_stats = persist_as_table(
        _count_anchor_occurrences(corpus, min_bytes, anchor_lengths[0])
        .filter(is_unique | is_hot)
        .select(
            F.when(is_hot, F.col("anchor")).alias("anchor"),
            "doc_id",
            "start",
            "windows",
        )
    )
    passages = persist_as_table(
        _exclude_windows(corpus, anchor_stats.filter("anchor IS NULL"), min_bytes)
    )
    shards = _split_skewed_anchors(
        passages,
        anchor_stats.filter("anchor IS NOT NULL").select("anchor"),
        min_bytes,
        anchor_lengths,
        crowd,
    )
    first_occurrences = persist_as_table(
        map_batches(
            shards.repartition(
                get_shuffle_partitions(documents.sparkSession), "anchor"
            ).sortWithinPartitions("anchor"),
            lambda batches: (
                _find_first_occurrences(group, min_bytes)
                for group in _rebatch_by_anchor(batches)
            ),
            _RUN_SCHEMA,
        )
    )
    duplicate_runs = _collect_run_boundaries(
        passages.select(*first_occurrences.columns).union(first_occurrences)
    )
    annotated_docs = corpus.drop("start").join(duplicate_runs, "doc_id", "left")
    return map_slices(
        annotated_docs,
        lambda batch: _remove_duplicate_spans(batch, min_bytes),
        _RESULT_SCHEMA,
        by="bytes",
    )


def _count_anchor_occurrences(
    passages: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Count each anchor's occurrences as ``places``. For a unique anchor, the other columns locate its windows."""

    def get_fragment_metadata(batch: pa.RecordBatch) -> Sequence:
        batch_fragments = fragments.split_into_fragments(
            *get_bytes_and_offsets(batch["bytes"]), window_size, anchor_length
        )
        return (
            *_get_fragment_locations(batch, batch_fragments),
            batch_fragments.windows,
            batch_fragments.places,
        )

    metadata = map_slices(
        passages.select(_PASSAGE_COLUMNS),
        get_fragment_metadata,
        f"{_FRAGMENT_LOCATION_SCHEMA}, windows int, places int",
        by="bytes",
    )
    location_aggs = (F.max(name).alias(name) for name in ("doc_id", "start", "windows"))
    return metadata.groupBy("anchor").agg(
        F.sum("places").alias("places"), *location_aggs
    )


def _extract_fragments(
    passages: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> Sequence:
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        batch_fragments = fragments.split_into_fragments(
            data, offsets, window_size, anchor_length
        )
        starts = offsets[batch_fragments.row] + batch_fragments.start
        content = data.tobytes()
        ends = starts + batch_fragments.windows + window_size - 1
        return *_get_fragment_locations(batch, batch_fragments), [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    return map_slices(
        passages.select(_PASSAGE_COLUMNS),
        extract_batch,
        f"{_FRAGMENT_LOCATION_SCHEMA}, bytes binary",
        by="bytes",
    )


def _get_fragment_locations(
    batch: pa.RecordBatch, batch_fragments: fragments.Fragments
) -> Sequence:
    return (
        batch_fragments.anchor,
        batch["doc_id"].take(batch_fragments.row),
        batch["start"].to_numpy()[batch_fragments.row] + batch_fragments.start,
    )


def _collect_run_boundaries(runs: DataFrame) -> DataFrame:
    """Collect the sorted start and end offsets of each document's window runs.

    For nested runs, pairing each even-indexed boundary with the next gives the outer runs minus the inner ones.
    """
    ends = F.zip_with("starts", "sizes", lambda start, size: start + size)
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list("windows").alias("sizes"),
        )
        .select("doc_id", F.sort_array(F.concat("starts", ends)).alias("edges"))
    )


def _exclude_windows(corpus: DataFrame, runs: DataFrame, window_size: int) -> DataFrame:
    """Return the passages covering all windows outside ``runs``."""

    def extract_passages(batch: pa.RecordBatch) -> Sequence:
        passages = [
            (doc_id, start, end - start, content[start : end + window_size - 1])
            for doc_id, content, boundaries in _iter_docs_with_boundaries(batch)
            for start, end in _iter_intervals(
                [0, *boundaries, len(content) - window_size + 1]
            )
        ]
        return list(zip(*passages)) or [[]] * 4

    return map_slices(
        corpus.join(_collect_run_boundaries(runs), "doc_id", "left"),
        extract_passages,
        f"{_RUN_SCHEMA}, bytes binary",
        by="bytes",
    )


def _iter_docs_with_boundaries(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, bytes, list[int]]]:
    doc_boundaries = (
        [] if boundaries is None else boundaries.tolist()
        for boundaries in batch["edges"].to_numpy(zero_copy_only=False)
    )
    return zip(batch["doc_id"].to_pylist(), batch["bytes"].to_pylist(), doc_boundaries)


def _iter_intervals(boundaries: list[int]) -> Iterator[tuple[int, int]]:
    return (
        (start, end)
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    )


def _split_skewed_anchors(
    passages: DataFrame,
    hot_anchors: DataFrame,
    window_size: int,
    anchor_lengths: list[int],
    skew_threshold: int,
) -> DataFrame:
    """Split ``passages`` into fragments without hot anchors, dropping only later duplicates of a fragment.

    The longest anchor spans the whole window, so very few fragments per anchor remain after deduplication.
    """
    fragment_dfs = []
    for length, next_length in zip(anchor_lengths, [*anchor_lengths[1:], None]):
        fragment_df = _extract_fragments(passages, window_size, length)
        hot_anchors = persist_as_table(hot_anchors)
        if hot_anchors.isEmpty():
            fragment_dfs.append(fragment_df)
            break
        fragment_dfs.append(
            skew_join(fragment_df, hot_anchors, ["anchor"], "left_anti")
        )
        passages = persist_as_table(
            skew_join(fragment_df, hot_anchors, ["anchor"], "left_semi")
            .groupBy("anchor", "bytes")
            .agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
            .select("anchor", "earliest.*", "bytes")
        )
        if next_length is None:
            fragment_dfs.append(passages)
        else:
            hot_anchors = (
                _count_anchor_occurrences(passages, window_size, next_length)
                .filter(F.col("places") > skew_threshold)
                .select("anchor")
            )
    return reduce(DataFrame.unionByName, fragment_dfs)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch anchor-sorted fragments into similarly sized tables, keeping each anchor in a single table."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        starts = find_run_starts(buffer["anchor"].to_numpy())
        split_points = starts[find_run_starts(starts // _FRAGMENTS_PER_SORT)].tolist()
        yield from (
            buffer[start:end] for start, end in zip(split_points, split_points[1:])
        )
        buffer = buffer[split_points[-1] :]
    if buffer:
        yield buffer


def _find_first_occurrences(group: pa.Table, window_size: int) -> Sequence:
    """Return the runs of windows in ``group`` that have no earlier occurrence."""
    group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    encoded = group["bytes"].combine_chunks().dictionary_encode()
    _, first_rows = np.unique(encoded.indices.to_numpy(), return_index=True)
    # Distinct fragments are now in corpus order, so a window's first occurrence has the lowest offset.
    # Fragments overlap, but only in bytes where no window of the earlier fragment starts.
    data, offsets = get_bytes_and_offsets(encoded.dictionary)
    run_lengths = np.column_stack(
        [np.diff(offsets) - window_size + 1, np.full(len(first_rows), window_size - 1)]
    )
    is_window_start = np.repeat(
        np.tile([True, False], len(first_rows)), run_lengths.ravel()
    )

    suffix_array = sort_suffixes(data, is_window_start, window_size)
    match_group_starts = np.flatnonzero(
        compute_lcp_array(data, suffix_array, window_size) < window_size
    )
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array, match_group_starts)] = True

    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    fragment_indices = np.searchsorted(offsets, starts, side="right") - 1
    rows = first_rows[fragment_indices]
    return (
        group["doc_id"].to_numpy()[rows],
        group["start"].to_numpy()[rows] + starts - offsets[fragment_indices],
        ends - starts,
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, window_size: int) -> Sequence:
    removed_spans, deduplicated_docs = [], []
    for _, content, boundaries in _iter_docs_with_boundaries(batch):
        span_bounds: list[int] = []
        for start, end in _iter_intervals(boundaries):
            if span_bounds and start <= span_bounds[-1]:
                span_bounds[-1] = end + window_size - 1
            else:
                span_bounds += start, end + window_size - 1
        removed_spans.append(list(zip(span_bounds[::2], span_bounds[1::2])))
        deduplicated_docs.append(
            b"".join(
                content[start:end]
                for start, end in zip(
                    [0, *span_bounds[1::2]], [*span_bounds[::2], None]
                )
            )
        )
    return (
        batch["doc_id"],
        pc.binary_length(batch["bytes"]),
        removed_spans,
        deduplicated_docs,
    )
