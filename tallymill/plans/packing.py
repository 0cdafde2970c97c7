"""Next-fit bin packing of each directory's files, in name order, into size-limited groups.

A file starts a new group if the current group has a nonzero size and adding the file would exceed the
limit. This rule is sequential, but directories can be heavily skewed. Files are therefore sorted into
range partitions (slices), and a directory that spans several slices is packed in three steps:

1. Summarize each slice by its end state for every position at which its first new group could start.
2. Chain the summaries to get each slice's initial state.
3. Pack each slice independently from its initial state.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ordering import (
    SLICE,
    get_slice_count,
    range_partition_and_sort,
)
from tallymill.tasks import register_pickle_by_value

TARGET_FILE_BYTES = 128 * 1024 * 1024
DIRECTORY = ("table_id", "relative_path")

# Identifies a directory's files within one slice, as (directory, slice number).
DirectoryKey = tuple[str, int]


def group_by_size(files: DataFrame, max_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Bin-pack files by size, adding a ``group_no`` that starts at 0 in each directory."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    register_pickle_by_value()
    slices = range_partition_and_sort(files, [*DIRECTORY, "file_name"])
    # All files above the limit are packed the same way, and capping their weight avoids 64-bit overflow in sums.
    weighted_files = slices.withColumns(
        {
            "_directory": F.concat_ws("/", *DIRECTORY),
            "_weight": F.least("file_size", F.lit(max_bytes + 1)),
        }
    )
    initial_states = (
        _compute_boundary_states(weighted_files, max_bytes)
        if get_slice_count(slices) > 1
        else {}
    )
    columns = files.columns

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, group_no, group_bytes = None, 0, 0
        for batch in batches:
            group_numbers = []
            for key, weights in _split_by_directory(batch):
                if key != current_key:
                    current_key, (group_no, group_bytes) = key, initial_states.get(
                        key, (0, 0)
                    )
                group_starts, group_bytes = _find_group_starts(
                    weights, group_bytes, max_bytes
                )
                group_numbers.append(
                    group_no
                    + np.searchsorted(group_starts, np.arange(len(weights)), "right")
                )
                group_no += len(group_starts)
            yield batch.select(columns).append_column(
                "group_no", pa.array(np.concatenate(group_numbers), pa.int64())
            )

    return weighted_files.mapInArrow(
        assign_groups, f"{files.schema.toDDL()}, group_no bigint"
    )


def _find_group_starts(
    weights: np.ndarray, initial_bytes: int, max_bytes: int
) -> tuple[list[int], int]:
    """Return the indices of the files that start a new group, and the last group's size in bytes."""
    offsets = np.concatenate([[0], np.cumsum(weights)])
    group_starts, start_offset = [], -initial_bytes
    while (
        position := int(_find_next_group_start(offsets, start_offset, max_bytes))
    ) < len(weights):
        group_starts.append(position)
        start_offset = offsets[position]
    return group_starts, int(offsets[-1] - start_offset)


def _split_by_directory(
    batch: pa.RecordBatch,
) -> Iterator[tuple[DirectoryKey, np.ndarray]]:
    """Split a batch's weights at directory boundaries."""
    runs = pc.run_end_encode(batch["_directory"])
    weights = np.split(batch["_weight"].to_numpy(), runs.run_ends.to_numpy())
    for directory, run_weights in zip(runs.values.to_pylist(), weights):
        yield (directory, batch[SLICE][0].as_py()), run_weights


def _compute_boundary_states(
    weighted_files: DataFrame, max_bytes: int
) -> dict[DirectoryKey, tuple[int, int]]:
    """Return the initial (group number, group bytes) for the first and last directory of each slice.

    Only those directories can cross a slice boundary, so there are at most two entries per slice.
    """

    def summarize_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        boundary_dirs: list[tuple[DirectoryKey, list[np.ndarray]]] = []
        for key, runs in groupby(
            (run for batch in batches for run in _split_by_directory(batch)),
            key=lambda run: run[0],
        ):
            # Keep only the first directory and the most recently seen one.
            boundary_dirs[1:] = [(key, [weights for _, weights in runs])]
        for (directory, slice_no), weights in boundary_dirs:
            row = (
                directory,
                slice_no,
                *summarize_slice(np.concatenate(weights), max_bytes),
            )
            yield pa.record_batch(
                [[value] for value in row],
                ["directory", "slice", "offsets", "opened", "filled"],
            )

    def compute_initial_states(
        grouping_key: tuple, summaries: pd.DataFrame
    ) -> pd.DataFrame:
        ordered = summaries.sort_values("slice")
        states = chain_slice_summaries(
            ordered[["offsets", "opened", "filled"]].itertuples(index=False), max_bytes
        )
        return pd.DataFrame(
            [
                (*grouping_key, slice_no, *state)
                for slice_no, state in zip(ordered["slice"], states)
            ]
        )

    summary_schema = "directory string, slice bigint, offsets array<bigint>, opened array<bigint>, filled array<bigint>"
    states = (
        weighted_files.select("_directory", SLICE, "_weight")
        .mapInArrow(summarize_boundaries, summary_schema)
        .groupBy("directory")
        .applyInPandas(
            compute_initial_states,
            "directory string, slice bigint, group_no bigint, filled bigint",
        )
    )
    return {
        (row.directory, row.slice): (row.group_no, row.filled)
        for row in states.collect()
    }


def summarize_slice(
    weights: np.ndarray, max_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summarize the packing result for each position at which the first new group could start.

    Returns the byte offsets of those positions, the number of groups started from each one onward
    and the last group's size in bytes. Whatever the size of the group carried over, the first new group
    starts no later than it would after an empty one, so the summary covers about one group's files.
    """
    num_files = len(weights)
    offsets = np.concatenate([[0], np.cumsum(weights)])
    next_starts = _find_next_group_start(offsets, offsets[:-1], max_bytes).tolist()
    group_counts = [1] * num_files + [0]
    last_starts = list(range(num_files + 1))
    for position in reversed(range(num_files)):
        if next_starts[position] < num_files:
            group_counts[position] += group_counts[next_starts[position]]
            last_starts[position] = last_starts[next_starts[position]]
    num_candidates = next_starts[0] + 1
    return (
        offsets[: num_candidates + 1],
        np.array(group_counts[:num_candidates]),
        offsets[-1] - offsets[last_starts[:num_candidates]],
    )


def chain_slice_summaries(
    summaries: Iterable[Sequence[np.ndarray]], max_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield the initial (group number, group bytes) for each of a directory's consecutive slices."""
    group_no, group_bytes = 0, 0
    for offsets, group_counts, last_group_bytes in summaries:
        yield group_no, group_bytes
        position = min(
            _find_next_group_start(offsets, -group_bytes, max_bytes),
            len(group_counts) - 1,
        )
        if group_counts[position]:
            group_no = group_no + int(group_counts[position])
            group_bytes = int(last_group_bytes[position])
        else:
            group_bytes += int(offsets[-1])


def _find_next_group_start(
    offsets: np.ndarray, start_offset: np.ndarray | int, max_bytes: int
) -> np.ndarray:
    """Return the index of the next group's first file, given the current group's starting byte offset."""
    first_nonempty = np.searchsorted(offsets, start_offset, "right")
    first_overflow = np.searchsorted(offsets, start_offset + max_bytes, "right") - 1
    return np.maximum(first_nonempty, first_overflow)
