"""Split texts into overlapping fragments so that identical byte windows always get the same key.

A window's key, or anchor, is the hash of its minimizer, a substring determined only by the window's
content. Adjacent windows usually share a minimizer and are grouped into one fragment.
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import HASH_MULTIPLIER, combine_hashes, find_run_starts

MIN_ANCHOR_LENGTH = 8

_WINDOWS_PER_BATCH = 1 << 15
# Periodic text has the same anchor throughout, so runs are split after about this many windows.
_MAX_RUN_LENGTH = 256
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Fragments(NamedTuple):
    """Runs of consecutive windows that share an anchor. Every window belongs to exactly one fragment."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # Number of anchor occurrences in the fragment. Internal repeats are only possible with more than one.
    places: np.ndarray


def split_into_fragments(
    data: np.ndarray, bounds: np.ndarray, window_size: int, anchor_length: int
) -> Fragments:
    """Split the texts in ``data``, delimited by the offsets in ``bounds``, into fragments."""
    if np.diff(bounds).max(initial=0) < window_size:
        return Fragments(*[np.zeros(0, np.int64)] * 5)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    change_points, minimizer_positions = _find_minimizers(
        uint64_view, len(data) - window_size + 1, window_size - anchor_length + 1
    )

    start_limits = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([change_points, bounds, start_limits]))
    split_points = split_points[find_run_starts(split_points)]
    rows = np.searchsorted(bounds, split_points[:-1], side="right") - 1
    in_bounds = split_points[:-1] < start_limits[rows]
    rows = rows[in_bounds]
    starts = split_points[:-1][in_bounds]
    sizes = np.diff(split_points)[in_bounds]

    anchor_positions = minimizer_positions[
        np.searchsorted(change_points, starts, side="right") - 1
    ]
    anchors = np.zeros(len(anchor_positions), np.uint64)
    for offset in (*range(0, anchor_length - 8, 8), anchor_length - 8):
        anchors = combine_hashes(anchors, uint64_view[anchor_positions + offset])

    starts -= bounds[rows]
    run_starts = find_run_starts(rows, anchors, starts // _MAX_RUN_LENGTH)
    return Fragments(
        rows[run_starts],
        starts[run_starts],
        np.add.reduceat(sizes, run_starts),
        anchors[run_starts].view(np.int64),
        np.diff(run_starts, append=len(rows)),
    )


def _find_minimizers(
    uint64_view: np.ndarray, num_windows: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the minimizer changes, and its new position at each.

    A window's minimizer is the leftmost minimum hash among its ``num_candidates`` positions.
    """
    change_points = []
    minimizer_positions = []
    prev_position = -1
    for start in range(0, num_windows, _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, num_windows) + num_candidates - 1
        keys = (uint64_view[start:end] * HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
            start, end, dtype=np.uint64
        )
        span = 1
        while span < num_candidates:
            stride = min(span, num_candidates - span)
            keys = np.minimum(keys[:-stride], keys[stride:])
            span = span + stride
        run_starts = find_run_starts(keys)
        positions = (keys[run_starts] & _POSITION_MASK).astype(np.int64)
        change_points.append(start + run_starts[positions != prev_position])
        minimizer_positions.append(positions[positions != prev_position])
        prev_position = positions[-1]
    return np.concatenate(change_points), np.concatenate(minimizer_positions)
