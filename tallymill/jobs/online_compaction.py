"""Online table compaction that allows concurrent appends and reads.

Overwriting a catalog table can't support this, so the table is kept in a ``Store``: compaction replaces
only the segments it has read, concurrent appends are preserved, and in-flight reads keep their files.
"""

import math
from dataclasses import replace
from itertools import groupby

from tallymill.plans.packing import TARGET_FILE_BYTES
from tallymill.sources.folders import Location
from tallymill.sources.store import Store, Table


def compact_small_segments(
    store: Store, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Merge segments smaller than half of ``target_bytes`` and return the number merged.

    Larger segments are never rewritten, so frequent runs mostly process new data. In a keyed
    table, later segments override earlier ones, so only adjacent segments are merged.
    """
    segment_paths = store.segments_in_use(table)
    sizes = {
        segment: Location(store.spark, path).usage()[1]
        for segment, path in segment_paths.items()
    }
    small_runs = [
        list(run)
        for is_small, run in groupby(sizes, lambda seg: 2 * sizes[seg] < target_bytes)
        if is_small
    ]
    groups = (
        small_runs
        if table.keys
        else [[segment for run in small_runs for segment in run]]
    )
    merge_groups = [segments for segments in groups if len(segments) > 1]
    for segments in merge_groups:
        file_count = max(1, math.ceil(sum(map(sizes.get, segments)) / target_bytes))
        store.compact(_with_file_count(table, file_count), segments)
    return sum(map(len, merge_groups))


def _with_file_count(table: Table, file_count: int) -> Table:
    apply_layout = table.layout or (lambda df: df)
    return replace(table, layout=lambda df: apply_layout(df.coalesce(file_count)))
