import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.plans import compaction
from tallymill.plans.packing import (
    chain_slice_summaries,
    group_by_size,
    summarize_slice,
)
from tallymill.queries.warehouse import SIZE_QUANTILES, file_size_quantiles_approx
from tallymill.queries.warehouse_sql import DATA_FILES
from tests.support import (
    assert_quantile,
    assert_rows_equal,
    make_dataset,
    connect_duckdb,
)


def pack_sequentially(sizes, max_group_bytes):
    """Bin-pack files in order, yielding the group number and its cumulative size in bytes after each file."""
    group_no, group_bytes = 0, 0
    for size in sizes:
        if group_bytes > 0 and group_bytes + size > max_group_bytes:
            group_no, group_bytes = group_no + 1, 0
        group_bytes += size
        yield group_no, group_bytes


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 5, 9, 10, 11]), min_size=1, max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_chained_slice_summaries_match_sequential_packing(slices):
    states = [
        (0, 0),
        *pack_sequentially(
            [size for slice_sizes in slices for size in slice_sizes], 10
        ),
    ]
    start_offsets = np.cumsum([0, *map(len, slices[:-1])])
    summaries = [summarize_slice(np.array(slice_sizes), 10) for slice_sizes in slices]
    assert list(chain_slice_summaries(summaries, 10)) == [
        states[offset] for offset in start_offsets
    ]


def test_slice_summary_length_is_bounded_by_group_size():
    assert max(map(len, summarize_slice(np.ones(100_000, dtype=int), 50))) <= 52


def test_skewed_directory_matches_sequential_packing_across_slices(
    spark, large_data_plans
):
    rng, expected = random.Random(5), []
    for path, count, max_size in (
        ("a", 5, 900),
        ("hot", 3000, 1200),
        ("tiny files", 1500, 1),
        ("z", 40, 400),
    ):
        sizes = [rng.choice([0, rng.randint(0, max_size)]) for _ in range(count)]
        groups = pack_sequentially(sizes, 1000)
        expected += [
            (1, path, f"{i:05d}", size, group_no)
            for i, (size, (group_no, _)) in enumerate(zip(sizes, groups))
        ]
    files_df = make_dataset(
        spark, "table_files", [row[:4] for row in rng.sample(expected, len(expected))]
    )
    assert_rows_equal(group_by_size(files_df, 1000), expected)


def test_file_allocations_sum_to_target_and_stay_within_directory_bounds(
    spark, large_data_plans
):
    file_counts = {"a": 1, "b": 2, "c": 7, "d": 7, "e": 20}
    requests_df = make_dataset(
        spark,
        "catalog_tables",
        [(n, str(n), "MANAGED", None, [], None, n) for n in range(40)],
    )
    files = [
        (n, path, str(i), 1)
        for n in range(40)
        for path, count in file_counts.items()
        for i in range(count)
    ]
    allocations = defaultdict(dict)
    for row in compaction.allocate_files(
        requests_df, make_dataset(spark, "table_files", files)
    ).collect():
        allocations[row.table_id][row.relative_path] = row.file_share

    assert set(allocations) == set(
        range(len(file_counts), sum(file_counts.values()) + 1)
    )
    for target_count, allocation in allocations.items():
        assert sum(allocation.values()) == target_count
        assert all(
            1 <= allocation[path] <= count for path, count in file_counts.items()
        )
        assert allocation["c"] - allocation["d"] in (0, 1)


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sizes_by_table = dict(
        connect_duckdb(data_dir)
        .sql(f"SELECT table_id, list(file_size) FROM ({DATA_FILES}) GROUP BY 1")
        .fetchall()
    )
    rows = file_size_quantiles_approx(spark, data_dir).collect()
    assert {row.table_id: row.file_count for row in rows} == {
        table_id: len(sizes) for table_id, sizes in sizes_by_table.items()
    }
    for row in rows:
        assert all(low <= high for low, high in pairwise(row[2:]))
        for name, quantile in SIZE_QUANTILES.items():
            assert_quantile(row[name], sizes_by_table[row.table_id], quantile)
