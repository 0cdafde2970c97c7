"""Tests for directory trees represented as parent-child rows."""

import hashlib
from collections import Counter, defaultdict

from tallymill.operators import trees
from tallymill.operators.digests import compute_directory_digests
from tallymill.queries import trees as reports
from tests.support import assert_rows_equal, make_dataset, connect_duckdb


def compute_digests_recursively(entries):
    children = defaultdict(list)
    for entry_id, parent_id, side, name, is_dir, content in entries:
        children[side, parent_id].append((name.encode(), entry_id, is_dir, content))
    digests = []

    def visit(side, entry_id, path):
        manifest = b""
        for name, child_id, is_dir, content in sorted(children[side, entry_id]):
            digest = (
                visit(side, child_id, [*path, name])
                if is_dir
                else hashlib.sha256(content or b"").hexdigest()
            )
            manifest += f"{'d' if is_dir else 'f'} {digest} ".encode() + name + b"\n"
        digests.append(
            (side, b"/".join(path).decode(), hashlib.sha256(manifest).hexdigest())
        )
        return digests[-1][2]

    for side in [side for side, parent_id in children if parent_id is None]:
        visit(side, None, [])
    return digests


def test_paths_resolve_at_any_depth_and_ignore_cycles(spark):
    chain = [(i, i - 1 if i else None, "source", "d", True, None) for i in range(150)]
    cycle = [
        (1000, 1001, "source", "x", True, None),
        (1001, 1000, "source", "y", True, None),
    ]
    paths_df = trees.with_paths(make_dataset(spark, "fs_entries", chain + cycle))
    assert_rows_equal(
        paths_df.select("entry_id", "rel_path"),
        [(i, "/".join("d" * (i + 1))) for i in range(150)],
    )


def test_digests_match_recursive_reference_implementation(spark, data_dir):
    entries = connect_duckdb(data_dir).sql("FROM fs_entries").fetchall()
    assert_rows_equal(
        reports.tree_directory_digests(spark, data_dir),
        compute_digests_recursively(entries),
    )


def test_streamed_digests_of_wide_directories_match_reference(spark):
    entries = [
        (0, None, "source", "wide", True, None),
        (1, None, "source", "empty", True, None),
    ]
    entries += [
        (i, 0, "source", f"{'😀～a'[i % 3]}{i}", False, bytes(i)) for i in range(2, 50)
    ]
    paths_df = trees.with_paths(
        trees.with_size_and_digest(make_dataset(spark, "fs_entries", entries))
    )
    assert_rows_equal(
        compute_directory_digests(paths_df, max_gathered_children=10),
        compute_digests_recursively(entries),
    )


def test_balanced_copy_plan_bounds_bytes_per_worker(spark, data_dir):
    plan_df = reports.tree_copy_plan_balanced(spark, data_dir)
    sizes_sql = """
        SELECT entry_id, coalesce(octet_length(file_bytes), 0)
        FROM fs_entries WHERE side = 'source' AND NOT is_dir"""
    assert_rows_equal(
        plan_df.select("entry_id", "file_size"),
        connect_duckdb(data_dir).sql(sizes_sql).fetchall(),
    )

    rows = plan_df.collect()
    bytes_by_worker = Counter()
    for row in rows:
        bytes_by_worker[row.worker_no] += row.file_size
    assert set(bytes_by_worker) <= set(range(16))
    assert max(bytes_by_worker.values()) <= bytes_by_worker.total() / 16 + max(
        row.file_size for row in rows
    )
    assert_rows_equal(reports.tree_copy_plan_balanced(spark, data_dir), rows)
