"""Tests for listing, copying and mirroring directory trees on disk."""

import os
import pickle
import uuid

import pytest
from pyarrow import fs
from pyspark.errors import PySparkException

from tallymill.errors import UnsupportedFileSystemError
from tallymill.jobs.tree_copy import compare_trees, copy_tree, mirror_tree, verify_copy
from tallymill.session import override_conf
from tallymill.sources.file_systems import get_connector_from_parts
from tallymill.sources.file_tree import Tree, list_tree, with_depth_and_seq
from tallymill.sources.folders import Location
from tests.support import assert_rows_equal, read_tree, write_tree

TREE = {
    ".hidden": b"h",
    "_empty": None,
    "zero": b"",
    "a b%20[1]": None,
    "a b%20[1]/not really.gz": b"plain",
    "a b%20[1]/source": None,
    "a b%20[1]/source/😀:*": bytes(range(256)) * 40_000,
}


@pytest.fixture
def source(tmp_path):
    return write_tree(tmp_path / "my 100% source", TREE)


@pytest.mark.parametrize("extra_directories", [0, 500])
def test_listing_includes_root_hidden_files_and_empty_directories(
    spark, source, extra_directories
):
    entries = sorted({"": None, **TREE}.items())
    expected = [
        (
            path,
            seq,
            len(path.split("/")) if path else 0,
            content is None,
            None if content is None else len(content),
        )
        for seq, (path, content) in enumerate(entries)
    ]
    assert_rows_equal(
        with_depth_and_seq(list_tree(spark, source, extra_directories)), expected
    )


def test_listing_accepts_single_file_and_rejects_missing_path(spark, source):
    assert_rows_equal(list_tree(spark, f"{source}/.hidden"), [("", False, 1)])
    with pytest.raises(FileNotFoundError):
        list_tree(spark, f"{source}/absent")


def test_local_and_remote_file_systems_list_same_entries(source):
    local = Tree(fs.LocalFileSystem(), source)
    remote = Tree(fs.SubTreeFileSystem(source, fs.LocalFileSystem()), "")
    for directory in ("", "a b%20[1]", "_empty"):
        assert sorted(remote.children(directory)) == sorted(local.children(directory))


def test_listing_error_includes_directory_path(spark, source):
    os.symlink("loop", f"{source}/_empty/loop")
    with pytest.raises(PySparkException, match="Cannot list the directory .*/_empty"):
        list_tree(spark, source)


def test_copy_overwrites_existing_files_and_preserves_extra_files(
    spark, source, tmp_path
):
    target = write_tree(tmp_path / "target", {"zero": b"old", "extra": b"kept"})
    for concurrency in (3, 1):
        status_df = copy_tree(spark, source, target, concurrency)
        assert read_tree(target) == {**TREE, "extra": b"kept"}
        assert status_df.rdd.getNumPartitions() == concurrency
    assert_rows_equal(
        status_df.select("rel_path", "error"), [(path, None) for path in ["", *TREE]]
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "my 100% source",
        "target",
    ]


def test_single_file_is_copied_to_exact_target_path(spark, source, tmp_path):
    copy_tree(
        spark,
        f"{source}/.hidden",
        str(tmp_path / "new/name"),
        staging=str(tmp_path / "staging"),
    )
    assert read_tree(tmp_path / "staging") == {}
    assert read_tree(tmp_path / "new") == {"name": b"h"}


def test_copy_errors_fail_job_or_are_reported_with_ignore_failures(
    spark, source, tmp_path
):
    os.symlink("nowhere", f"{source}/dangling")
    before = {"a b%20[1]": b"file", "zero": None, "dangling": b"old"}
    target = write_tree(tmp_path / "target", before)
    with pytest.raises(PySparkException, match="Cannot copy"):
        copy_tree(spark, source, target)

    failed_df = copy_tree(spark, source, target, 2, ignore_failures=True).dropna(
        subset="error"
    )
    assert_rows_equal(
        failed_df.select("rel_path"), zip({*TREE, "dangling"} - {".hidden", "_empty"})
    )
    assert read_tree(target) == {**before, ".hidden": b"h", "_empty": None}


def test_copy_rejects_target_inside_source(spark, source):
    with pytest.raises(ValueError, match="must not lie within"):
        copy_tree(spark, source, f"{source}/_empty")


def test_mirror_copies_only_differences_and_backs_up_removed_entries(spark, tmp_path):
    source_entries = {
        "same": b"1",
        "content": b"ab",
        "size": b"abc",
        "kind": None,
        "kind/new": b"n",
        "flat": b"f",
    }
    source = write_tree(tmp_path / "source", source_entries)
    stale_entries = {
        "kind": b"k",
        "flat": None,
        "flat/deep": None,
        "flat/deep/old": b"o",
        "extra": b"e",
    }
    target = write_tree(
        tmp_path / "target",
        {"same": b"1", "content": b"xy", "size": b"a", **stale_entries},
    )
    stat_before = os.stat(f"{target}/same")
    assert_rows_equal(
        compare_trees(spark, source, target).filter("difference <> 'extra'"),
        [
            ("content", "content", 2, 2),
            ("size", "size", 3, 1),
            ("kind", "kind", None, 1),
            ("kind/new", "missing", 1, None),
            ("flat", "kind", 1, None),
        ],
    )

    outcomes_df = mirror_tree(spark, source, target, str(tmp_path / "backup"), 2)
    bytes_copied_df = outcomes_df.groupBy("outcome").sum("bytes_copied")
    assert_rows_equal(
        bytes_copied_df,
        [("skipped", 0), ("created", 1), ("replaced", 6), ("deleted", 0)],
    )
    assert read_tree(target) == read_tree(source) == source_entries
    assert os.stat(f"{target}/same").st_ino == stat_before.st_ino
    (backup_dir,) = (tmp_path / "backup").iterdir()
    assert read_tree(backup_dir) == stale_entries

    rerun_df = mirror_tree(spark, source, target, str(tmp_path / "backup"))
    assert_rows_equal(rerun_df, [(path, "skipped", 0) for path in source_entries])


@pytest.mark.parametrize("job", ["copy", "mirror"])
def test_interrupted_job_leaves_no_partial_files_and_is_resumable(spark, tmp_path, job):
    source_entries = {f"file{i}": bytes([i]) * 1000 * i for i in range(10)}
    source = write_tree(tmp_path / "source", source_entries)
    target = write_tree(tmp_path / "target", {})
    args = (
        (spark, source, target)
        if job == "copy"
        else (spark, source, target, str(tmp_path / "backup"))
    )
    run_job = {"copy": copy_tree, "mirror": mirror_tree}[job]
    # Files are copied largest first, so this dangling symlink is padded to fail the job partway through.
    os.symlink("../" + "./" * 1200 + "late", f"{source}/link")
    with pytest.raises(PySparkException, match="Cannot copy 'link'"):
        run_job(*args)
    assert {}.items() < read_tree(target).items() < source_entries.items()

    (tmp_path / "late").write_bytes(b"now here")
    run_job(*args)
    assert read_tree(target) == {**source_entries, "link": b"now here"}
    assert verify_copy(spark, source, target)[0]


def test_resolves_viewfs_mounts_from_session_config(spark, source, tmp_path):
    mount_table = f"m{uuid.uuid4().hex}"
    with override_conf(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        copy_tree(
            spark,
            f"viewfs://{mount_table}/data/my 100% source",
            f"viewfs://{mount_table}/data/new/target",
            2,
        )
        with pytest.raises(ValueError, match="must not lie within"):
            copy_tree(spark, f"viewfs://{mount_table}/data", f"{source}/inside")
    assert read_tree(tmp_path / "new/target") == TREE


@pytest.mark.parametrize(
    "address", ["nonsense://host/tree", "https://host.invalid/tree"]
)
def test_rejects_unsupported_file_system_before_writing(spark, tmp_path, address):
    with pytest.raises(UnsupportedFileSystemError):
        copy_tree(spark, address, str(tmp_path / "target"))
    assert read_tree(tmp_path) == {}


def test_serialized_connector_preserves_endpoint_and_credentials(spark, tmp_path):
    # These are dummy test credentials.
    settings = {
        "fs.s3a.endpoint": "store.invalid",
        "fs.s3a.access.key": "any",
        "fs.s3a.bucket.logs.access.key": "own",
    }
    with override_conf(spark, settings):
        connector, path = get_connector_from_parts(
            "s3a", "logs", "/2024", Location(spark, str(tmp_path)).settings
        )
    options = pickle.loads(pickle.dumps(connector)).keywords
    assert (options["endpoint_override"], options["access_key"], path) == (
        "store.invalid",
        "own",
        "logs/2024",
    )
