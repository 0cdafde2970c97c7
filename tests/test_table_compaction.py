"""Tests for small-file compaction of real catalog tables."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.errors import VerificationError
from tallymill.jobs import table_compaction
from tallymill.jobs.table_compaction import CompactionResult, compact_table
from tallymill.session import create_local_df, override_conf
from tallymill.sources import catalog
from tallymill.sources.table_files import FileTable, split_scan_by_file
from tallymill.sources.table_twin import ShadowTable
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    get_query_plan,
    read_tree,
    stop,
)

ROWS = [
    *((i // 2, "a") for i in range(6)),
    (None, "b"),
    (None, "b"),
    (7, "b"),
    (8, "c"),
]
LAYOUTS = ["parquet PARTITIONED BY (part)", "orc"]


class SmallFilesTable:
    """A managed test table written with one file per row."""

    def __init__(
        self,
        spark,
        database,
        schema="value int, part string",
        using="parquet PARTITIONED BY (part)",
    ):
        self.spark = spark
        self.name = f"{database}.small_files"
        self.schema = schema
        spark.sql(f"CREATE TABLE {self.name} ({schema}) USING {using}")
        self.folder = Path(
            catalog.describe_table(spark, self.name).location.removeprefix("file:")
        )

    def append(self, rows):
        with override_conf(self.spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            create_local_df(self.spark, rows, self.schema).coalesce(1).write.insertInto(
                self.name
            )

    def overwrite(self, rows):
        with override_conf(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            create_local_df(self.spark, rows, self.schema).coalesce(1).write.insertInto(
                self.name, overwrite=True
            )

    def add_files(self, values_by_file):
        """Write one Parquet file per entry, with its values in ``value`` and its file name in ``part``."""
        for name, values in values_by_file.items():
            columns = {
                "value": pa.array(values, pa.int32()),
                "part": pa.array([name] * len(values), pa.string()),
            }
            pq.write_table(pa.table(columns), self.folder / name)
        self.spark.catalog.refreshTable(self.name)

    def is_tidy(self):
        return [path.name for path in self.folder.parent.iterdir()] == ["small_files"]

    def files(self):
        return Counter(path.parent.name for path in self.folder.rglob("part-*"))

    def rows(self):
        return self.spark.table(self.name)


@pytest.fixture
def table(spark, database):
    table = SmallFilesTable(spark, database)
    table.append(ROWS)
    return table


def test_compacts_by_file_count_then_by_size(spark, table):
    single_file_partition = read_tree(table.folder / "part=c")
    assert compact_table(spark, table.name, file_num=6) == CompactionResult(
        "compacted", 10, 6
    )
    assert table.files() == {"part=a": 3, "part=b": 2, "part=c": 1}
    values_by_file_df = (
        table.rows()
        .filter("part = 'a'")
        .groupBy("_metadata.file_name")
        .agg(F.collect_list("value"))
    )
    assert sorted(values for _, values in values_by_file_df.collect()) == [
        [0, 0],
        [1, 1],
        [2, 2],
    ]

    assert compact_table(spark, table.name) == CompactionResult("compacted", 6, 3)
    assert compact_table(spark, table.name) == CompactionResult("unchanged", 3, 3)
    assert_rows_equal(table.rows(), ROWS)
    assert read_tree(table.folder / "part=c") == single_file_partition
    assert table.is_tidy()


def test_crash_between_partitions_preserves_all_rows(
    spark, large_data_plans, table, monkeypatch
):
    steps = iter([table_compaction._rewritten, stop])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table_compaction, "_rewritten", lambda *args: next(steps)(*args))
        compact_table(spark, table.name, step_bytes=1)
    assert table.files().total() in (5, 8)
    assert_rows_equal(table.rows(), ROWS)

    assert compact_table(spark, table.name).files_after == table.files().total() == 3
    assert_rows_equal(table.rows(), ROWS)


def test_scans_only_selected_partitions(spark, table):
    assert len(FileTable(spark, table.name).rows(['["b"]']).inputFiles()) == 3


def test_file_groups_respect_target_size(spark, table):
    max_file_size = max(path.stat().st_size for path in table.folder.rglob("part-*"))
    compact_table(spark, table.name, target_bytes=2 * max_file_size)
    assert table.files() == {"part=a": 3, "part=b": 2, "part=c": 1}
    assert_rows_equal(table.rows(), ROWS)


def test_unsatisfiable_requests_leave_table_unchanged(spark, database, table):
    before = read_tree(table.folder)
    assert compact_table(spark, table.name, file_num=11).status == "too_few_files"
    assert compact_table(spark, table.name, file_num=2).status == "too_many_partitions"
    assert compact_table(spark, table.name, {"part": "A"}).status == "no_files"
    with pytest.raises(ValueError, match="not partitioned by"):
        compact_table(spark, table.name, {"value": "1"})

    spark.sql(
        f"CREATE TABLE {database}.outside USING parquet LOCATION '{table.folder}'"
    )
    assert (
        compact_table(spark, f"{database}.outside").message
        == "Only managed tables can be compacted."
    )
    spark.sql(
        f"CREATE TABLE {database}.buckets (id int) USING parquet CLUSTERED BY (id) INTO 2 BUCKETS"
    )
    assert compact_table(spark, f"{database}.buckets").status == "bucketed"
    catalog.create_table_like(spark, f"{database}.empty", table.name)
    assert compact_table(spark, f"{database}.empty").status == "no_files"
    assert read_tree(table.folder) == before


def test_partition_spec_selects_typed_null_and_escaped_partitions(spark, database):
    schema = "tags map<string, int>, day date, path string"
    table = SmallFilesTable(
        spark, database, schema, "parquet PARTITIONED BY (day, path)"
    )
    days = [date(2024, 5, 9), date(2024, 5, 10)]
    rows = [
        ({"n": i}, day, path)
        for i in range(2)
        for day in days
        for path in (None, "a/b=c+ 100%é", "01", "1")
    ]
    table.append(rows)
    other_day_files = read_tree(table.folder / "day=2024-05-10")

    partition_spec = {"day": "2024-05-09", "path": None}
    assert compact_table(spark, table.name, partition_spec, 4) == CompactionResult(
        "compacted", 8, 4
    )
    assert read_tree(table.folder / "day=2024-05-10") == other_day_files
    assert compact_table(
        spark, table.name, {"path": "a/b=c+ 100%é"}
    ) == CompactionResult("compacted", 3, 2)
    assert_rows_equal(table.rows(), rows)


@pytest.mark.parametrize(
    ("using", "suffix"),
    [("orc", ".orc"), ("csv OPTIONS (sep ';', header true)", ".csv")],
)
def test_unpartitioned_table_preserves_format_and_properties(
    spark, database, using, suffix
):
    table = SmallFilesTable(spark, database, using=using)
    table.append(ROWS)
    catalog.set_table_property(spark, table.name, "team", "billing")
    assert compact_table(spark, table.name, file_num=3) == CompactionResult(
        "compacted", 10, 3
    )
    assert catalog.table_properties(spark, table.name) == {"team": "billing"}
    assert [path.suffix for path in table.folder.glob("part-*")] == [suffix] * 3
    assert_rows_equal(table.rows(), ROWS)


@pytest.mark.parametrize(("most_scans", "shuffled"), [(4, False), (3, True)])
def test_skips_shuffle_within_scan_limit_and_writes_same_files(
    spark, database, monkeypatch, most_scans, shuffled
):
    table = SmallFilesTable(spark, database, using="parquet")
    names = ["a b", "a!", "a%20b", "a+b", "a[1]", "az", "aé", "a😀"]
    table.add_files(dict.fromkeys(names, [1, 1, None]) | {"az": []})
    (table.folder / "blank").touch()
    grouped_dfs = []
    in_groups = table_compaction._in_groups
    monkeypatch.setattr(
        table_compaction,
        "_in_groups",
        lambda *args: grouped_dfs.append(in_groups(*args)) or grouped_dfs[-1],
    )
    monkeypatch.setattr(table_compaction, "_SCANS_PER_STEP", most_scans)

    # Disable schema merging because the zero-byte file has no Parquet footer.
    assert compact_table(
        spark, table.name, file_num=4, merge_schemas=False
    ) == CompactionResult("compacted", 8, 4)
    assert ("Exchange" in get_query_plan(grouped_dfs[0])) == shuffled
    file_groups = [
        set(pq.read_table(path)["part"].to_pylist())
        for path in sorted(table.folder.glob("part-*"))
    ]
    assert file_groups == [{"a b", "a!"}, {"a%20b", "a+b"}, {"a[1]"}, {"aé", "a😀"}]
    assert_rows_equal(
        table.rows(),
        [(value, name) for name in names if name != "az" for value in (1, 1, None)],
    )


def test_each_scan_split_reads_only_its_own_files(spark, database):
    table = SmallFilesTable(spark, database, using="parquet")
    table.add_files(dict.fromkeys("abcdef", [1]))
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert [
            df.rdd.getNumPartitions()
            for df in split_scan_by_file(table.rows(), ["b", "e"])
        ] == [1, 3, 2]


@pytest.mark.parametrize(
    "column", ["part char(1)", "part varchar(1)", "_metadata string"]
)
def test_compacts_tables_whose_columns_may_hide_file_metadata(spark, database, column):
    table = SmallFilesTable(spark, database, f"value int, {column}", "orc")
    table.schema = "value int, part string"
    table.append(ROWS)
    assert compact_table(spark, table.name, file_num=2) == CompactionResult(
        "compacted", 10, 2
    )
    assert table.files().total() == 2
    assert_rows_equal(table.rows(), ROWS)


@pytest.mark.parametrize("late_file", ["a", "z z"])
def test_file_added_after_listing_aborts_unpartitioned_table_swap(
    spark, database, monkeypatch, late_file
):
    table = SmallFilesTable(spark, database, using="parquet")
    table.add_files(dict.fromkeys("bcd", [1]))
    monkeypatch.setattr(
        FileTable, "adopt_file_columns", lambda *_: table.add_files({late_file: [1]})
    )
    with pytest.raises(VerificationError):
        compact_table(spark, table.name, file_num=2)
    assert_rows_equal(table.rows(), [(1, name) for name in (*"bcd", late_file)])
    assert table.is_tidy()


def test_preserves_column_present_only_in_newer_files(spark, database):
    table = SmallFilesTable(spark, database, "id int", "parquet")
    table.append([(1,), (2,)])
    create_local_df(spark, [(3, "x"), (4, "y")], "id int, note string").write.parquet(
        str(table.folder), "append"
    )

    compact_table(spark, table.name, file_num=2)
    assert_rows_equal(table.rows(), [(1, None), (2, None), (3, "x"), (4, "y")])
    assert [
        spark.read.parquet(str(path)).columns for path in table.folder.glob("part-*")
    ] == [["id", "note"]] * 2


def test_concurrent_append_before_rewrite_aborts_swap(spark, table, monkeypatch):
    monkeypatch.setattr(
        FileTable, "adopt_file_columns", lambda *_: table.append([(99, "a")])
    )
    with pytest.raises(VerificationError):
        compact_table(spark, table.name)
    assert_rows_equal(table.rows(), [*ROWS, (99, "a")])
    assert table.is_tidy()


@pytest.mark.parametrize("using", LAYOUTS)
def test_table_is_complete_before_each_swap_and_preserves_concurrent_appends(
    spark, database, monkeypatch, using
):
    table = SmallFilesTable(spark, database, using=using)
    table.append(ROWS)
    original_switch = ShadowTable.switch
    expected = list(ROWS)

    def append_then_switch(*args):
        assert_rows_equal(table.rows(), expected)
        table.append([(99, "a")])
        expected.append((99, "a"))
        return original_switch(*args)

    monkeypatch.setattr(ShadowTable, "switch", append_then_switch)
    assert compact_table(spark, table.name).status == "busy"
    assert_rows_equal(table.rows(), expected)
    assert table.is_tidy()


def simulate_interrupted_compaction(spark, database, monkeypatch, using, crash_point):
    """Return a table of two identical rows whose compaction crashed at ``crash_point``.

    The crash occurs just before the old files are swapped out ("before"), right after that ("during"),
    or once the new files are in place ("after").
    """
    table = SmallFilesTable(spark, database, using=using)
    table.append([(1, "a")] * 2)
    is_partitioned = "PARTITIONED" in using
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        if crash_point == "before":
            patch.setattr(ShadowTable, "switch", stop)
        elif crash_point == "during":
            patch.setattr(
                ShadowTable, "_take_place" if is_partitioned else "_take_name", stop
            )
        else:
            patch.setattr(FileTable, "register_partitions", stop)
        compact_table(spark, table.name, on_switch=stop)
    return table


@pytest.mark.parametrize("using", LAYOUTS)
@pytest.mark.parametrize("moment", ["before", "after"])
@pytest.mark.parametrize("reloaded", [False, True])
def test_writes_after_crash_are_not_lost_or_duplicated(
    spark, database, monkeypatch, using, moment, reloaded
):
    table = simulate_interrupted_compaction(spark, database, monkeypatch, using, moment)
    if reloaded:
        table.overwrite([(1, "a")])
    table.append([(1, "a")])

    compact_table(spark, table.name)
    assert_rows_equal(table.rows(), [(1, "a")] * (2 if reloaded else 3))
    assert table.files().total() == 1 and table.is_tidy()


@pytest.mark.parametrize("using", LAYOUTS)
def test_rerun_completes_interrupted_swap(spark, database, monkeypatch, using):
    table = simulate_interrupted_compaction(
        spark, database, monkeypatch, using, "during"
    )
    assert compact_table(spark, table.name) == CompactionResult("unchanged", 1, 1)
    assert_rows_equal(table.rows(), [(1, "a")] * 2)
    assert table.is_tidy()


@pytest.mark.parametrize(
    ("later_writes", "old_rows"), [("appended", 2), ("overwritten", 0)]
)
def test_write_after_interrupted_swap_requires_explicit_resolution(
    spark, database, monkeypatch, later_writes, old_rows
):
    table = simulate_interrupted_compaction(
        spark, database, monkeypatch, LAYOUTS[0], "during"
    )
    (table.append if later_writes == "appended" else table.overwrite)([(2, "a")])
    before = read_tree(table.folder.parent)
    assert compact_table(spark, table.name).status == "in_doubt"
    assert read_tree(table.folder.parent) == before

    compact_table(spark, table.name, later_writes=later_writes)
    assert_rows_equal(table.rows(), [(2, "a"), *[(1, "a")] * old_rows])
    assert table.is_tidy()
