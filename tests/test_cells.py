"""Tests for the wide-column table. All student data is synthetic."""

import json
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.errors import InvalidInputError
from tallymill.jobs import cell_table
from tallymill.jobs.cell_table import CellTable
from tallymill.operators import cells, scores, uploads
from tallymill.queries import cells as reports
from tallymill.queries.cells_sql import LIVE_CELLS
from tallymill.session import create_local_df, override_conf
from tallymill.sources.datasets import load
from tallymill.sources.store import Transaction
from tests.odd_rows import make_student
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    make_dataset,
    connect_duckdb,
    get_query_plan,
    stop,
    write_lines,
)

FAMILIES = uploads.STUDENT_FAMILIES
CELL_COLUMNS = (*cells.CELL_KEY, "cell_value")
START_TIME = at("2024-05-01")


def put(mutation_id, row_key, qualifier, value, minute=0, family="score"):
    return (
        mutation_id,
        row_key,
        "put",
        family,
        qualifier,
        value,
        START_TIME + timedelta(minutes=minute),
    )


def delete(mutation_id, row_key, minute):
    return (
        mutation_id,
        row_key,
        "delete",
        None,
        None,
        None,
        START_TIME + timedelta(minutes=minute),
    )


def replay_mutations(mutations):
    """Apply mutations sequentially in version order, with deletes applied last on timestamp ties."""
    rows = defaultdict(dict)
    for _, row_key, op, family, qualifier, value, _ in sorted(
        mutations, key=lambda m: (m[6], m[2] == "delete", m[0])
    ):
        if op == "delete":
            rows[row_key].clear()
        else:
            rows[row_key][family, qualifier] = value
    return [
        (row_key, *column, value)
        for row_key, columns in rows.items()
        for column, value in columns.items()
    ]


@pytest.fixture
def table(spark, tmp_path):
    return CellTable.create_if_absent(spark, str(tmp_path / "cells"))


def test_table_is_created_only_if_absent(spark, tmp_path):
    path = str(tmp_path / "cells")
    assert not CellTable.exists(spark, path)
    with pytest.raises(FileNotFoundError):
        CellTable(spark, path)
    CellTable.create_if_absent(spark, path, ["score"]).apply(
        make_dataset(spark, "cell_mutations", [put(1, "a", "q", "v")])
    )

    existing_table = CellTable.create_if_absent(spark, path, ["other"])
    assert existing_table.families == ("score",)
    assert existing_table.cells().count() == 1
    with pytest.raises(InvalidInputError, match="info"):
        existing_table.load_uploads(make_dataset(spark, "student_uploads", []))


def test_put_delete_and_drop(spark, table, tmp_path):
    def put_cells(*rows):
        table.put(
            create_local_df(
                spark, rows, ", ".join(f"{name} string" for name in CELL_COLUMNS)
            )
        )

    put_cells(("a", "info", "class", "old"), ("b", "info", "class", "gone"))
    table.delete_rows(create_local_df(spark, [("b",)], "row_key string"))
    put_cells(("a", "info", "class", "new"), ("b", "score", "quiz", "7"))
    assert_rows_equal(
        table.cells().select(*CELL_COLUMNS),
        [("a", "info", "class", "new"), ("b", "score", "quiz", "7")],
    )

    path = str(tmp_path / "cells")
    for _ in range(2):
        CellTable.drop_if_present(spark, path)
        assert not CellTable.exists(spark, path)
    assert CellTable.create_if_absent(spark, path, ["other"]).cells().isEmpty()


def test_create_fails_if_path_contains_another_store_type(spark, store, tmp_path):
    store.write(cell_table.MUTATION_LOG, make_dataset(spark, "cell_mutations", []))
    with pytest.raises(FileExistsError):
        CellTable.create_if_absent(spark, str(tmp_path / "store"))


def test_out_of_order_and_duplicate_writes_match_sequential_replay(spark, table):
    rng = random.Random(3)
    mutations = [
        (
            delete(i, rng.choice("abcdefgh"), rng.randrange(12))
            if rng.random() < 0.06
            else put(
                i,
                rng.choice("abcdefgh"),
                rng.choice("uvwxyz"),
                rng.choice([None, str(i)]),
                rng.randrange(12),
            )
        )
        for i in range(200)
    ]
    rng.shuffle(mutations)
    for batch in (mutations[:80], mutations[60:150]):
        table.apply(make_dataset(spark, "cell_mutations", batch))
    table.compact()
    table.apply(make_dataset(spark, "cell_mutations", mutations[140:] + mutations[:10]))

    scanned_rows = table.scan(numbered=True).collect()
    assert [row[1:5] for row in scanned_rows] == sorted(replay_mutations(mutations))
    assert [row.scan_no for row in scanned_rows] == list(
        range(1, len(scanned_rows) + 1)
    )


def test_get_latest_versions_shuffles_cell_key_once(spark, monkeypatch):
    monkeypatch.setattr(cells, "measured", lambda df: df)
    mutations_df = make_dataset(
        spark, "cell_mutations", [put(i, "a", f"{i:01000}", "v") for i in range(100)]
    )
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        latest_df = cells.get_latest_versions(mutations_df)
        assert len(latest_df.collect()) == 100
    plan_node = latest_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("dataSize").value() < 100 * 1500
    assert "xxhash64" not in get_query_plan(latest_df)


def test_get_latest_versions_handles_nulls_ties_and_duplicates(spark):
    latest = [
        put(1, None, "q", "no row key"),
        put(2, "a", None, "no qualifier"),
        put(3, "a", "", None),
        put(4, "a", None, "no column", family=None),
        put(5, "a", "q", "tied, greater"),
        (6, "a", "put", "score", "undated", "v", None),
        (8, "a", "delete", "score", "stray", "v", START_TIME),
        (9, "a", None, "info", "q", "no op", START_TIME),
    ]
    superseded = [
        put(5, "a", "q", "tied"),
        (10, "a", "put", "score", "q", "undated", None),
        delete(7, "a", 0),
        (8, "a", "delete", "info", "z", "z", START_TIME),
    ]
    assert_rows_equal(
        cells.get_latest_versions(
            make_dataset(spark, "cell_mutations", [*latest, *superseded, *latest])
        ),
        latest,
    )
    assert_rows_equal(
        cells.get_latest_versions(make_dataset(spark, "cell_mutations", [])), []
    )


def test_get_respects_later_deletes_and_pushes_down_row_key_filter(spark, table):
    table.apply(
        make_dataset(
            spark,
            "cell_mutations",
            [put(1, "a", "q", "1"), put(2, "a", "r", "2"), put(3, "b", "q", "3")],
        )
    )
    table.apply(make_dataset(spark, "cell_mutations", [delete(4, "b", 0)]))

    assert_rows_equal(table.get("a", "score", "q").select("cell_value"), [("1",)])
    assert table.get("b", "score", "q").isEmpty()
    assert "EqualTo(row_key,a)" in get_query_plan(table.get("a", "score", "q"))
    requests_df = make_dataset(spark, "students", [(1, "a"), (2, "b"), (3, None)]).toDF(
        "id", "row_key"
    )
    result_df = table.get_many(requests_df, "score", "q").select(
        "id", "found", "cell_value"
    )
    assert_rows_equal(result_df, [(1, True, "1"), (2, False, None), (3, False, None)])
    with pytest.raises(InvalidInputError, match="housing"):
        table.get("a", "housing", "q")


def test_invalid_mutations_are_quarantined_or_fail_in_strict_mode(spark, table):
    puts = [
        put(1, "a", "q", "v"),
        put(2, "a", None, "v"),
        put(3, "a", "q", "v", family="housing"),
    ]
    mutations_df = make_dataset(spark, "cell_mutations", puts)
    with pytest.raises(InvalidInputError):
        table.apply(mutations_df, strict=True)
    assert table.cells().isEmpty()

    table.apply(mutations_df)
    table.apply(mutations_df)
    rejected_df = table.store.read(cell_table.REJECTED_MUTATIONS).select(
        "mutation_id", "reason"
    )
    assert_rows_equal(rejected_df, [(2, "no_qualifier"), (3, "undeclared_family")])
    assert table.cells().count() == 1


def test_load_uploads_supports_strict_mode_and_is_atomic_and_idempotent(
    spark, table, monkeypatch
):
    upload_df = make_dataset(
        spark,
        "student_uploads",
        [(1, START_TIME, json.dumps([make_student("Ann"), {}]))],
    )
    with pytest.raises(InvalidInputError, match="bad_element"):
        table.load_uploads(upload_df, strict=True)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Transaction, "commit", stop)
        table.load_uploads(upload_df)
    assert table.cells().isEmpty()

    table.load_uploads(upload_df)
    table.load_uploads(upload_df)
    assert [row[:4] for row in table.scan().collect()] == [
        ("Ann", "info", "class", "A"),
        ("Ann", "info", "student_id", "1"),
        ("Ann", "score", "programming", "80"),
        ("Ann", "score", "understanding", "70"),
    ]
    assert_rows_equal(
        table.store.read(cell_table.REJECTED_UPLOADS), [(1, 1, "bad_element", "{}")]
    )


def test_log_compaction_is_atomic_and_idempotent(spark, store, monkeypatch):
    mutations = [
        put(1, "a", "q", "masked"),
        delete(2, "a", 1),
        delete(3, "a", 1),
        put(4, "a", "q", "live", 2),
    ]
    store.write(
        cell_table.MUTATION_LOG, make_dataset(spark, "cell_mutations", mutations)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Transaction, "commit", stop)
        cell_table.compact_mutation_log(store)
    assert_rows_equal(store.read(cell_table.MUTATION_LOG), mutations)
    for _ in range(2):
        cell_table.compact_mutation_log(store)
        assert_rows_equal(store.read(cell_table.MUTATION_LOG), mutations[2:])


def extract_cells(records):
    parsed = [json.loads(record.json_text) for record in records]
    assert all(set(row) == {"name", *FAMILIES} for row in parsed)
    assert [record.cell_count for record in records] == [
        sum(len(row[family]) for family in FAMILIES) for row in parsed
    ]
    return [
        (row["name"], family, *cell)
        for row in parsed
        for family in FAMILIES
        for cell in row[family].items()
    ]


def test_json_export_matches_live_cells(spark, data_dir):
    records = reports.cells_export_json(spark, data_dir).collect()
    assert len({record.row_key for record in records}) == len(records)
    live_cells = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {', '.join(CELL_COLUMNS)} FROM ({LIVE_CELLS})")
        .fetchall()
    )
    assert sorted(extract_cells(records)) == sorted(live_cells)


@pytest.mark.parametrize(("cells_per_part", "wide_records"), [(None, 1), (10_000, 3)])
def test_wide_row_round_trips_through_export_and_restore(
    spark, tmp_path, cells_per_part, wide_records
):
    expected = [("Wide", "score", f"q{i}", str(i)) for i in range(30_000)]
    expected += [
        ("", "info", "", None),
        ('"\n😀', "score", "1.0", "75.10"),
        ('"\n😀', "score", "1.00", ""),
    ]
    live_df = create_local_df(
        spark, expected, ", ".join(f"{name} string" for name in CELL_COLUMNS)
    )
    backup_path = str(tmp_path / "backup")
    returned_rows = cell_table.export_json(
        live_df, FAMILIES, backup_path, cells_per_part=cells_per_part
    ).collect()
    written_records = [
        record
        for row in spark.read.text(backup_path).collect()
        for record in json.loads(row.value)
    ]
    assert sorted(written_records, key=str) == sorted(
        (json.loads(row.json_text) for row in returned_rows), key=str
    )
    assert sum(record["name"] == "Wide" for record in written_records) == wide_records

    restored_table = CellTable.create_if_absent(spark, str(tmp_path / "restored"))
    for _ in range(2):
        restored_table.restore(backup_path)
    assert_rows_equal(restored_table.cells().select(*CELL_COLUMNS), expected)


# The corrupt backups are synthetic test data.
@pytest.mark.parametrize(
    "line",
    ['[{"name":"a","info":{},"score":{"q":"1"', '[{"name":"a","info":{},"score":7}]'],
)
def test_restore_error_identifies_corrupt_file(spark, tmp_path, line):
    write_lines(
        tmp_path / "backup/damaged.txt",
        ['[{"name":"b","info":{"q":"1"},"score":{}}]', line],
    )
    restored_table = CellTable.create_if_absent(spark, str(tmp_path / "restored"))
    with pytest.raises(
        PySparkException, match="Cannot decode the backup file .*damaged.txt"
    ):
        restored_table.restore(str(tmp_path / "backup"))
    assert restored_table.cells().isEmpty()


def test_drop_named_deletes_table_directory_and_preserves_other_tables(spark, database):
    table_name = f"{database}.students"
    other_table_name = f"{database}.other"
    spark.range(1).write.saveAsTable(other_table_name)
    named_table = CellTable.create_named(spark, table_name)
    named_table.apply(make_dataset(spark, "cell_mutations", [put(1, "a", "q", "1")]))
    assert [
        CellTable.drop_named(spark, name)
        for name in (table_name, table_name, other_table_name)
    ] == [True, False, False]
    assert not Path(named_table.store.path.removeprefix("file:")).exists()
    assert spark.table(other_table_name).count() == 1
    with pytest.raises(InvalidInputError, match="not a cell table"):
        CellTable.create_named(spark, other_table_name)


def test_export_can_be_loaded_as_uploads(spark, odd_dir, tmp_path):
    live_df = cells.get_live_cells(
        cells.filter_valid_mutations(load(spark, odd_dir, "cell_mutations"), FAMILIES)
    )
    cell_table.export_json(live_df, FAMILIES, str(tmp_path / "export"), array_bytes=300)
    json_arrays = [
        row.value for row in spark.read.text(str(tmp_path / "export")).collect()
    ]
    multi_record_arrays = [text for text in json_arrays if len(json.loads(text)) > 1]
    assert (
        multi_record_arrays
        and max(len(text.encode()) for text in multi_record_arrays) <= 300
    )
    records = [record for text in json_arrays for record in json.loads(text)]
    exported_cells = [
        (row["name"], family, *cell)
        for row in records
        for family in FAMILIES
        for cell in row[family].items()
    ]
    assert_rows_equal(live_df.select(*CELL_COLUMNS), exported_cells)

    # Uploads require a name, so the row with the empty key is exported but can't be reloaded.
    uploads_df = make_dataset(
        spark,
        "student_uploads",
        [(i, START_TIME, text) for i, text in enumerate(json_arrays)],
    )
    reloaded_df = uploads.flatten_to_cells(uploads_df)
    assert_rows_equal(
        reloaded_df.select(*CELL_COLUMNS),
        live_df.filter("row_key <> ''").select(*CELL_COLUMNS).collect(),
    )


def test_wide_table_preserves_all_cells(spark, odd_dir, tmp_path):
    live_df = cells.get_live_cells(
        cells.filter_valid_mutations(load(spark, odd_dir, "cell_mutations"), FAMILIES)
    )
    cell_table.write_wide_table(live_df, FAMILIES, str(tmp_path / "wide"))
    rows = spark.read.parquet(str(tmp_path / "wide")).collect()
    stored_cells = [
        (row.row_key, family, *cell)
        for row in rows
        for family in FAMILIES
        for cell in row[family].items()
    ]
    assert_rows_equal(live_df.select(*CELL_COLUMNS), stored_cells)


def test_split_points_partition_mutations_evenly(spark, data_dir):
    keys = [
        key
        for (key,) in connect_duckdb(data_dir)
        .sql("SELECT row_key FROM cell_mutations ORDER BY 1")
        .fetchall()
    ]
    expected = [
        (split_no, keys[-(-split_no * len(keys) // 16) - 1])
        for split_no in range(1, 16)
    ]
    assert_rows_equal(reports.cells_split_points_approx(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("programming", "predicted"), [(["60", "81"], 70.5), (["n/a", None], None)]
)
def test_imputation_with_undefined_regression_slope(spark, programming, predicted):
    mutations = [put(0, "other", "understanding", "10")]
    for i, value in enumerate(programming, start=1):
        mutations += [
            put(2 * i, str(i), "understanding", "70"),
            put(2 * i + 1, str(i), "programming", value),
        ]
    imputed_df = scores.impute_programming(
        make_dataset(spark, "cell_mutations", mutations)
    )
    assert_rows_equal(imputed_df.select(F.col("predicted")), [(predicted,)] * 3)
