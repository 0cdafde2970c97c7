"""Tests for catalog tables, file-backed views, directory exports and external script transforms."""

from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.types import StructType

from tallymill.operators.script import transform_with_script
from tallymill.queries.tables import distribute_by_account
from tallymill.session import create_local_df, override_conf
from tallymill.sources import catalog, exports
from tests.support import assert_rows_equal, at, connect_duckdb, write_lines


def test_create_table_like_copies_definition_and_survives_source_drop(spark, database):
    source_table = f"{database}.main"
    target_table = f"{database}.twin"
    assert catalog.create_table_if_absent(
        spark,
        source_table,
        StructType.fromDDL("id bigint, part string"),
        "orc",
        ["part"],
    )
    create_local_df(spark, [(1, "a")], "id bigint, part string").write.insertInto(
        source_table
    )
    assert not catalog.create_table_if_absent(
        spark, source_table, StructType.fromDDL("other int")
    )
    catalog.create_table_like(spark, target_table, source_table)
    assert spark.table(target_table).schema == spark.table(source_table).schema

    source_dir = Path(
        catalog.describe_table(spark, source_table).location.removeprefix("file:")
    )
    assert source_dir.exists()
    catalog.drop_table_if_present(spark, source_table)
    assert not source_dir.exists()
    info = catalog.describe_table(spark, target_table)
    assert (info.table_type, info.provider, info.partition_columns) == (
        "MANAGED",
        "orc",
        ("part",),
    )


@pytest.mark.parametrize("shared", [False, True])
def test_file_view_reads_in_place_and_requires_explicit_replace(
    spark, tmp_path, shared
):
    write_lines(tmp_path / "it's/a.txt", ['"a\t 1 \textra', "b", "\t "])

    def create_view(schema, **kwargs):
        path = str(tmp_path / "it's")
        return catalog.create_file_view(
            spark,
            "raw",
            path,
            catalog.DELIMITED,
            schema=schema,
            shared=shared,
            **kwargs,
        )

    view_name = create_view("first string")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        create_view("first string, second string")
    create_view("first string, second string", replace=True)
    assert_rows_equal(spark.table(view_name), [('"a', " 1 "), ("b", None), (None, " ")])
    assert spark.newSession().catalog.tableExists(view_name) == shared

    assert catalog.drop_file_view(spark, "raw", shared=shared)
    assert not spark.catalog.tableExists(view_name)
    assert (tmp_path / "it's/a.txt").exists()


@pytest.mark.parametrize(
    ("file_format", "options"), [("csv", {}), ("csv", {"sep": "\t"}), ("orc", {})]
)
def test_export_overwrites_directory_and_round_trips_values(
    spark, tmp_path, file_format, options
):
    characters = ["", " ", '"', "\\", ",", "\t", "\r", "\n", "N", "#", "😀"]
    texts = [None, *sorted({"".join(parts) for parts in product(characters, repeat=3)})]
    rows = [(text, at("2024-03-10 02:30:00.000001"), text) for text in texts]
    rows += [(None, None, None), (" ", None, None)]
    df = create_local_df(spark, rows, "a string, time timestamp_ntz, b string")
    path = str(tmp_path / "out")

    exports.export_directory(df.limit(3), path, file_format, options)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        exports.export_directory(df, path, file_format, options)
    exports.export_directory(df, path, file_format, options, overwrite=True)
    assert_rows_equal(
        exports.read_export(spark, path, df.schema, file_format, options), rows
    )


def test_export_rejects_empty_path_and_own_input_path(spark, tmp_path):
    path = str(tmp_path / "a b")
    with pytest.raises(ValueError, match="needs a path"):
        exports.export_directory(spark.range(3), "")
    exports.export_directory(spark.range(3), path)
    with pytest.raises(ValueError, match="its own input"):
        exports.export_directory(spark.read.parquet(path), path, overwrite=True)
    assert spark.read.parquet(path).count() == 3


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_lines(tmp_path / "notes/todo.txt", ["keep me"])
    with pytest.raises(FileExistsError, match="it holds notes"):
        exports.export_directory(spark.range(3), str(tmp_path), overwrite=True)
    assert (tmp_path / "notes/todo.txt").exists()


def test_each_account_is_written_to_single_file(spark, data_dir):
    with override_conf(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        accounts_df = distribute_by_account(spark, data_dir).drop("file_name")
    totals_sql = "SELECT account_id, count(*), sum(amount), 1 FROM account_transactions WHERE account_id NOTNULL GROUP BY 1"
    assert_rows_equal(accounts_df, connect_duckdb(data_dir).sql(totals_sql).fetchall())


def test_script_transform_round_trips_typed_rows_as_delimited_text(spark):
    df = create_local_df(
        spark,
        [(-(2**63), "a\tb {é}"), (None, None), (1, "")],
        "id bigint, `odd name` string",
    )
    swapped_df = transform_with_script(
        df, """awk -F '|' '{ print $2 "|" $1 }'""", "text string, id bigint", "|"
    )
    assert_rows_equal(swapped_df, [("a\tb {é}", -(2**63)), (None, None), ("", 1)])


@pytest.mark.parametrize(
    ("text", "command", "complaint"),
    [
        ("1", "cat; exit 3", "status 3"),
        ("1\t2", "cat", "holds the delimiter"),
        ("one", "cat", "is no int"),
    ],
)
def test_script_errors_fail_job(spark, text, command, complaint):
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        transform_with_script(
            create_local_df(spark, [(text,)], "text string"), command, "number int"
        ).collect()


def test_script_output_with_missing_fields_fails_job(spark):
    with pytest.raises(PySparkException, match="without the field second"):
        transform_with_script(
            spark.range(1), "cat", "first int, second string"
        ).collect()
