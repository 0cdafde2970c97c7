"""End-to-end tests for each CLI subcommand, using the shared test SparkSession."""

import pytest

from tallymill import cli
from tallymill.sources.store import Store
from tallymill.streaming.spend import CLOSED_WINDOWS
from tests.odd_rows import EDGE_CASE_ROWS, make_log_line
from tests.support import assert_rows_equal, read_tree, write_lines, write_tree


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    return lambda *args: (
        cli.main([str(arg) for arg in args]),
        capsys.readouterr().out.strip(),
    )


def test_traffic_commands(run, tmp_path):
    write_lines(tmp_path / "logs/a.log", [make_log_line("1", 1, 2), ""])
    assert run(
        "traffic-totals", tmp_path / "logs", tmp_path / "out", "--permissive"
    ) == (0, "1 invalid lines dropped")
    assert run("merge-logs", tmp_path / "logs", tmp_path / "store") == (
        0,
        "1 files merged",
    )


def test_student_commands(spark, run, odd_dir, tmp_path):
    table_path = tmp_path / "cells"
    run("load-students", f"{odd_dir}/student_uploads.parquet", table_path)
    run("apply-mutations", f"{odd_dir}/cell_mutations.parquet", table_path)
    assert run("get-cell", table_path, "Bob", "score", "programming") == (0, "100")
    assert run("get-cell", table_path, "Bob", "info", "class") == (1, "")
    run("backup-cells", table_path, tmp_path / "backup")
    run("restore-cells", tmp_path / "backup", tmp_path / "restored")
    run("scan-cells", tmp_path / "restored", tmp_path / "scan")
    assert (
        spark.read.parquet(str(tmp_path / "scan")).filter("row_key = '17'").count() == 4
    )

    run(
        "look-up",
        f"{odd_dir}/name_requests.parquet",
        f"{odd_dir}/students.parquet",
        tmp_path / "answers",
    )
    assert spark.read.parquet(str(tmp_path / "answers")).count() == len(
        EDGE_CASE_ROWS["name_requests"]
    )


def test_text_commands(spark, run, tmp_path):
    write_lines(tmp_path / "texts/4.txt", ["one two three", "", "four"])
    write_lines(tmp_path / "texts/more 100%+/5.txt", ["six seven eight"])
    run(
        "filler-write", tmp_path / "texts", tmp_path / "stored", "--compression", "gzip"
    )
    run("filler-read", tmp_path / "stored", tmp_path / "plain")
    assert read_tree(tmp_path / "plain") == read_tree(tmp_path / "texts")
    assert run("filler-append", tmp_path / "plain", tmp_path / "table", 1) == (
        0,
        "delivery 1 appended",
    )

    assert run("index", tmp_path / "plain", tmp_path / "index") == (0, "revision 1")
    run("search", tmp_path / "index", tmp_path / "hits", "five", "four one")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "hits")), [(2, 4, 2)])


def test_tree_commands(run, tmp_path):
    source = write_tree(tmp_path / "source", {"a": b"1", "b": b"2"})
    target = write_tree(tmp_path / "target", {"b": None})
    assert run(
        "copy", "-i", "-m", 2, source, target, "--details", tmp_path / "failures"
    ) == (1, "1 failures")
    assert run("mirror", source, target, tmp_path / "backup")[0] == 0
    assert run("diff", source, target) == (0, "0 differences")
    assert read_tree(target) == read_tree(source)


def test_compact_command(spark, run, database):
    table_name = f"{database}.numbers"
    spark.range(4, numPartitions=4).selectExpr("id", "'x' AS part").write.partitionBy(
        "part"
    ).saveAsTable(table_name)
    assert run("compact", table_name, "--files", 9)[0] == 1
    result = run("compact", table_name, "--partition", "part=x", "--files", 2)
    assert result == (0, "The selected files were merged. Files: 4 -> 2")


def test_spend_report_command(spark, run, tmp_path):
    write_lines(
        tmp_path / "inbox/1.csv",
        ["1,10,2024-01-01 00:00:00", "2,20,2024-01-02 00:00:00"],
    )
    assert run(
        "spend-report",
        tmp_path / "inbox",
        tmp_path / "report",
        tmp_path / "progress",
        "--strict",
    ) == (0, "")
    assert_rows_equal(
        Store(spark, str(tmp_path / "report")).read(CLOSED_WINDOWS).drop("log_ts"),
        [(1, 10)] * 5,
    )


def test_connection_options_are_passed_separately_from_urls(run, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(
        cli,
        "start_spend_report",
        lambda *args, **options: calls.append((args[2], options)) or [],
    )
    # These are dummy test credentials.
    write_lines(tmp_path / "password", ["not=real"])
    connection_args = ["--jdbc-url", "jdbc:mysql://host/db", "--jdbc-user", "ann"]
    connection_args += [
        "--jdbc-password-file",
        tmp_path / "password",
        "--source-option",
        "kafka.client.id=a=b",
    ]
    run("spend-report", "kafka://host:1/topic", "report", "progress", *connection_args)
    ((report_sink, options),) = calls
    assert (report_sink.properties, options["kafka.client.id"]) == (
        {"user": "ann", "password": "not=real"},
        "a=b",
    )


def test_versions_command(spark, run):
    assert f"Spark {spark.version}, Java " in run("versions")[1]
