"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import __version__
from tallymill.jobs import filler_table, traffic, tree_copy
from tallymill.jobs.cell_table import CellTable, export_json
from tallymill.jobs.table_compaction import compact_table
from tallymill.jobs.text_index import TextIndex
from tallymill.operators.lookup import look_up_names
from tallymill.session import build_session
from tallymill.sources import text_files
from tallymill.sources.jdbc import JdbcTable
from tallymill.sources.store import Store
from tallymill.streaming.batches import await_all
from tallymill.streaming.spend import start_spend_report

Command = Callable[[SparkSession, argparse.Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. The exit status is 1 if the job was rejected or found failures or differences."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return int(args.run(build_session(f"tallymill {args.command}"), args) is False)


def _run_traffic_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Total each phone's bytes from a folder of logs into a sorted text report."""
    dropped_count = traffic.write_totals_report(
        spark,
        args.logs,
        args.report,
        strict=not args.permissive,
        single_file=args.single_file,
    )
    print(f"{dropped_count} invalid lines dropped")


def _run_merge_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new files in a folder of logs to stored per-phone totals."""
    print(f"{traffic.merge_new_logs(args.logs, Store(spark, args.store))} files merged")


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add student names to a Parquet table of requests."""
    look_up_names(
        spark.read.parquet(args.requests), spark.read.parquet(args.directory)
    ).write.parquet(args.answers)


def _run_load_students(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a Parquet table of JSON uploads into a cell table, creating it if need be."""
    CellTable.create_if_absent(spark, args.table).load_uploads(
        spark.read.parquet(args.uploads), strict=args.strict
    )


def _run_apply_mutations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet table of puts and row deletes to a cell table, creating it if need be."""
    CellTable.create_if_absent(spark, args.table).apply(
        spark.read.parquet(args.mutations), strict=args.strict
    )


def _run_scan_cells(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all cells of a cell table to Parquet, in key order."""
    CellTable(spark, args.table).scan().write.parquet(args.output)


def _run_get_cell(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Print the value of one cell."""
    cell = (
        CellTable(spark, args.table).get(args.row, args.family, args.qualifier).first()
    )
    if cell is not None:
        print(cell.cell_value)
    return cell is not None


def _run_backup_cells(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all cells of a cell table to a folder of JSON records."""
    table = CellTable(spark, args.table)
    export_json(
        table.cells(), table.families, args.backup, cells_per_part=args.cells_per_record
    )


def _run_restore_cells(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put every cell of a backup into a cell table, creating it if need be."""
    CellTable.create_if_absent(spark, args.table).restore(args.backup)


def _run_filler_write(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder of plain text to the filler format, file by file."""
    filler_table.encode_folder(
        spark, args.input, args.output, args.seed, args.compression
    )


def _run_filler_read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder in the filler format to plain text, file by file."""
    filler_table.decode_folder(spark, args.input, args.output)


def _run_filler_append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder of files named like 17.txt to a table in the filler format, once."""
    appended = filler_table.FillerTable(spark, args.table).append_folder(
        args.input, args.delivery, args.seed
    )
    print(f"delivery {args.delivery} {'appended' if appended else 'was there already'}")


def _run_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a folder of files named like 17.txt to an inverted index."""
    print(
        f"revision {TextIndex(spark, args.index).add_folder(args.texts, positions=args.positions)}"
    )


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the results of searches in an inverted index to Parquet."""
    index = TextIndex(spark, args.index)
    search_fns = {
        "all-words": index.search_all_words,
        "ranked": index.search_ranked,
        "phrase": index.search_phrases,
    }
    search_fns[args.mode](dict(enumerate(args.searches, start=1))).write.parquet(
        args.output
    )


def _run_copy(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy a directory tree or a file."""
    entries = tree_copy.copy_tree(
        spark,
        args.source,
        args.target,
        args.max_concurrency,
        ignore_failures=args.ignore_failures,
    )
    return _report_findings(
        entries.dropna(subset="error").select("rel_path", "error"),
        "failures",
        args.details,
    )


def _run_diff(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Find the paths at which two trees differ."""
    differences = tree_copy.compare_trees(
        spark, args.source, args.target, args.max_concurrency
    )
    return _report_findings(differences, "differences", args.details)


def _run_mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a tree equal to another, keeping what it loses in a backup folder."""
    outcomes = tree_copy.mirror_tree(
        spark, args.source, args.target, args.backup, args.max_concurrency
    )
    outcomes.groupBy("outcome").agg(
        F.count("*").alias("paths"), F.sum("bytes_copied").alias("bytes")
    ).show()


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge the small files of a managed table."""
    spec = {
        column: value or None
        for column, _, value in (entry.partition("=") for entry in args.partition)
    }
    result = compact_table(
        spark, args.table, spec, args.files, later_writes=args.later_writes
    )
    print(f"{result.message} Files: {result.files_before} -> {result.files_after}")
    return result.status in ("compacted", "unchanged")


def _run_spend_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a report of average spend per sliding window from a folder or kafka://broker:port/topic."""
    queries = start_spend_report(
        spark,
        args.source,
        _build_jdbc_table(args) if args.jdbc_url else Store(spark, args.report),
        args.progress,
        args.interval,
        strict=args.strict,
        archive=spark.read.parquet(args.archive) if args.archive else None,
        **dict(args.source_option),
    )
    await_all(queries)


def _build_jdbc_table(args: argparse.Namespace) -> JdbcTable:
    password = (
        args.jdbc_password_file.read_text().rstrip("\r\n")
        if args.jdbc_password_file
        else None
    )
    options = {"driver": args.jdbc_driver, "user": args.jdbc_user, "password": password}
    return JdbcTable(
        args.jdbc_url,
        args.report,
        {key: value for key, value in options.items() if value is not None},
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _print_versions(spark: SparkSession, _args: argparse.Namespace) -> None:
    """Print the versions of this library, Spark and Java."""
    java_version = spark.sql(
        "SELECT java_method('java.lang.System', 'getProperty', 'java.version')"
    ).first()[0]
    print(f"tallymill {__version__}, Spark {spark.version}, Java {java_version}")


def _report_findings(findings: DataFrame, label: str, details_path: str | None) -> bool:
    count = findings.count()
    print(f"{count} {label}")
    if details_path:
        findings.write.json(details_path)
    elif count:
        findings.show(truncate=False)
    return count == 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run a tallymill job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in positional_args:
            command.add_argument(argument)
        return command

    totals = add_command("traffic-totals", _run_traffic_totals, "logs", "report")
    totals.add_argument(
        "--permissive",
        action="store_true",
        help="drop and count invalid lines instead of failing",
    )
    totals.add_argument(
        "--single-file", action="store_true", help="write the report as one file"
    )
    add_command("merge-logs", _run_merge_logs, "logs", "store")

    add_command("look-up", _run_lookup, "requests", "directory", "answers")
    load = add_command("load-students", _run_load_students, "uploads", "table")
    apply = add_command("apply-mutations", _run_apply_mutations, "mutations", "table")
    add_command("scan-cells", _run_scan_cells, "table", "output")
    add_command("get-cell", _run_get_cell, "table", "row", "family", "qualifier")
    backup = add_command("backup-cells", _run_backup_cells, "table", "backup")
    backup.add_argument(
        "--cells-per-record", type=int, help="split wider rows into several records"
    )
    add_command("restore-cells", _run_restore_cells, "backup", "table")

    write = add_command("filler-write", _run_filler_write, "input", "output")
    write.add_argument(
        "--compression", choices=text_files.CODEC_SUFFIXES, default="none"
    )
    add_command("filler-read", _run_filler_read, "input", "output")
    append = add_command("filler-append", _run_filler_append, "input", "table")
    append.add_argument("delivery", type=int)

    index = add_command("index", _run_index, "texts", "index")
    index.add_argument(
        "--positions",
        action="store_true",
        help="keep word positions, for phrase searches",
    )
    search = add_command("search", _run_search, "index", "output")
    search.add_argument("searches", nargs="+")
    search.add_argument(
        "--mode", choices=["all-words", "ranked", "phrase"], default="all-words"
    )

    copy = add_command("copy", _run_copy, "source", "target")
    copy.add_argument(
        "-i",
        "--ignore-failures",
        action="store_true",
        help="go on after entries that fail",
    )
    diff = add_command("diff", _run_diff, "source", "target")
    mirror = add_command("mirror", _run_mirror, "source", "target", "backup")

    compact = add_command("compact", _run_compact, "table")
    compact.add_argument(
        "--partition", action="append", default=[], metavar="COLUMN[=VALUE]"
    )
    compact.add_argument(
        "--files",
        type=int,
        help="the number of files wanted (default: about 128 MiB each)",
    )
    compact.add_argument(
        "--later-writes",
        choices=["appended", "overwritten"],
        help="settle a run that is in doubt",
    )

    spend = add_command(
        "spend-report", _run_spend_report, "source", "report", "progress"
    )
    spend.add_argument(
        "--jdbc-url",
        help="take the report for a table in this database instead of a folder",
    )
    spend.add_argument(
        "--jdbc-driver",
        help="the class that connects to the database, if its URL doesn't tell",
    )
    spend.add_argument("--jdbc-user")
    spend.add_argument("--jdbc-password-file", type=Path)
    spend.add_argument(
        "--source-option",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KEY=VALUE",
    )
    spend.add_argument(
        "--archive",
        help="a Parquet table of earlier transactions to begin the report with",
    )
    spend.add_argument(
        "--interval", help="keep running, with a batch this often, such as '10 seconds'"
    )

    add_command("versions", _print_versions)

    for command in (load, apply, spend):
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail on invalid input instead of setting it aside",
        )
    for command in (write, append):
        command.add_argument(
            "--seed",
            type=int,
            default=0,
            help="the same seed and input give the same text",
        )
    for command in (copy, diff, mirror):
        command.add_argument(
            "-m",
            "--max-concurrency",
            type=int,
            default=1,
            help="tasks that read files at once",
        )
    for command in (copy, diff):
        command.add_argument(
            "--details", metavar="FOLDER", help="write every finding here as JSON"
        )
    return parser
