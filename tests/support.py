"""Helpers shared by the tests."""

import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallymill.session import create_local_df
from tallymill.sources.datasets import SCHEMAS

# Disable small-data optimizations so that tests exercise the query plans used for large datasets.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-operation."""


def stop(*_args: object, **_kwargs: object) -> None:
    raise SimulatedCrash


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


def remove_last_batch_commit(checkpoint_dir: Path) -> None:
    """Simulate a stream crashing after writing its last batch but before committing it to the checkpoint."""
    last_commit = max(
        (
            path
            for path in (checkpoint_dir / "commits").iterdir()
            if path.name.isdigit()
        ),
        key=lambda p: int(p.name),
    )
    for path in list(last_commit.parent.iterdir()):
        if path.name.lstrip(".").partition(".")[0] == last_commit.name:
            path.unlink()


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_dataset(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


@cache
def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls, comparing floating-point values last."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual_rows = sort_rows(actual_df.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual_df.dtypes]
    assert columns == list(zip(expected.columns, map(str, expected.types))), (
        columns,
        expected.types,
    )
    assert_rows_equal(actual_df, expected.fetchall())


def assert_quantile(estimate: int, values: list[int], quantile: float) -> None:
    """Assert that a quantile estimate is one of the values and has a rank error of at most one percent."""
    assert estimate in values
    assert sum(value < estimate for value in values) / len(values) <= quantile + 0.01
    assert sum(value <= estimate for value in values) / len(values) >= quantile - 0.01


def write_tree(root: Path, entries: Mapping[str, bytes | None]) -> str:
    """Create a directory tree from a mapping of relative paths to file contents; None denotes a directory."""
    root.mkdir(parents=True, exist_ok=True)
    for rel_path, content in entries.items():
        path = root / rel_path
        (path if content is None else path.parent).mkdir(parents=True, exist_ok=True)
        if content is not None:
            path.write_bytes(content)
    return str(root)


def read_tree(root: Path | str) -> dict[str, bytes | None]:
    root = Path(str(root).removeprefix("file:"))
    return {
        str(path.relative_to(root)): None if path.is_dir() else path.read_bytes()
        for path in root.rglob("*")
    }


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
