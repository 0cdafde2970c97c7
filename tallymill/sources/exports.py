"""Export query results to plain directories."""

import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.sources.folders import Location

# Lossless RFC 4180 CSV. Nulls are written as empty fields and empty strings as a pair of quotes.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_directory(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    *,
    overwrite: bool = False,
) -> None:
    """Write ``df`` to a new directory, or replace a previous export if ``overwrite`` is set."""
    if not path or not path.strip():
        raise ValueError("An export needs a path.")
    if overwrite:
        _require_safe_overwrite(df, Location(df.sparkSession, path))
    defaults = _LOSSLESS_CSV_OPTIONS if file_format == "csv" else {}
    df.write.save(
        path,
        file_format,
        "overwrite" if overwrite else "errorifexists",
        **{**defaults, **(options or {})},
    )


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a directory written by ``export_directory`` with the same format and options."""
    # Spark parses even quoted strings equal to nullValue as null, so use a sentinel that matches no data.
    defaults = (
        {**_LOSSLESS_CSV_OPTIONS, "nullValue": uuid.uuid4().hex}
        if file_format == "csv"
        else {}
    )
    return spark.read.load(path, file_format, schema, **{**defaults, **(options or {})})


def write_distributed_by(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a new Parquet directory, colocating all rows with the same ``keys`` in one file.

    Adaptive query execution chooses the file count from the data size. Splitting a hot key would
    break colocation, so its task streams the rows to disk without sorting or buffering.
    """
    df.repartition(*keys).write.option("maxRecordsPerFile", 0).parquet(path)


def _require_safe_overwrite(df: DataFrame, target: Location) -> None:
    """Raise if ``target`` contains non-export files (e.g. a mistyped path) or input files of ``df``."""
    if not target.exists():
        return
    for name in target.visible_names():
        if not re.fullmatch(r"part-\d+-[0-9a-f-]{36}[.-]c\d+\..+", name):
            raise FileExistsError(
                f"{target.path} is not an earlier export: it holds {name}."
            )
    # Spark clears the directory before it reads, so overwriting an input would lose the data.
    target_uri = urlsplit(target.hadoop_path.toUri().toString())
    for input_uri in map(urlsplit, df.inputFiles()):
        if input_uri[:2] == target_uri[:2] and f"{input_uri.path}/".startswith(
            target_uri.path.rstrip("/") + "/"
        ):
            raise ValueError(
                f"The export would overwrite its own input in {target.path}."
            )
