"""Read and write directories of plain or compressed UTF-8 text files."""

import posixpath
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.errors import InvalidInputError
from tallymill.functions.numbers import parse_long
from tallymill.functions.paths import base_name
from tallymill.operators.joins import skew_join
from tallymill.sizing import measured
from tallymill.sources.file_tree import TreeRoot, list_data_files
from tallymill.sources.folders import Location
from tallymill.tasks import map_rows
from tallymill.workspace import materialize

# Codecs supported by both Python tasks and Spark's reader, mapped to the file suffix used to detect them.
CODEC_SUFFIXES = {"none": "", "gzip": ".gz", "bzip2": ".bz2"}

_BYTE_ORDER_MARK = "\ufeff"
_LINES_PER_WRITE = 1000


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every ``line`` under ``path``, with its ``file_path``."""
    return _scan(spark, path).select("file_path", "line")


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read ``file_path``, ``line_no`` (1-based) and ``line``.

    Large files are still read in parallel blocks: lines are numbered within each block, and
    the block offsets are computed from just one row per block.
    """
    lines = materialize(
        _scan(spark, path).withColumn("read_order", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("block")
    lines_before = F.sum("lines").over(cumulative_window) - F.col("lines")
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.min("read_order").alias("first_read"))
        .select(
            "file_path",
            "block",
            (lines_before + 1 - F.col("first_read")).alias("shift"),
        )
    )
    return skew_join(lines, measured(block_offsets), ["file_path", "block"]).select(
        "file_path", (F.col("read_order") + F.col("shift")).alias("line_no"), "line"
    )


def file_id(file_path: Column) -> Column:
    """Parse the ID from a file name such as ``17.txt`` or ``17.txt.gz``. A non-numeric name fails the job."""
    parsed_id = parse_long(F.substring_index(base_name(file_path), ".", 1))
    return F.coalesce(
        parsed_id,
        F.raise_error(F.concat(F.lit("File is not named by a number: "), file_path)),
    )


def list_file_ids(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_id`` of every file under ``path``, including empty files. Raise on duplicate IDs."""
    files = list_data_files(spark, path).select(
        "file_path", file_id(F.col("file_path")).alias("file_id")
    )
    paths_by_id = files.groupBy("file_id").agg(
        F.min("file_path").alias("one"), F.max("file_path").alias("other")
    )
    if duplicate := paths_by_id.filter("one <> other").first():
        raise InvalidInputError(
            f"{duplicate.one} and {duplicate.other} both have the file id {duplicate.file_id}."
        )
    return files.select("file_id")


def write_files(lines: DataFrame, path: str, compression: str = "none") -> None:
    """Write each ``line`` to its ``file_name`` in a new directory, ordered by ``line_no``.

    Each file is streamed by a single task.
    """
    output_dir = Location(lines.sparkSession, path)
    suffix = CODEC_SUFFIXES[compression]
    if output_dir.exists():
        raise FileExistsError(f"The output folder already exists: {path}")
    root = TreeRoot.at(output_dir)
    output_dir.make_folder()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tree = root.open()
        for name, file_rows in groupby(rows, itemgetter(0)):
            tree.make_directory(posixpath.dirname(tree.path(name)))
            chunks = iter(
                lambda row_iter=file_rows: "".join(
                    f"{line}\n" for _, line in islice(row_iter, _LINES_PER_WRITE)
                ),
                "",
            )
            with tree.file_system.open_output_stream(
                tree.path(name + suffix), "detect" if suffix else None
            ) as stream:
                for i, chunk in enumerate(chunks):
                    # Readers strip one leading BOM, so add an extra one if the text itself starts with a BOM.
                    needs_extra_bom = i == 0 and chunk.startswith(_BYTE_ORDER_MARK)
                    stream.write((_BYTE_ORDER_MARK * needs_extra_bom + chunk).encode())
            yield (name,)

    sorted_lines = (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
    )
    map_rows(sorted_lines, write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    *,
    single_file: bool = False,
    compression: str = "none",
) -> None:
    """Write non-null ``columns`` as unquoted, tab-separated lines to a directory that must not exist yet.

    Sort order is preserved when the files are read in name order. ``single_file`` writes everything
    in one task, so it is only suitable for small results.
    """
    lines = df.select(F.concat_ws("\t", *columns))
    if single_file:
        lines.coalesce(1).write.option("maxRecordsPerFile", 0).text(
            path, compression=compression
        )
    else:
        lines.write.text(path, compression=compression)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read tab-separated files written by ``write_delimited``. The last column may contain tabs."""
    columns = StructType.fromDDL(schema)
    split_df = spark.read.text(path).select(
        F.split("value", "\t", len(columns)).alias("fields")
    )
    return split_df.select(
        *(
            F.col("fields")[i].cast(column.dataType).alias(column.name)
            for i, column in enumerate(columns)
        )
    )


def _scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
