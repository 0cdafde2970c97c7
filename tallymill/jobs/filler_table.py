"""Directory conversion to and from the filler format, and an append-only table stored in that format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.filler import LINE_KEY, encode_lines
from tallymill.sources import filler_files, text_files
from tallymill.sources.folders import Location, escape_glob
from tallymill.workspace import ScratchFolder


def encode_folder(
    spark: SparkSession, source: str, target: str, seed: int, compression: str = "none"
) -> None:
    """Write each non-empty text file under ``source`` to ``target`` in the filler format, preserving file names."""
    lines = text_files.read_numbered_lines(spark, source)
    keyed = lines.select(_relative_file_name(spark, source), "line_no", "line").toDF(
        *LINE_KEY, "line_text"
    )
    encoded = encode_lines(keyed, seed).select(*LINE_KEY, "stored_text")
    text_files.write_files(
        encoded.toDF("file_name", "line_no", "line"), target, compression
    )


def decode_folder(spark: SparkSession, source: str, target: str) -> None:
    """Decode the files written by ``encode_folder`` back to plain text."""
    lines = filler_files.read_filler_text(spark, source, numbered=True)
    keyed = lines.select(_relative_file_name(spark, source), "line_no", "line_text")
    text_files.write_files(keyed.toDF("file_name", "line_no", "line"), target)


class FillerTable:
    """A table of keyed filler files, partitioned by ``delivery_no``.

    Each partition is staged, renamed into place once complete, and then immutable. Appends are therefore
    atomic and idempotent: an interrupted append leaves no partial data, and a retry adds no duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def append_folder(self, path: str, delivery_no: int, seed: int = 0) -> bool:
        """Append plain text files that are named by their ids, such as ``17.txt``."""
        text_files.list_file_ids(self._spark, path)
        lines = text_files.read_numbered_lines(self._spark, path)
        keyed = lines.select(
            text_files.file_id(F.col("file_path")), "line_no", "line"
        ).toDF(*LINE_KEY, "line_text")
        return self.append_lines(keyed, delivery_no, seed)

    def append_lines(self, lines: DataFrame, delivery_no: int, seed: int = 0) -> bool:
        """Encode and append rows with ``file_id``, ``line_no`` and ``line_text`` columns."""
        return self.append_stored(encode_lines(lines, seed), delivery_no)

    def append_stored(self, lines: DataFrame, delivery_no: int) -> bool:
        """Append lines whose ``stored_text`` is already encoded. Returns False if the delivery already exists."""
        partition_dir = self._root / f"delivery_no={delivery_no:d}"
        if partition_dir.exists():
            return False
        with ScratchFolder(self._root, "_draft") as staging_dir:
            # If a concurrent append commits first, Hadoop nests this directory in that partition, hidden by its "_".
            text_files.write_delimited(
                lines, f"{staging_dir.path}/_lines", [*LINE_KEY, "stored_text"]
            )
            (staging_dir / "_lines").move_to(partition_dir)
        return True

    def read(self) -> DataFrame:
        """Return every line's ``delivery_no``, ``file_id``, ``line_no``, ``line_text`` and ``filler_count``."""
        delivery_no = F.regexp_extract(
            F.input_file_name(), r"/delivery_no=(-?\d+)/[^/]+$", 1
        ).cast("int")
        lines = filler_files.read_keyed_filler_text(
            self._spark, escape_glob(self._root.path)
        )
        return lines.select(delivery_no.alias("delivery_no"), "*")


def _relative_file_name(spark: SparkSession, base_path: str) -> Column:
    """Return ``file_path`` relative to ``base_path`` (or to its parent, if a file), without the codec suffix."""
    root = Location(spark, base_path)
    if root.file_system.isFile(root.hadoop_path):
        root = root.parent
    decoded = F.url_decode(
        F.replace(
            F.regexp_replace("file_path", r"^[^/]*(//[^/]*)?", ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    relative_path = F.substr(
        decoded, F.lit(len(root.hadoop_path.toUri().getPath().rstrip("/")) + 2)
    )
    return F.regexp_replace(relative_path, r"\.(gz|bz2|deflate|lz4|snappy|zst)$", "")
