"""Read and write text files in the filler format.

Plain files contain only the encoded lines. In *keyed* files each line starts with its file id and
line number, each followed by a tab, so lines stay identifiable however Spark partitions them.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.filler import LINE_KEY, decode_lines, encode_lines
from tallymill.sources import text_files


def read_filler_text(
    spark: SparkSession, path: str, *, numbered: bool = False
) -> DataFrame:
    """Read plain files as ``file_path``, ``line_text`` and ``filler_count``, plus ``line_no`` if ``numbered``."""
    read_fn = text_files.read_numbered_lines if numbered else text_files.read_lines
    return decode_lines(read_fn(spark, path).withColumnRenamed("line", "stored_text"))


def read_keyed_filler_text(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed files as ``file_id``, ``line_no``, ``line_text`` and ``filler_count``."""
    return decode_lines(
        text_files.read_delimited(
            spark, path, "file_id bigint, line_no bigint, stored_text string"
        )
    )


def create_filler_view(
    spark: SparkSession, view_name: str, path: str, *, keyed: bool = False
) -> None:
    """Register a directory's decoded lines as the temporary view ``view_name``."""
    read_fn = read_keyed_filler_text if keyed else read_filler_text
    read_fn(spark, path).createOrReplaceTempView(view_name)


def write_filler_text(
    lines_df: DataFrame,
    path: str,
    seed: int,
    *,
    keyed: bool = False,
    compression: str = "none"
) -> None:
    """Write ``line_text`` to a new directory in the filler format. Plain files preserve line order."""
    if keyed:
        encoded_df = encode_lines(lines_df, seed)
        columns = [*LINE_KEY, "stored_text"]
    else:
        encoded_df = encode_lines(lines_df.orderBy(*LINE_KEY), seed)
        columns = ["stored_text"]
    text_files.write_delimited(encoded_df, path, columns, compression=compression)
