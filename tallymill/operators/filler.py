"""Encode, decode and audit filler-format lines (see ``functions.filler``), keyed by ``file_id`` and ``line_no``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import filler
from tallymill.functions.text import pieces

LINE_KEY = ("file_id", "line_no")


def encode_lines(lines: DataFrame, seed: int) -> DataFrame:
    """Encode ``line_text`` as ``stored_text``. Random draws depend only on the seed and the line key."""
    line_seed = F.xxhash64(F.lit(seed).cast("bigint"), *LINE_KEY)
    return (
        lines.select(
            *LINE_KEY,
            pieces(F.col("line_text")).alias("words"),
            line_seed.alias("line_seed"),
        )
        .withColumn(
            "run_ends",
            filler.generate_run_boundaries(F.size("words"), F.col("line_seed")),
        )
        .select(
            *LINE_KEY,
            F.size("words").cast("bigint").alias("word_count"),
            filler.insert_fillers(F.col("words"), F.col("run_ends")).alias(
                "stored_text"
            ),
        )
    )


def decode_lines(encoded_lines: DataFrame) -> DataFrame:
    """Replace ``stored_text`` with the decoded ``line_text`` and the number of fillers removed."""
    text = F.col("stored_text")
    decoded_cols = {
        "line_text": filler.strip_fillers(text),
        "filler_count": filler.count_fillers(text),
    }
    return encoded_lines.withColumns(decoded_cols).drop("stored_text")


def flag_roundtrip_mismatches(lines: DataFrame, decoded_lines: DataFrame) -> DataFrame:
    """Flag lines that fail to round-trip, ignoring trailing spaces, which the format never preserves."""
    actual = decoded_lines.select(*LINE_KEY, F.rtrim("line_text").alias("read_text"))
    is_lossless = F.col("read_text").eqNullSafe(F.rtrim("line_text"))
    return lines.join(actual, list(LINE_KEY), "left").select(
        *LINE_KEY, "read_text", is_lossless.alias("lossless")
    )


def audit_files(encoded_lines: DataFrame) -> DataFrame:
    """Count each file's lines with invalid marker counts and its filler overhead in bytes."""
    text = F.col("stored_text")
    lines = encoded_lines.select(
        "file_id", F.octet_length(text).alias("bytes"), pieces(text).alias("pieces")
    ).select(
        "file_id",
        "bytes",
        F.size("pieces").alias("piece_count"),
        filler.find_markers(F.col("pieces")).alias("markers"),
    )
    # Each filler takes three bytes in addition to its run of "e": a space, "g" and "k".
    marker_bytes = F.aggregate(
        "markers", F.lit(0), lambda acc, marker: acc + marker["run"] + 3
    )
    return lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(
            ~filler.has_valid_marker_counts(F.col("markers"), F.col("piece_count"))
        ).alias("irregular_lines"),
        F.sum(F.size("markers")).alias("marker_count"),
        F.sum(marker_bytes).alias("marker_bytes"),
        F.sum("bytes").alias("stored_bytes"),
    )
