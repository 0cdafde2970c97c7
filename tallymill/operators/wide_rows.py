"""Conversions between cells, wide rows (one qualifier-to-value map per column family) and JSON."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.json_text import with_json_array_elements
from tallymill.operators.cells import CELL_KEY
from tallymill.operators.joins import skew_join
from tallymill.sizing import measured
from tallymill.tasks import map_rows


def to_wide_rows(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """Aggregate cells into one row per ``row_key``, with its ``cell_count`` and a map per family."""
    return cells.groupBy("row_key").agg(*_family_map_aggregates(families))


def to_chunked_wide_rows(
    cells: DataFrame, families: Sequence[str], cells_per_chunk: int
) -> DataFrame:
    """Aggregate cells like ``to_wide_rows``, splitting rows that are too wide for one task.

    Each oversized row is split by qualifier hash into ``part_count`` chunks of about ``cells_per_chunk``
    cells, identified by ``part_no``.
    """
    cells = measured(cells.select(*CELL_KEY, "cell_value"))
    oversized_rows = (
        cells.groupBy("row_key")
        .agg(F.ceil(F.count("*") / cells_per_chunk).cast("int").alias("part_count"))
        .filter(F.col("part_count") > 1)
    )
    return (
        skew_join(cells, measured(oversized_rows), ["row_key"], "left")
        .fillna(1, ["part_count"])
        .groupBy(
            "row_key",
            F.pmod(F.hash("qualifier"), "part_count").alias("part_no"),
            "part_count",
        )
        .agg(*_family_map_aggregates(families))
    )


def to_json_records(wide_rows: DataFrame, families: Sequence[str]) -> DataFrame:
    """Serialize each wide row as one JSON record in the upload format."""
    record = F.to_json(F.struct(F.col("row_key").alias("name"), *families))
    return wide_rows.select("row_key", "cell_count", record.alias("json_text"))


def batch_json_arrays(records: DataFrame, max_bytes: int) -> DataFrame:
    """Batch records into JSON arrays of at most ``max_bytes``, without a shuffle.

    A record that exceeds the limit gets its own array.
    """

    def batch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        batch, batch_bytes = [], 1
        for json_text, record_bytes in rows:
            if batch and batch_bytes + record_bytes + 1 > max_bytes:
                yield (f"[{','.join(batch)}]",)
                batch, batch_bytes = [], 1
            batch.append(json_text)
            batch_bytes += record_bytes + 1
        if batch:
            yield (f"[{','.join(batch)}]",)

    return map_rows(
        records.select("json_text", F.octet_length("json_text")),
        batch_partition,
        "payload string",
        batch_rows=16,
    )


def json_arrays_to_cells(lines: DataFrame, families: Sequence[str]) -> DataFrame:
    """Parse each ``line`` produced by ``batch_json_arrays`` back into cells.

    A malformed line raises an error that includes its ``file_path``.
    """
    required_fields = ["name", *families]
    schema = ", ".join(
        ["name string", *(f"`{family}` map<string, string>" for family in families)]
    )
    decode_error = F.raise_error(
        F.concat(F.lit("Cannot decode the backup file "), "file_path")
    )
    record = F.col("record")
    is_valid = F.size(F.json_object_keys("text")) == len(required_fields)
    for field in required_fields:
        is_valid &= record[field].isNotNull()
    by_family = F.create_map(
        *(part for family in families for part in (F.lit(family), record[family]))
    )
    return (
        with_json_array_elements(lines, "line", "texts")
        .select("file_path", F.explode(F.coalesce("texts", decode_error)).alias("text"))
        .withColumn("record", F.from_json("text", schema))
        .select(
            record["name"],
            F.explode(F.when(is_valid, by_family).otherwise(decode_error)),
        )
        .toDF("row_key", "col_family", "members")
        .select(
            "row_key",
            "col_family",
            F.explode("members").alias("qualifier", "cell_value"),
        )
    )


def _family_map_aggregates(families: Sequence[str]) -> Iterator[Column]:
    yield F.count("*").alias("cell_count")
    for family in families:
        entries = F.collect_list(
            F.when(F.col("col_family") == family, F.struct("qualifier", "cell_value"))
        )
        yield F.map_from_entries(F.sort_array(entries)).alias(family)
