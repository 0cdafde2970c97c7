"""Append a stream to a managed catalog table, with periodic small-file compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.paths import parent_path
from tallymill.functions.sql_text import quote_identifier
from tallymill.jobs.table_compaction import compact_table
from tallymill.operators.upsert import conform_to_schema
from tallymill.plans.packing import TARGET_FILE_BYTES
from tallymill.sources.file_tree import list_data_files, move_entries
from tallymill.sources.folders import Location
from tallymill.sources.store import Batch
from tallymill.sources.table_files import FileTable
from tallymill.streaming.batches import start_foreach_batch
from tallymill.workspace import ScratchFolder


def start_compacting_append(
    stream: DataFrame,
    table: str,
    checkpoint_path: str,
    interval: str | None = None,
    *,
    compact_every: int = 10,
    target_bytes: int = TARGET_FILE_BYTES,
) -> StreamingQuery:
    """Append each batch to ``table`` exactly once, and compact after every ``compact_every`` batches.

    Compaction runs between batches, when the stream isn't writing, and skips the partitions that
    have nothing to merge. The stream must be the table's only writer.
    """
    spark = stream.sparkSession

    def append_and_compact(batch_df: DataFrame, batch: Batch) -> None:
        append_idempotently(spark, batch_df, table, batch)
        if (batch.number + 1) % compact_every == 0:
            compact_table(spark, table, target_bytes=target_bytes)

    return start_foreach_batch(stream, append_and_compact, checkpoint_path, interval)


def append_idempotently(
    spark: SparkSession, df: DataFrame, table: str, batch: Batch
) -> None:
    """Append ``df`` to a Parquet or ORC table, unless ``batch`` has already been appended.

    The batch is staged in a directory next to the table, which is renamed to its final name only once
    the write completes. Its files are then moved into the table. A replay finds the staging directory and
    moves any remaining files, so it creates no duplicates even if the moved files have since been compacted.
    """
    target = FileTable(spark, table)
    info = target.info
    if info.provider not in ("parquet", "orc") or info.is_bucketed:
        raise ValueError(f"{table} is not an unbucketed Parquet or ORC table.")
    root = Location(spark, info.location)
    staging_dir = root.parent / f"_appends/{batch.writer}/{batch.number}"
    if not staging_dir.exists():
        conformed_df = conform_to_schema(df, spark.table(table).schema).hint(
            "rebalance", *map(quote_identifier, info.partition_columns)
        )
        with ScratchFolder(staging_dir.parent, "_draft") as temp_dir:
            conformed_df.write.save(
                f"{temp_dir.path}/rows",
                info.provider,
                partitionBy=list(info.partition_columns),
            )
            (temp_dir / "rows").move_to(staging_dir)

    rel_path = F.substr("file_path", F.lit(len(staging_dir.path) + 2))
    staged_files = list_data_files(spark, staging_dir.path).select(
        rel_path.alias("rel_path")
    )
    target.register_partitions(
        staged_files.agg(F.collect_set(parent_path(F.col("rel_path")))).first()[0]
    )
    move_entries(staged_files, staging_dir, root)
    spark.catalog.refreshTable(table)
