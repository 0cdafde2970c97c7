"""Compact the small files of a managed catalog table in place.

Partitions are processed in batches of bounded size. For each batch:

1. Each planned file group is written as one file to a shadow table with the same format as the original.
2. The shadow table is read back and verified against the row count and checksum observed during the write.
3. Each partition is swapped through the catalog (see ``sources.table_twin``), unless its files have
   changed since they were listed.

This costs two reads, one shuffle and one write. Compacting an unpartitioned table into a few files needs
no shuffle, as each group's task reads its own files. Other jobs may write to the table before, between and
after swaps, even after an interrupted run. During the few metadata calls of a swap, the partition must not
be written to, and reads may fail or return incomplete results. Only one compaction may run per table at a
time. For tables that are never idle, see ``jobs.online_compaction``.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType, VariantType

from tallymill.errors import VerificationError
from tallymill.functions.numbers import wide_sum
from tallymill.functions.sql_text import quote_identifier
from tallymill.operators.joins import skew_join
from tallymill.plans import compaction as plans
from tallymill.plans.packing import TARGET_FILE_BYTES, group_by_size
from tallymill.session import create_local_df, override_conf
from tallymill.sources.folders import Location
from tallymill.sources.table_files import FileTable, PartitionSpec, split_scan_by_file
from tallymill.sources.table_twin import SubsequentWriteMode, ShadowTable
from tallymill.workspace import materialize

_log = logging.getLogger(__name__)

# This many file names take tens of megabytes, small enough to broadcast the file-to-group mapping.
MAX_FILES_PER_BATCH = 200_000
MAX_BYTES_PER_BATCH = 1 << 40
_MAX_PARTITIONS_PER_BATCH = 1000
# Planning a scan traverses the table's full file listing, so limit how many groups get their own scan.
_SCANS_PER_STEP = 100

_STATUS_MESSAGES = {
    "compacted": "The selected files were merged.",
    "unchanged": "The selected files need no merging.",
    "external": "Only managed tables can be compacted.",
    "bucketed": "The files of a bucketed table are fixed by its buckets.",
    "no_files": "No data file is selected.",
    "too_few_files": "More files were asked for than are selected.",
    "too_many_partitions": "Fewer files were asked for than partitions are selected.",
    "busy": "Some partitions changed while they were rewritten, and were left as they are.",
    "in_doubt": (
        "An earlier run stopped in the middle of a switch, and that partition has been written to since. "
        "Say whether it was appended to or overwritten."
    ),
}

# Each group must produce one file, and corrupt or missing files must not be skipped.
_REWRITE_CONF = {
    "spark.sql.files.maxRecordsPerFile": "0",
    # Otherwise a union of single-partition DataFrames runs as a single task.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.files.ignoreCorruptFiles": "false",
    "spark.sql.files.ignoreMissingFiles": "false",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}
_REQUEST_SCHEMA = "table_id int, table_type string, file_num bigint, file_count bigint, dir_count bigint"


@dataclass(frozen=True)
class CompactionResult:
    """The compaction status and the number of selected data files before and after."""

    status: str
    files_before: int = 0
    files_after: int = 0

    @property
    def message(self) -> str:
        return _STATUS_MESSAGES[self.status]


def compact_table(
    spark: SparkSession,
    name: str,
    partition_spec: PartitionSpec | None = None,
    file_num: int | None = None,
    *,
    target_bytes: int = TARGET_FILE_BYTES,
    step_bytes: int = MAX_BYTES_PER_BATCH,
    merge_schemas: bool = True,
    later_writes: SubsequentWriteMode | None = None,
    on_switch: Callable[[str], None] | None = None,
) -> CompactionResult:
    """Merge whole files within their partitions, targeting ``file_num`` files if set, otherwise ``target_bytes``.

    ``partition_spec`` selects the partitions to compact; a value of None matches any value.
    Partitions with nothing to merge are skipped. The rest are replaced in batches of about
    ``step_bytes``, which bounds temporary storage. An unsatisfiable request changes nothing and returns a
    status explaining why; pass ``later_writes`` to resolve ``in_doubt``. With ``merge_schemas``, top-level
    columns present in only some files are added to the table first. ``on_switch`` is called with the
    relative path of each swapped partition.
    """
    if file_num is not None and file_num < 0:
        raise ValueError("file_num must not be negative.")
    if not ShadowTable(spark, name).settle(later_writes):
        return CompactionResult("in_doubt")
    table = FileTable(spark, name)
    if table.info.table_type != "MANAGED":
        return CompactionResult("external")
    if table.info.is_bucketed:
        return CompactionResult("bucketed")

    files_df = table.files(partition_spec).withColumn("table_id", F.lit(0))
    files_before, partition_count = files_df.agg(
        F.count("*"), F.count_distinct("relative_path")
    ).first()
    request_df = create_local_df(
        spark,
        [(0, table.info.table_type, file_num, files_before, partition_count)],
        _REQUEST_SCHEMA,
    )
    status = request_df.select(plans.request_status()).first()[0]
    if status not in ("by_size", "by_count"):
        return CompactionResult(status, files_before, files_before)
    plan = materialize(
        plans.group_by_count(request_df, files_df)
        if file_num
        else group_by_size(files_df, target_bytes)
    )

    compactable_df = (
        plan.groupBy("relative_path", "partition_key")
        .agg(
            F.collect_list("file_name").alias("files"),
            F.sum("file_size").alias("bytes"),
            (F.max("group_no") + 1).alias("groups"),
        )
        .filter(F.col("groups") < F.size("files"))
    )
    files_after, has_conflict = files_before, False
    for batch in _batch_partitions(compactable_df.toLocalIterator(), step_bytes):
        _log.info("Compacting %d partitions of %s", len(batch), name)
        if merge_schemas:
            table.adopt_file_columns([partition.relative_path for partition in batch])
        shadow = _rewritten(table, plan, batch)
        shadow_root = shadow.root()
        for partition in batch:
            if shadow.switch(
                table, shadow_root, partition.relative_path, partition.files
            ):
                files_after -= len(partition.files) - partition.groups
                if on_switch:
                    on_switch(partition.relative_path)
            else:
                has_conflict = True
        shadow.drop()
    return CompactionResult(
        (
            "busy"
            if has_conflict
            else "compacted" if files_after < files_before else "unchanged"
        ),
        files_before,
        files_after,
    )


def _batch_partitions(
    partitions: Iterable[Row], step_bytes: int
) -> Iterator[list[Row]]:
    """Batch partitions within the file, byte and partition limits. An oversized partition gets its own batch."""
    batch, file_count, batch_bytes = [], 0, 0
    for partition in partitions:
        file_count = file_count + len(partition.files)
        batch_bytes = batch_bytes + partition.bytes
        if batch and (
            file_count > MAX_FILES_PER_BATCH
            or batch_bytes > step_bytes
            or len(batch) == _MAX_PARTITIONS_PER_BATCH
        ):
            yield batch
            batch = []
            file_count = len(partition.files)
            batch_bytes = partition.bytes
        batch.append(partition)
    if batch:
        yield batch


def _rewritten(table: FileTable, plan: DataFrame, partitions: list[Row]) -> ShadowTable:
    """Write the partitions' file groups to a new shadow table and verify its row count and checksum."""
    spark = table.spark
    shadow = ShadowTable(table.spark, table.name)
    observation = Observation()
    schema = spark.table(table.name).schema
    shadow.create()
    try:
        with override_conf(spark, _REWRITE_CONF):
            # Observe after the shuffle so that upstream task retries don't double-count rows.
            unmatched_count = F.count_if(F.col("_task").isNull()).alias("strays")
            observed_df = _in_groups(table, plan, partitions).observe(
                observation, *_count_and_checksum(schema), unmatched_count
            )
            observed_df.drop("_task").write.insertInto(shadow.name)
        if observation.get != {
            **spark.table(shadow.name)
            .agg(*_count_and_checksum(schema))
            .first()
            .asDict(),
            "strays": 0,
        }:
            raise VerificationError(
                f"The rewritten rows aren't those listed in {table.name}, which keeps its files."
            )
    except BaseException:
        shadow.drop()
        raise
    return shadow


def _in_groups(table: FileTable, plan: DataFrame, partitions: list[Row]) -> DataFrame:
    """Partition rows into one ``_task`` per file group. ``_task`` is null for rows from unlisted files."""
    *task_offsets, task_count = accumulate(
        (partition.groups for partition in partitions), initial=0
    )
    if (
        not table.info.partition_columns
        and task_count <= _SCANS_PER_STEP
        and table.can_split_by_file()
    ):
        return _read_file_groups(table, plan, partitions[0])
    partition_paths = (partition.relative_path for partition in partitions)
    offsets_df = create_local_df(
        table.spark,
        zip(partition_paths, task_offsets),
        "relative_path string, first_task bigint",
    )
    file_tasks_df = plan.join(F.broadcast(offsets_df), "relative_path").select(
        F.explode("source_names").alias("_file"),
        (F.col("first_task") + F.col("group_no")).cast("int").alias("_task"),
    )
    df = table.rows([partition.partition_key for partition in partitions]).withColumn(
        "_file", table.source_file()
    )
    if sum(len(partition.files) for partition in partitions) <= MAX_FILES_PER_BATCH:
        assigned_df = df.join(F.broadcast(file_tasks_df), "_file", "left")
    else:
        assigned_df = skew_join(df, file_tasks_df, ["_file"], "left")
    return assigned_df.drop("_file").repartitionById(task_count, F.zeroifnull("_task"))


def _read_file_groups(table: FileTable, plan: DataFrame, partition: Row) -> DataFrame:
    """Read an unpartitioned table with one ``_task`` per group, each a contiguous range of sorted file names."""
    df = table.rows([partition.partition_key])
    unlisted_files = set(
        Location(table.spark, table.info.location).visible_names()
    ).difference(partition.files)
    is_listed = ~table.source_file().isin(unlisted_files)
    first_files = sorted(plan.groupBy("group_no").agg(F.min("file_name")).collect())
    group_dfs = split_scan_by_file(df, [name for _, name in first_files[1:]])
    task_dfs = (
        group_df.withColumn("_task", F.when(is_listed, task_id)).coalesce(1)
        for task_id, group_df in enumerate(group_dfs)
    )
    return reduce(DataFrame.union, task_dfs)


def _count_and_checksum(schema: StructType) -> tuple[Column, Column]:
    """Return aggregate expressions for the row count and an order-independent checksum (the sum of row hashes)."""
    hash_inputs = []
    for field in schema:
        column = F.col(quote_identifier(field.name))
        is_hashable = isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        )
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    return F.count("*").alias("rows"), wide_sum(F.xxhash64(*hash_inputs)).alias(
        "hashes"
    )
