"""Partition- and file-level access to catalog tables."""

import re
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.paths import base_name, parent_path, path_depth
from tallymill.functions.sql_text import (
    quote_identifier,
    quote_literal,
    validate_table_name,
)
from tallymill.sources.catalog import describe_table
from tallymill.sources.file_tree import list_data_files
from tallymill.sources.folders import Location, escape_glob

PartitionSpec = Mapping[str, str | None]

# Placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FileTable:
    """A table whose location, format and partition columns come from the catalog."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.info = describe_table(spark, name)

    def partition_key(self) -> Column:
        """Serialize a row's partition values into one string key. Filters on it support partition pruning."""
        values = [
            F.col(quote_identifier(name)).cast("string")
            for name in self.info.partition_columns
        ]
        return F.to_json(F.array(*values)) if values else F.lit("")

    def matching(self, spec: PartitionSpec) -> Column:
        """Build a predicate selecting the partitions in ``spec``, where None matches any value."""
        if unknown_columns := set(spec) - set(self.info.partition_columns):
            raise ValueError(
                f"{self.name} is not partitioned by {sorted(unknown_columns)}."
            )
        schema = self.spark.table(self.name).schema
        predicate = F.lit(True)
        for name, value in spec.items():
            if value is not None:
                predicate &= F.col(quote_identifier(name)) == F.lit(value).cast(
                    schema[name].dataType
                )
        return predicate

    def rows(self, partition_keys: Collection[str]) -> DataFrame:
        """Refresh the table and read the given partitions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).filter(
            self.partition_key().isin(list(partition_keys))
        )

    def files(self, spec: PartitionSpec | None = None) -> DataFrame:
        """List the data files of the partitions in ``spec`` without opening them.

        The result has ``partition_key``, ``relative_path``, ``file_name``, ``file_size`` and
        ``source_names``, which lists the values ``source_file`` may return for the file.
        """
        spec = spec or {}
        columns = self.info.partition_columns
        root = Location(self.spark, self.info.location)
        files_df = list_data_files(
            self.spark, self._narrowest_folder(root, spec).path
        ).filter(F.col("file_size") > 0)
        path = F.substr("file_path", F.lit(len(root.path) + 2))
        # Spark's native readers percent-encode paths and Hive's don't. A Hive table may use either reader.
        path_variants = (
            [path, _percent_decode(path)] if self.info.provider == "hive" else [path]
        )
        file_struct = F.struct(
            parent_path(path).alias("relative_path"),
            base_name(path).alias("file_name"),
            "file_size",
            F.array_distinct(F.array(*path_variants)).alias("source_names"),
        )
        rel_dir = F.col("_file.relative_path")
        schema = self.spark.table(self.name).schema
        values = {
            name: _extract_partition_value(rel_dir, i).try_cast(schema[name].dataType)
            for i, name in enumerate(columns)
        }
        return (
            files_df.select(file_struct.alias("_file"))
            .withColumns(values)
            .filter((path_depth(rel_dir) == len(columns)) & self.matching(spec))
            .select(self.partition_key().alias("partition_key"), "_file.*")
        )

    def source_file(self) -> Column:
        """Return each row's input file path, relative to the table location."""
        return _percent_decode(
            F.substring_index(
                F.input_file_name(), "/", -1 - len(self.info.partition_columns)
            )
        )

    def can_split_by_file(self) -> bool:
        """Return whether scans can prune files by name. Hive readers and ``char`` column padding prevent this."""
        try:
            self.spark.table(self.name).metadataColumn("_metadata")
        except AnalysisException:
            return False
        return self.info.provider != "hive"

    def adopt_file_columns(self, relative_paths: Collection[str]) -> None:
        """Merge the Parquet or ORC file schemas in these directories and add any new columns to the catalog."""
        if self.info.provider not in ("parquet", "orc"):
            return
        paths = [escape_glob(f"{self.info.location}/{path}") for path in relative_paths]
        merged_schema = self.spark.read.load(
            paths, self.info.provider, mergeSchema=True
        ).schema
        existing_columns = {
            name.lower() for name in self.spark.table(self.name).columns
        }
        if new_fields := [
            field
            for field in merged_schema
            if field.name.lower() not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {validate_table_name(self.name)} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def register_partitions(self, relative_paths: Collection[str]) -> None:
        """Add the partitions at ``relative_paths`` to the catalog if they aren't already registered."""
        if self.info.partition_columns and relative_paths:
            partition_clauses = " ".join(map(_partition_clause, relative_paths))
            self.spark.sql(
                f"ALTER TABLE {validate_table_name(self.name)} ADD IF NOT EXISTS {partition_clauses}"
            )

    def has_partition(self, relative_path: str) -> bool:
        """Return whether the partition at ``relative_path`` is registered in the catalog."""
        df = self.spark.sql(
            f"SHOW PARTITIONS {validate_table_name(self.name)} {_partition_clause(relative_path)}"
        )
        return not df.isEmpty()

    def drop_partition(self, relative_path: str) -> None:
        """Drop the partition at ``relative_path``. Whether its files are deleted depends on the catalog."""
        self.spark.sql(
            f"ALTER TABLE {validate_table_name(self.name)} DROP {_partition_clause(relative_path)}"
        )

    def _narrowest_folder(self, directory: Location, spec: PartitionSpec) -> Location:
        """Descend into partition directories while ``spec`` values need no escaping, to avoid a full table listing."""
        schema = self.spark.table(self.name).schema
        for name in self.info.partition_columns:
            # Only strings and dates have a unique representation in directory names.
            if schema[name].dataType.typeName() not in ("string", "date"):
                break
            child = directory / f"{name}={spec.get(name)}"
            if (
                not re.fullmatch(r"[\w.-]+", spec.get(name) or "", re.ASCII)
                or not child.exists()
            ):
                break
            directory = child
        return directory


def split_scan_by_file(df: DataFrame, boundaries: Sequence[str]) -> list[DataFrame]:
    """Split a scan before each file name in the ascending ``boundaries``. Each split reads only its own files."""
    file_name = _percent_decode(df.metadataColumn("_metadata")["file_name"])
    starts = ["", *boundaries]
    predicates = [
        (file_name >= start) & (file_name < end) for start, end in pairwise(starts)
    ]
    return [
        df.filter(predicate) for predicate in (*predicates, file_name >= starts[-1])
    ]


def _partition_clause(relative_path: str) -> str:
    entries = []
    for dir_name in relative_path.split("/"):
        name, value = map(unquote, dir_name.split("=", 1))
        entries.append(
            f"{quote_identifier(name)} = {'NULL' if value == _NULL_PARTITION else quote_literal(value)}"
        )
    return f"PARTITION ({', '.join(entries)})"


def _extract_partition_value(relative_path: Column, level: int) -> Column:
    """Extract the partition value from the ``column=value`` path component at ``level``."""
    encoded_value = F.regexp_extract(
        F.get(F.split(relative_path, "/"), level), "(?s)=(.*)", 1
    )
    return F.nullif(_percent_decode(encoded_value), F.lit(_NULL_PARTITION))


def _percent_decode(text: Column) -> Column:
    """Percent-decode a path, preserving literal plus signs."""
    return F.when(
        text.contains("%"), F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)
