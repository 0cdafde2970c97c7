"""Helpers for catalog tables and views. Names are SQL identifiers, optionally database-qualified."""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.sql_text import (
    format_options,
    quote_identifier,
    quote_literal,
    validate_table_name,
)
from tallymill.workspace import new_work_path

# File view format that splits lines on the "sep" option (tab by default) with no other processing.
# Spark's CSV reader is unsuitable because it skips whitespace-only lines.
DELIMITED = "delimited"


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table."""

    table_type: str
    provider: str
    location: str
    partition_columns: tuple[str, ...]
    is_bucketed: bool


def describe_table(spark: SparkSession, name: str) -> TableInfo:
    """Look up a table's type, format, location and partitioning."""
    sections: dict[str, dict[str, str]] = {}
    section: dict[str, str] = {}
    for label, value, _ in spark.sql(
        f"DESCRIBE TABLE EXTENDED {validate_table_name(name)}"
    ).collect():
        if label in ("# Partition Information", "# Detailed Table Information"):
            section = sections.setdefault(label, {})
        elif not label:
            section = {}
        elif label != "# col_name":
            section[label] = value
    details = sections.get("# Detailed Table Information", {})
    return TableInfo(
        table_type=details.get("Type", "VIEW"),
        provider=details.get("Provider", "").lower(),
        location=details.get("Location", ""),
        partition_columns=tuple(sections.get("# Partition Information", ())),
        is_bucketed="Num Buckets" in details,
    )


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return all table properties. Avoids ``SHOW TBLPROPERTIES``, which redacts some and adds table options."""
    table = spark.catalog.getTable(name)
    session_state = spark._jsparkSession.sessionState()
    identifier = session_state.sqlParser().parseTableIdentifier(
        f"{quote_identifier(table.database)}.{quote_identifier(table.name)}"
    )
    properties = session_state.catalog().getTableMetadata(identifier).properties()
    return dict(
        getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava(properties)
    )


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """Return a table property, or None if it isn't set."""
    return table_properties(spark, name).get(key)


def set_table_property(
    spark: SparkSession, name: str, key: str, value: str | None
) -> None:
    """Set a table property, or unset it if ``value`` is None."""
    if value is None:
        alter_clause = f"UNSET TBLPROPERTIES IF EXISTS ({quote_literal(key)})"
    else:
        alter_clause = f"SET TBLPROPERTIES {format_options({key: value})}"
    spark.sql(f"ALTER TABLE {validate_table_name(name)} {alter_clause}")


def create_table_if_absent(
    spark: SparkSession,
    name: str,
    schema: StructType,
    provider: str = "parquet",
    partition_by: Sequence[str] = (),
) -> bool:
    """Create an empty managed table unless it exists, and return whether it was missing."""
    was_missing = not spark.catalog.tableExists(name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    definition = f"({schema.toNullable().toDDL()}) USING {quote_identifier(provider)} {partition_clause}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {validate_table_name(name)} {definition}")
    return was_missing


def create_table_like(spark: SparkSession, name: str, source_table: str) -> None:
    """Create an empty table, if absent, with the schema, format and partitioning of ``source_table``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {validate_table_name(name)} LIKE {validate_table_name(source_table)}"
    )


def drop_table_if_present(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists. The catalog determines whether its data files are deleted."""
    spark.sql(f"DROP TABLE IF EXISTS {validate_table_name(name)}")


def create_file_view(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    *,
    schema: str | None = None,
    options: Mapping[str, object] | None = None,
    shared: bool = False,
    replace: bool = False,
) -> str:
    """Create a temporary view that reads files in place, and return its SQL identifier.

    ``shared`` creates a global temporary view, visible to all sessions of the application. Raises if the
    view exists, unless ``replace`` is set. In the ``DELIMITED`` format, missing and empty fields are null.
    """
    if file_format == DELIMITED:
        df = _read_delimited(spark, path, schema, **(options or {}))
    else:
        df = spark.read.load(path, file_format, schema, **(options or {}))
    if shared:
        create_view = (
            df.createOrReplaceGlobalTempView if replace else df.createGlobalTempView
        )
    else:
        create_view = df.createOrReplaceTempView if replace else df.createTempView
    create_view(quote_identifier(name))
    database_prefix = (
        spark.conf.get("spark.sql.globalTempDatabase") + "." if shared else ""
    )
    return database_prefix + quote_identifier(name)


def _read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None,
    sep: str = "\t",
    **options: object,
) -> DataFrame:
    if schema is None:
        raise ValueError("A view over delimited text needs a schema.")
    spark_schema = StructType.fromDDL(schema)
    lines = spark.read.load(path, "text", **options)
    split_df = lines.select(
        F.split("value", re.escape(sep), len(spark_schema) + 1).alias("fields")
    )
    columns = (
        F.nullif(F.get("fields", i), F.lit("")).try_cast(field.dataType)
        for i, field in enumerate(spark_schema)
    )
    return split_df.select(*columns).toDF(*spark_schema.names)


def drop_file_view(spark: SparkSession, name: str, *, shared: bool = False) -> bool:
    """Drop a temporary view without deleting its files, and return whether it existed."""
    return (
        spark.catalog.dropGlobalTempView(name)
        if shared
        else spark.catalog.dropTempView(name)
    )


def create_work_database(spark: SparkSession) -> str:
    """Create a uniquely named database in the shared work directory for this application's managed tables."""
    name = f"work_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quote_literal(new_work_path(spark, 'database'))}"
    )
    return name
