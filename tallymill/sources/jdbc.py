"""Upserts into a relational table over JDBC."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """An existing table with a primary key. ``properties`` holds connection settings such as the user."""

    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table over a single connection."""
        return spark.read.option("preferTimestampNTZ", True).jdbc(
            self.url, self.name, properties=dict(self.properties)
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, which must be unique on ``keys``.

        Executors load a staging table in parallel, which is then merged in a single transaction,
        so the upsert is atomic and idempotent.
        """
        spark = df.sparkSession
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        # Identifier case folding varies by database, so use the target table's exact column names.
        target_columns = {name.lower(): name for name in self.read(spark).columns}
        staging_df = df.toDF(*(target_columns[name.lower()] for name in df.columns))
        columns = [dialect.quoteIdentifier(name) for name in staging_df.columns]
        key_columns = [
            dialect.quoteIdentifier(target_columns[key.lower()]) for key in keys
        ]

        staging_df.limit(0).write.jdbc(
            self.url, staging_table, properties=dict(self.properties)
        )
        try:
            staging_df.write.jdbc(
                self.url, staging_table, "append", dict(self.properties)
            )
            self.execute(
                spark,
                *build_upsert_statements(
                    self.url, self.name, staging_table, columns, key_columns
                ),
            )
        finally:
            self.execute(spark, f"DROP TABLE {staging_table}")

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements against the table's database in a single transaction."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if "driver" in self.properties:
            registry = getattr(
                spark._jvm,
                "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry",
            )
            registry.register(self.properties["driver"])
        connect = getattr(spark._jvm, "java.sql.DriverManager").getConnection
        with closing(connect(self.url, properties)) as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()


def build_upsert_statements(
    url: str, target: str, staging: str, columns: Sequence[str], keys: Sequence[str]
) -> list[str]:
    """Build the SQL statements that upsert ``staging`` into ``target``, in the dialect of ``url``.

    Task retries can leave duplicates in the staging table, so its rows are deduplicated.
    """
    column_list = ", ".join(columns)
    value_columns = [name for name in columns if name not in keys]
    insert_sql = f"INSERT INTO {target} ({column_list}) SELECT * FROM (SELECT DISTINCT {column_list} FROM {staging}) s"
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return [
            f"{insert_sql} ON DUPLICATE KEY UPDATE "
            + ", ".join(f"{name} = s.{name}" for name in value_columns)
        ]
    if url.startswith("jdbc:postgresql:"):
        updates = ", ".join(f"{name} = EXCLUDED.{name}" for name in value_columns)
        return [f"{insert_sql} ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {updates}"]
    join_condition = " AND ".join(f"s.{key} = {target}.{key}" for key in keys)
    return [
        f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {join_condition})",
        insert_sql,
    ]
