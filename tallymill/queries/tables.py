"""Reports that use catalog tables, directory exports and external script transforms."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import to_long_checked, wide_sum
from tallymill.operators.script import transform_with_script
from tallymill.session import create_local_df
from tallymill.sources import catalog, exports
from tallymill.sources.datasets import load
from tallymill.workspace import new_work_path

EXPORT_FORMATS = ("parquet", "orc", "csv")

# Appends a direction based on the amount in field 2. Uses string matching because awk's numbers
# are floating point.
DIRECTION_SCRIPT = r"""awk -F '\t' '{ print $0 "\t" ($2 == "\\N" ? "unknown" : $2 ~ /^-/ ? "refund" : "spend") }'"""


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, clone and drop student tables, repeating idempotent steps, and record the state after each step."""
    students = load(spark, data_dir, "students")
    database = catalog.create_work_database(spark)
    main_table = f"{database}.main"
    clone_table = f"{database}.twin"

    def load_if_absent() -> None:
        if catalog.create_table_if_absent(spark, main_table, students.schema):
            students.write.insertInto(main_table)

    def get_table_state(table: str) -> tuple[bool, int | None]:
        return (
            (True, spark.table(table).count())
            if spark.catalog.tableExists(table)
            else (False, None)
        )

    steps = [
        lambda: None,
        load_if_absent,
        load_if_absent,
        lambda: catalog.create_table_like(spark, clone_table, main_table),
        lambda: spark.table(main_table)
        .dropna(subset="student_name")
        .write.insertInto(clone_table),
        lambda: catalog.drop_table_if_present(spark, main_table),
        lambda: catalog.drop_table_if_present(spark, main_table),
    ]
    states = []
    for step_no, step in enumerate(steps, start=1):
        step()
        states.append(
            (step_no, *get_table_state(main_table), *get_table_state(clone_table))
        )
    return create_local_df(
        spark,
        states,
        "step_no int, main_exists boolean, main_rows bigint, twin_exists boolean, twin_rows bigint",
    )


def directory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deletes, overwrite them with all mutations, and compute round-trip metrics per format."""
    mutations = load(spark, data_dir, "cell_mutations")
    exported_dfs = []
    for file_format in EXPORT_FORMATS:
        path = new_work_path(spark, f"export-{file_format}")
        exports.export_directory(
            mutations.filter(F.col("op") == "delete"), path, file_format
        )
        exports.export_directory(mutations, path, file_format, overwrite=True)
        exported_df = exports.read_export(spark, path, mutations.schema, file_format)
        exported_dfs.append(exported_df.withColumn("file_format", F.lit(file_format)))
    return (
        reduce(DataFrame.union, exported_dfs)
        .groupBy("file_format", "op")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("cell_value").isNull()).alias("null_values"),
            F.count_if(F.col("cell_value") == "").alias("empty_values"),
            F.sum(F.zeroifnull(F.octet_length("row_key"))).alias("key_bytes"),
            F.sum(F.zeroifnull(F.octet_length("cell_value"))).alias("value_bytes"),
        )
    )


def distribute_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition transactions so each account is in a single file, and report its totals and file name."""
    transactions = load(spark, data_dir, "account_transactions")
    path = new_work_path(spark, "by-account")
    exports.write_distributed_by(transactions, path, ["account_id"])
    account_file_totals = (
        exports.read_export(spark, path, transactions.schema)
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id", "_metadata.file_name")
        .agg(F.count("*").alias("rows"), wide_sum("amount").alias("amount"))
    )
    return account_file_totals.groupBy("account_id").agg(
        F.sum("rows").alias("row_count"),
        to_long_checked(F.sum("amount")).alias("amount_sum"),
        F.count("*").alias("file_count"),
        F.min("file_name").alias("file_name"),
    )


def script_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label transactions as spend or refund with an external script, then aggregate by load and direction."""
    labelled_df = transform_with_script(
        load(spark, data_dir, "account_transactions").select("load_no", "amount"),
        DIRECTION_SCRIPT,
        "load_no int, amount bigint, direction string",
    )
    return labelled_df.groupBy("load_no", "direction").agg(
        F.count("*").alias("row_count"),
        to_long_checked(wide_sum("amount")).alias("amount_sum"),
    )
