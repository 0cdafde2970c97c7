"""Schemas and loader for the Parquet datasets used by the built-in reports."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "traffic_log": "log_file string, line_no bigint, raw_line string",
    "students": "student_id bigint, student_name string",
    "name_requests": "request_id bigint, student_id bigint, requested_at timestamp_ntz",
    "student_uploads": "upload_id bigint, uploaded_at timestamp_ntz, payload string",
    "cell_mutations": (
        "mutation_id bigint, row_key string, op string, col_family string, qualifier string, "
        "cell_value string, written_at timestamp_ntz"
    ),
    "text_lines": "file_id bigint, line_no bigint, line_text string",
    "filler_lines": "file_id bigint, line_no bigint, stored_text string",
    "fs_entries": (
        "entry_id bigint, parent_id bigint, side string, entry_name string, is_dir boolean, "
        "file_bytes binary"
    ),
    "catalog_tables": (
        "table_id bigint, table_name string, table_type string, provider string, "
        "partition_columns array<string>, "
        "partition_spec array<struct<spec_column: string, spec_value: string>>, file_num int"
    ),
    "table_files": "table_id bigint, relative_path string, file_name string, file_size bigint",
    "account_transactions": (
        "account_id bigint, amount bigint, transaction_time timestamp_ntz, "
        "received_at timestamp_ntz, load_no int"
    ),
    "transaction_topic": "message_id bigint, batch_no int, csv_line string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
