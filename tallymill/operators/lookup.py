"""Lookups against the student directory, which maps ``student_id`` to ``student_name``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.errors import InvalidInputError
from tallymill.functions.numbers import parse_digits
from tallymill.operators.joins import skew_join

# IDs of up to 18 digits always fit in 64 bits.
_ID_DIGITS = 18


def require_unique_ids(directory: DataFrame) -> None:
    """Raise if the directory has duplicate IDs, which would duplicate requests in a join."""
    duplicate = (
        directory.groupBy("student_id").count().filter(F.col("count") > 1).first()
    )
    if duplicate is not None:
        raise InvalidInputError(
            f"The directory holds student id {duplicate.student_id} more than once."
        )


def join_student_names(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``student_name`` and ``found`` from a directory whose IDs are known to be unique."""
    names = directory.select("student_id", "student_name", F.lit(True).alias("found"))
    joined = skew_join(requests, names, ["student_id"], "left")
    return joined.select(
        *requests.columns, "student_name", F.col("found").isNotNull().alias("found")
    )


def look_up_names(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Return exactly one row per request with the student's name, or null if the ID is unknown."""
    require_unique_ids(directory)
    return join_student_names(requests, directory)


def find_unmatched_ids(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the requested IDs missing from the directory. Retries of a request count once."""
    request_stats = (
        requests.filter(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count_distinct("request_id").alias("request_count"),
            F.min("requested_at").alias("first_requested"),
            F.max("requested_at").alias("last_requested"),
        )
    )
    return request_stats.join(directory, "student_id", "left_anti")


def get_latest_names(students: DataFrame) -> DataFrame:
    """Return the latest uploaded name for each numeric ID from ``uploads.parse_valid_students``."""
    latest_record = F.max(F.struct("uploaded_at", "upload_id", "element_no", "name"))
    return (
        students.withColumn(
            "student_id", parse_digits(F.col("info.student_id"), _ID_DIGITS)
        )
        .filter(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(latest_record["name"].alias("student_name"))
    )


def classify_directory_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of ``after`` as ``inserted``, ``updated`` or ``kept``."""
    old_names = before.select(
        "student_id",
        F.col("student_name").alias("old_name"),
        F.lit(True).alias("known"),
    )
    outcome = (
        F.when(F.col("known").isNull(), "inserted")
        .when(F.col("student_name").eqNullSafe(F.col("old_name")), "kept")
        .otherwise("updated")
    )
    return after.join(old_names, "student_id", "left").select(
        "student_id", "student_name", outcome.alias("outcome")
    )


def reconcile_ids(id_cells: DataFrame, directory: DataFrame) -> DataFrame:
    """Check that the ID in each cell belongs to the student whose name is the cell's row key."""
    parsed_ids = id_cells.select(
        "row_key",
        F.col("cell_value").alias("id_text"),
        parse_digits(F.col("cell_value"), _ID_DIGITS).alias("student_id"),
    )
    status = (
        F.when(F.col("student_id").isNull(), "not_numeric")
        .when(~F.col("found"), "unknown_id")
        .when(F.col("student_name") == F.col("row_key"), "match")
        .otherwise("name_differs")
    )
    return join_student_names(parsed_ids, directory).select(
        "row_key",
        "id_text",
        F.col("student_name").alias("directory_name"),
        status.alias("status"),
    )
