"""Reports on the student directory, name lookup requests and JSON uploads."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import directory
from tallymill.jobs.cell_table import CellTable
from tallymill.operators import lookup, uploads
from tallymill.operators.cells import CELL_KEY
from tallymill.sources.datasets import load
from tallymill.sources.store import Store
from tallymill.workspace import new_work_path


def student_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the student's name for each request, returning null if there is no match."""
    requests = load(spark, data_dir, "name_requests").select("request_id", "student_id")
    return lookup.look_up_names(requests, load(spark, data_dir, "students"))


def name_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested ids that are missing from the directory."""
    return lookup.find_unmatched_ids(
        load(spark, data_dir, "name_requests"), load(spark, data_dir, "students")
    )


def student_upload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each upload."""
    return uploads.validate_uploads(load(spark, data_dir, "student_uploads"))


def student_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the uploads into cells, keeping every qualifier of both column families."""
    return uploads.flatten_to_cells(load(spark, data_dir, "student_uploads"))


def student_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the student table, load the uploads into it and scan it in key order."""
    table = CellTable.create_if_absent(spark, new_work_path(spark, "student-table"))
    table.load_uploads(load(spark, data_dir, "student_uploads"))
    return table.scan().select(*CELL_KEY, "cell_value")


def student_directory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest uploaded names into a stored directory, and return the outcome for each id."""
    store = Store(spark, new_work_path(spark, "directory"))
    directory.import_directory(load(spark, data_dir, "students"), store)
    initial_directory = store.read(directory.DIRECTORY)
    directory.refresh_directory(load(spark, data_dir, "student_uploads"), store)
    return lookup.classify_directory_changes(
        initial_directory, store.read(directory.DIRECTORY)
    )
