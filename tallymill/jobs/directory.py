"""Jobs that maintain the student directory table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators import lookup
from tallymill.operators.uploads import parse_valid_students
from tallymill.sources.store import Store, Table

DIRECTORY = Table(
    "directory", "student_id bigint, student_name string", keys=("student_id",)
)


def import_directory(students: DataFrame, store: Store) -> None:
    """Upsert ids and names, failing if ``students`` contains duplicate ids."""
    lookup.require_unique_ids(students)
    store.write(DIRECTORY, students)


def refresh_directory(uploads: DataFrame, store: Store) -> None:
    """Upsert the latest name for each id in ``uploads``, writing only new or changed rows."""
    transaction = store.begin()
    changes = lookup.classify_directory_changes(
        transaction.read(DIRECTORY),
        lookup.get_latest_names(parse_valid_students(uploads)),
    )
    transaction.write(DIRECTORY, changes.filter(F.col("outcome") != "kept"))
    transaction.commit()
