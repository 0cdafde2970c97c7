"""Reports on the wide-column student table built from the ``cell_mutations`` dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import cell_table
from tallymill.jobs.cell_table import CellTable
from tallymill.operators import cells, lookup, scores
from tallymill.operators.uploads import STUDENT_FAMILIES
from tallymill.session import create_local_df
from tallymill.sources.catalog import create_work_database
from tallymill.sources.datasets import load
from tallymill.sources.folders import Location
from tallymill.sources.store import Store
from tallymill.workspace import materialize, new_work_path

SNAPSHOT_TIME = "2024-05-13 00:00:00"
NUM_KEY_RANGES = 16

_TABLE_STATE_SCHEMA = "step_no int, table_exists boolean, cell_count bigint, row_count bigint, leftover_files bigint"


def _load_mutation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.filter_valid_mutations(
        load(spark, data_dir, "cell_mutations"), STUDENT_FAMILIES
    )


def _load_live_column(
    spark: SparkSession, data_dir: str, family: str, qualifier: str
) -> DataFrame:
    return cells.get_live_cells(
        _load_mutation_log(spark, data_dir).filter(
            cells.affects_columns((family, qualifier))
        )
    )


def _build_cell_table(spark: SparkSession, data_dir: str) -> CellTable:
    table = CellTable.create_if_absent(spark, new_work_path(spark, "cell-table"))
    table.apply(load(spark, data_dir, "cell_mutations"))
    return table


def cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all mutations to a stored table and scan its cells in key order."""
    return _build_cell_table(spark, data_dir).scan(numbered=True)


def cells_multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the programming score of every student in the directory, by name."""
    requests = load(spark, data_dir, "students").withColumnRenamed(
        "student_name", "row_key"
    )
    return cells.get_cells(
        requests, _load_live_column(spark, data_dir, "score", "programming")
    ).drop("row_key")


def cells_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all mutations to a stored table and count the removed and live cells of each deleted row."""
    table = CellTable.create_if_absent(spark, new_work_path(spark, "cell-table"))
    return cells.count_delete_effects(
        table.apply(load(spark, data_dir, "cell_mutations"))
    )


def cells_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as wide rows, and return the standard columns pivoted into one record per student."""
    live_cells = materialize(cells.get_live_cells(_load_mutation_log(spark, data_dir)))
    cell_table.write_wide_table(
        live_cells, STUDENT_FAMILIES, new_work_path(spark, "wide-rows")
    )
    return cells.pivot_columns(live_cells, scores.RECORD_COLUMNS)


def cells_upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON uploads into the stored table, keeping the latest version of each cell."""
    table = _build_cell_table(spark, data_dir)
    table.load_uploads(load(spark, data_dir, "student_uploads"))
    return table.cells().select(*cells.CELL_KEY, "cell_value", "written_at", "origin")


def cells_changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that were added, removed or changed since ``SNAPSHOT_TIME``."""
    return cells.get_changes_since(
        _load_mutation_log(spark, data_dir), F.lit(SNAPSHOT_TIME).cast("timestamp_ntz")
    )


def cells_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stored copy of the mutation log, removing superseded mutations."""
    store = Store(spark, new_work_path(spark, "mutation-log"))
    store.write(cell_table.MUTATION_LOG, load(spark, data_dir, "cell_mutations"))
    cell_table.compact_mutation_log(store)
    return store.read(cell_table.MUTATION_LOG)


def cells_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table in the upload format, and return each row's JSON record."""
    live_cells = cells.get_live_cells(_load_mutation_log(spark, data_dir))
    return cell_table.export_json(
        live_cells, STUDENT_FAMILIES, new_work_path(spark, "cell-export")
    )


def cells_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the table as JSON, restore the backup into a new table, and scan it."""
    backup_path = new_work_path(spark, "cell-backup")
    cell_table.export_json(
        cells.get_live_cells(_load_mutation_log(spark, data_dir)),
        STUDENT_FAMILIES,
        backup_path,
    )
    restored = CellTable.create_if_absent(spark, new_work_path(spark, "cell-table"))
    restored.restore(backup_path)
    return restored.scan().drop("written_at")


def cells_table_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a named table, drop it twice, recreate it with one column family and replay the puts.

    Returns the table's state after each step.
    """
    table_name = f"{create_work_database(spark)}.students"
    mutations = load(spark, data_dir, "cell_mutations")
    original = CellTable.create_named(spark, table_name)
    original.apply(mutations)
    store_tables = (cell_table.CELL_LOG, cell_table.REJECTED_MUTATIONS)
    folders = [
        Location(spark, path)
        for table in store_tables
        for path in original.store.segments_in_use(table).values()
    ]
    states = []

    def record_state() -> None:
        exists = CellTable.exists_named(spark, table_name)
        counts = (None, None)
        if exists:
            counts = (
                CellTable.named(spark, table_name)
                .cells()
                .agg(F.count("*"), F.count_distinct("row_key"))
                .first()
            )
        leftover_files = (
            sum(len(folder.visible_names()) for folder in folders) if states else None
        )
        states.append((len(states) + 1, exists, *counts, leftover_files))

    record_state()
    for _ in range(2):
        CellTable.drop_named(spark, table_name)
        record_state()
    recreated = CellTable.create_named(spark, table_name, ["info"])
    record_state()
    recreated.apply(mutations.filter(F.col("op") == "put"))
    record_state()
    return create_local_df(spark, states, _TABLE_STATE_SCHEMA)


def cells_split_points_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the row keys that split the table into key ranges of roughly equal write load."""
    return cells.compute_split_points(
        load(spark, data_dir, "cell_mutations"), NUM_KEY_RANGES
    )


def student_directory_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's student id in the directory and check that the name matches the row key."""
    return lookup.reconcile_ids(
        _load_live_column(spark, data_dir, "info", "student_id"),
        load(spark, data_dir, "students"),
    )


def class_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and average scores of each class."""
    return scores.build_class_report(_load_mutation_log(spark, data_dir))


def score_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict programming scores from understanding scores to impute missing values."""
    return scores.impute_programming(_load_mutation_log(spark, data_dir))
