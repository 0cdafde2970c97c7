"""A persistent wide-column table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import InvalidInputError
from tallymill.functions.sql_text import format_options, validate_table_name
from tallymill.operators import cells, uploads, wide_rows
from tallymill.sizing import measured
from tallymill.sources import catalog
from tallymill.sources.store import Batch, Store, Table
from tallymill.sources.text_files import read_lines
from tallymill.workspace import materialize

_MUTATION_SCHEMA = (
    "mutation_id bigint, row_key string, op string, col_family string, qualifier string, "
    "cell_value string, written_at timestamp_ntz"
)
CELL_LOG = Table(
    "log",
    f"{_MUTATION_SCHEMA}, origin string, element_no int",
    combine=cells.compact_log,
    layout=lambda df: df.orderBy(*cells.CELL_KEY),
)
REJECTED_MUTATIONS = Table(
    "rejected_mutations",
    f"{_MUTATION_SCHEMA}, reason string",
    combine=lambda df: df.distinct(),
)
REJECTED_UPLOADS = Table(
    "rejected_uploads",
    "upload_id bigint, element_no int, reason string, text string",
    combine=lambda df: df.distinct(),
)
MUTATION_LOG = Table("mutation_log", _MUTATION_SCHEMA)

_CELL_TABLE_PROPERTY = "tallymill.cell_table"


class CellTable:
    """Cells keyed by row key, column family and qualifier. Families are predeclared; qualifiers are arbitrary.

    The table is merge-on-read: each write stores only its own cells and deletes, sorted by key.
    Writes are atomic and idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing table."""
        self.store = Store(spark, path)
        self.families: tuple[str, ...] = tuple(
            self.store.begin().description.get("families", ())
        )
        if not self.families:
            raise FileNotFoundError(f"No cell table at {path}")

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Check whether a table exists at ``path`` and has not been dropped."""
        return "families" in Store(spark, path).begin().description

    @classmethod
    def create_if_absent(
        cls,
        spark: SparkSession,
        path: str,
        families: Sequence[str] = uploads.STUDENT_FAMILIES,
    ) -> CellTable:
        """Open the table at ``path``, creating it if it doesn't exist. An existing table keeps its families."""
        if not families:
            raise ValueError("A cell table needs at least one column family.")
        transaction = Store(spark, path).begin()
        if "families" not in transaction.description:
            if transaction.version and not transaction.description.get("dropped"):
                raise FileExistsError(
                    f"The store at {path} holds something other than a cell table."
                )
            transaction.reset({"families": list(families)})
        return cls(spark, path)

    @staticmethod
    def drop_if_present(spark: SparkSession, path: str) -> None:
        """Drop the table at ``path`` if it exists. Its files become the store's ``unused_folders``."""
        transaction = Store(spark, path).begin()
        if "families" in transaction.description:
            transaction.reset({"dropped": True})

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> CellTable:
        """Open a table that was created by ``create_named``."""
        return cls(spark, _get_storage_path(spark, name))

    @classmethod
    def exists_named(cls, spark: SparkSession, name: str) -> bool:
        """Check whether a cell table with this name exists in the catalog."""
        return _is_cell_table(spark, name) and cls.exists(
            spark, _get_storage_path(spark, name)
        )

    @classmethod
    def create_named(
        cls,
        spark: SparkSession,
        name: str,
        families: Sequence[str] = uploads.STUDENT_FAMILIES,
    ) -> CellTable:
        """Like ``create_if_absent``, but under the location of a managed catalog table, which owns the storage."""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {validate_table_name(name)} (row_key string) USING parquet "
            f"COMMENT 'Read with CellTable.named' TBLPROPERTIES {format_options({_CELL_TABLE_PROPERTY: 'true'})}"
        )
        return cls.create_if_absent(spark, _get_storage_path(spark, name), families)

    @staticmethod
    def drop_named(spark: SparkSession, name: str) -> bool:
        """Drop a cell table and all its versions through the catalog. Returns False if it doesn't exist."""
        table_exists = _is_cell_table(spark, name)
        if table_exists:
            catalog.drop_table_if_present(spark, name)
        return table_exists

    def put(self, new_cells: DataFrame) -> None:
        """Upsert cells (``row_key``, ``col_family``, ``qualifier``, ``cell_value``) at the current timestamp."""
        self.apply(_with_mutation_metadata(new_cells, "put"), strict=True)

    def delete_rows(self, row_keys: DataFrame) -> None:
        """Delete every cell of each ``row_key`` at the current timestamp."""
        null_cols = dict.fromkeys(
            ["col_family", "qualifier", "cell_value"], F.lit(None).cast("string")
        )
        self.apply(
            _with_mutation_metadata(
                row_keys.select("row_key").withColumns(null_cols), "delete"
            ),
            strict=True,
        )

    def apply(
        self, mutations: DataFrame, *, strict: bool = False, batch: Batch | None = None
    ) -> DataFrame:
        """Apply puts and row deletes, and return their latest versions (see ``cells.get_latest_versions``).

        Invalid mutations are written to ``REJECTED_MUTATIONS``, or raise an error in strict mode.
        """
        validated = mutations.withColumn(
            "reason", cells.rejection_reason(self.families)
        )
        latest = cells.get_latest_versions(
            cells.filter_valid_mutations(mutations, self.families)
        )
        changes = cells.drop_masked_puts(latest).withColumns(
            {"origin": F.lit("mutation"), "element_no": F.lit(0)}
        )
        self._write(
            changes,
            REJECTED_MUTATIONS,
            validated.dropna(subset="reason").distinct(),
            strict,
            batch,
        )
        return latest

    def load_uploads(self, student_uploads: DataFrame, *, strict: bool = False) -> None:
        """Upsert students from JSON uploads. Invalid input goes to ``REJECTED_UPLOADS``, or raises in strict mode."""
        if missing_families := set(uploads.STUDENT_FAMILIES) - set(self.families):
            raise InvalidInputError(
                f"The table lacks the column families {sorted(missing_families)}."
            )
        validated = measured(uploads.validate_elements(student_uploads))
        puts = uploads.build_student_puts(uploads.filter_valid_elements(validated))
        self._write(
            puts,
            REJECTED_UPLOADS,
            uploads.filter_invalid_elements(validated),
            strict,
            None,
        )

    def restore(self, backup_path: str) -> None:
        """Upsert every cell from an ``export_json`` backup. Nothing is written if a file can't be decoded."""
        self.put(
            measured(
                wide_rows.json_arrays_to_cells(
                    read_lines(self.store.spark, backup_path), self.families
                )
            )
        )

    def cells(self) -> DataFrame:
        """Return the live cells with the version and origin of their latest puts."""
        return self._live(None)

    def scan(self, *, numbered: bool = False) -> DataFrame:
        """Return the live cells in byte order of row, family and qualifier, adding ``scan_no`` if ``numbered``."""
        live_cells = self.cells().select(*cells.CELL_KEY, "cell_value", "written_at")
        return (
            cells.with_scan_number(live_cells)
            if numbered
            else live_cells.orderBy(*cells.CELL_KEY)
        )

    def get(self, row_key: str, family: str, qualifier: str) -> DataFrame:
        """Look up one cell, returning no rows if absent. Files are sorted by key, so nearly all are skipped."""
        self._require_family(family)
        return self._live(
            (F.col("row_key") == row_key) & cells.affects_columns((family, qualifier))
        )

    def get_many(self, requests: DataFrame, family: str, qualifier: str) -> DataFrame:
        """Look up one column for the ``row_key`` of every request."""
        self._require_family(family)
        return cells.get_cells(
            requests, self._live(cells.affects_columns((family, qualifier)))
        )

    def compact(self) -> None:
        """Compact the cell log so that reads need no merge until the next write."""
        self.store.compact(CELL_LOG)

    def _live(self, predicate: Column | None) -> DataFrame:
        return (
            self.store.read(CELL_LOG, predicate)
            .filter(F.col("op") == "put")
            .drop("element_no")
        )

    def _require_family(self, family: str) -> None:
        if family not in self.families:
            raise InvalidInputError(f"The table has no column family {family!r}.")

    def _write(
        self,
        changes: DataFrame,
        reject_table: Table,
        rejects: DataFrame,
        strict: bool,
        batch: Batch | None,
    ) -> None:
        transaction = self.store.begin(batch)
        if transaction.is_replay:
            return
        if not strict:
            transaction.write(reject_table, rejects)
        elif (reject := rejects.first()) is not None:
            raise InvalidInputError(
                f"Nothing was written, because of {str(reject.asDict()):.500}"
            )
        transaction.write(CELL_LOG, changes)
        transaction.commit()


def _is_cell_table(spark: SparkSession, name: str) -> bool:
    is_table = (
        spark.catalog.tableExists(name) and not spark.catalog.getTable(name).isTemporary
    )
    return is_table and _CELL_TABLE_PROPERTY in catalog.table_properties(spark, name)


def _get_storage_path(spark: SparkSession, name: str) -> str:
    if not _is_cell_table(spark, name):
        raise InvalidInputError(f"{name} is not a cell table.")
    return f"{catalog.describe_table(spark, name).location}/_cells"


def _with_mutation_metadata(changes: DataFrame, op: str) -> DataFrame:
    now = F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
    return changes.withColumns(
        {"mutation_id": F.lit(0), "op": F.lit(op), "written_at": now}
    )


def compact_mutation_log(
    store: Store, families: Sequence[str] = uploads.STUDENT_FAMILIES
) -> None:
    """Atomically compact a store's raw ``MUTATION_LOG``, dropping invalid and superseded mutations."""
    transaction = store.begin()
    valid_mutations = cells.filter_valid_mutations(
        transaction.read(MUTATION_LOG), families
    )
    transaction.replace(MUTATION_LOG, cells.compact_log(valid_mutations))
    transaction.commit()


def write_wide_table(
    live_cells: DataFrame,
    families: Sequence[str],
    path: str,
    *,
    cells_per_part: int | None = None,
) -> None:
    """Write a new Parquet table with a qualifier-to-value map for each row and family.

    Wide rows are split into chunks only if ``cells_per_part`` is set (see ``wide_rows.to_chunked_wide_rows``).
    """
    _rows(live_cells, families, cells_per_part).write.parquet(path)


def export_json(
    live_cells: DataFrame,
    families: Sequence[str],
    path: str,
    *,
    array_bytes: int = 1 << 20,
    cells_per_part: int | None = None,
) -> DataFrame:
    """Write one JSON record per row to a new directory, batched into one array per line, and return the records.

    Rows wider than ``cells_per_part`` are split into several records. ``CellTable.restore`` reads both forms.
    """
    records = materialize(
        wide_rows.to_json_records(_rows(live_cells, families, cells_per_part), families)
    )
    wide_rows.batch_json_arrays(records, array_bytes).write.text(path)
    return records


def _rows(
    live_cells: DataFrame, families: Sequence[str], cells_per_part: int | None
) -> DataFrame:
    if cells_per_part is None:
        return wide_rows.to_wide_rows(live_cells, families)
    return wide_rows.to_chunked_wide_rows(live_cells, families, cells_per_part)
