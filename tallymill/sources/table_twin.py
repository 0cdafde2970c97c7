"""Replace a managed table's files with rewritten files through the catalog.

The new files are written to a *shadow table*, a managed table with the same definition. A partition is
swapped by dropping it from the catalog and moving the shadow table's directory into place. An unpartitioned
table is dropped and the shadow table is renamed to replace it. No data is recopied, and no file is deleted by path.

Between swaps the original table is consistent, so after an interruption the shadow table can simply be
dropped. Only during a swap, for a few metadata calls, does the shadow table hold the sole copy of a
partition. A property on the shadow table records which partition may be affected.
"""

import json
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import SparkSession

from tallymill.errors import ConcurrentChangeError
from tallymill.functions.sql_text import (
    format_options,
    quote_literal,
    validate_table_name,
)
from tallymill.sources import catalog
from tallymill.sources.folders import Location
from tallymill.sources.table_files import FileTable

# How other jobs wrote to a partition after its swap was interrupted.
SubsequentWriteMode = Literal["appended", "overwritten"]

_STATE_PROPERTY = "tallymill.compaction.switching"


class ShadowTable:
    """A handle to the shadow table for ``name``. The shadow table may not exist yet."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._original = validate_table_name(name)
        self.name = (
            f"{name[:-1]}__compacting`" if name.endswith("`") else f"{name}__compacting"
        )

    def create(self) -> None:
        """Create an empty shadow table with the original table's definition, properties and comment."""
        properties = {
            **catalog.table_properties(self._spark, self._original),
            _STATE_PROPERTY: "null",
        }
        self._spark.sql(
            f"CREATE TABLE {self.name} LIKE {self._original} TBLPROPERTIES {format_options(properties)}"
        )
        if comment := self._spark.catalog.getTable(self._original).description:
            self._spark.sql(f"COMMENT ON TABLE {self.name} IS {quote_literal(comment)}")

    def drop(self) -> None:
        catalog.drop_table_if_present(self._spark, self.name)

    def root(self) -> Location:
        return Location(
            self._spark, catalog.describe_table(self._spark, self.name).location
        )

    def switch(
        self,
        table: FileTable,
        root: Location,
        relative_path: str,
        source_files: Sequence[str],
    ) -> bool:
        """Replace a directory of ``table`` with the one under ``root``, if it holds exactly ``source_files``."""
        target_dir = Location(self._spark, table.info.location) / relative_path
        current_files = set(target_dir.visible_names())
        unexpected_files = (
            target_dir / name for name in current_files.difference(source_files)
        )
        if not current_files.issuperset(source_files) or any(
            file.usage()[1] for file in unexpected_files
        ):
            return False
        if not (root / relative_path).exists():
            return False
        catalog.set_table_property(
            self._spark,
            self.name,
            _STATE_PROPERTY,
            json.dumps([relative_path, source_files[0]]),
        )
        if relative_path:
            table.drop_partition(relative_path)
            self._take_place(table, root, relative_path)
        else:
            catalog.drop_table_if_present(self._spark, self._original)
            self._take_name()
        return True

    def settle(self, subsequent_write_mode: SubsequentWriteMode | None = None) -> bool:
        """Complete any interrupted swap from an earlier run and drop the shadow table.

        If the old files are gone and another job has since written to their location, the files alone
        don't show whether that write was an append or an overwrite. In that case, change nothing and
        return False, unless ``subsequent_write_mode`` specifies which it was.
        """
        if not self._spark.catalog.tableExists(self.name):
            return True
        state = catalog.table_property(self._spark, self.name, _STATE_PROPERTY)
        if state is None:
            raise FileExistsError(
                f"The table {self.name} is in the way, and no compaction made it."
            )
        if (pending_swap := json.loads(state)) and not self._finish_switch(
            *pending_swap, subsequent_write_mode
        ):
            return False
        self.drop()
        return True

    def _finish_switch(
        self,
        relative_path: str,
        old_file: str,
        subsequent_write_mode: SubsequentWriteMode | None,
    ) -> bool:
        if not relative_path and not self._spark.catalog.tableExists(self._original):
            self._take_name()
            return True
        table = FileTable(self._spark, self._original)
        root = self.root()
        target_dir = Location(self._spark, table.info.location) / relative_path
        staged_dir = root / relative_path
        if not staged_dir.exists():
            table.register_partitions([relative_path] if target_dir.exists() else [])
        elif (target_dir / old_file).exists():
            return not relative_path or table.has_partition(relative_path)
        elif (
            relative_path
            and not target_dir.exists()
            and not table.has_partition(relative_path)
        ):
            self._take_place(table, root, relative_path)
        elif subsequent_write_mode == "appended":
            target_dir.make_folder()
            for name in staged_dir.visible_names():
                (staged_dir / name).move_to(target_dir / name)
            self._spark.catalog.refreshTable(self._original)
        else:
            return subsequent_write_mode == "overwritten"
        return True

    def _take_place(self, table: FileTable, root: Location, relative_path: str) -> None:
        target_dir = (
            Location(self._spark, table.info.location, beside=root) / relative_path
        )
        if target_dir.exists():
            raise ConcurrentChangeError(
                f"{target_dir.path} was written to during its switch; its rows are in {self.name}."
            )
        target_dir.parent.make_folder()
        (root / relative_path).move_to(target_dir)
        table.register_partitions([relative_path])

    def _take_name(self) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} RENAME TO {self._original}")
        catalog.set_table_property(self._spark, self._original, _STATE_PROPERTY, None)
