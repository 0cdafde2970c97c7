"""A wide-column table stored as a mutation log.

A ``put`` writes one cell (``row_key``, ``col_family``, ``qualifier``) with last-write-wins semantics.
A ``delete`` is a row tombstone that masks every put with the same or an earlier ``written_at``.
Results are independent of mutation arrival order.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import integer_divide
from tallymill.operators.joins import skew_join
from tallymill.operators.ordering import add_row_numbers, add_prefix_sum
from tallymill.sizing import measured

CELL_KEY = ("row_key", "col_family", "qualifier")

# Columns that define version order. Only logs that include uploads have ``origin`` (where
# "upload" takes precedence over "mutation") and ``element_no``.
_VERSION_COLUMNS = ("written_at", "origin", "mutation_id", "element_no")


def rejection_reason(families: Collection[str]) -> Column:
    """Return the reason a mutation is invalid for the given column families, or null if it is valid."""
    return (
        F.when(F.col("op") == "delete", None)
        .when(F.col("op") != "put", "unknown_op")
        .when(
            F.col("col_family").isNull() | ~F.col("col_family").isin(*families),
            "undeclared_family",
        )
        .when(F.col("qualifier").isNull(), "no_qualifier")
    )


def filter_valid_mutations(
    mutations: DataFrame, families: Collection[str]
) -> DataFrame:
    """Keep mutations with no ``rejection_reason``, using a filter that supports predicate pushdown."""
    is_valid_put = (
        (F.col("op") == "put")
        & F.col("col_family").isin(*families)
        & F.col("qualifier").isNotNull()
    )
    return mutations.filter(is_valid_put | (F.col("op") == "delete"))


def is_column(family: str, qualifier: str) -> Column:
    """Test whether a cell belongs to the given column."""
    return (F.col("col_family") == family) & (F.col("qualifier") == qualifier)


def affects_columns(*columns: tuple[str, str]) -> Column:
    """Test whether a mutation can change any of the (family, qualifier) ``columns``."""
    predicate = F.col("op") == "delete"
    for family, qualifier in columns:
        predicate |= is_column(family, qualifier)
    return predicate


def get_latest_versions(log: DataFrame) -> DataFrame:
    """Return the latest put per cell and the latest delete per row in a single pass."""
    version_cols = _get_version_columns(log)
    is_put = F.col("op") == "put"
    payload_cols = [
        name for name in log.columns if name not in ("op", "row_key", *version_cols)
    ]
    # Shuffle family and qualifier only once: in the grouping key for puts, in the payload for deletes.
    put_key_cols = [
        F.when(is_put, F.col(name)).alias(f"put_{name}") for name in CELL_KEY[1:]
    ]
    delete_cols = {
        name: F.when(is_put, None).otherwise(F.col(name)).alias(name)
        for name in CELL_KEY[1:]
    }
    mutation = F.struct(
        *version_cols, *(delete_cols.get(name, name) for name in payload_cols)
    )
    # This is a sort-based aggregate. Putting the row key first clusters each row's cells, improving compression.
    latest = (
        log.groupBy("row_key", *put_key_cols, "op")
        .agg(F.max(mutation).alias("newest"))
        .select("*", "newest.*")
    )
    restored_cols = {
        name: F.when(is_put, F.col(f"put_{name}")).otherwise(F.col(name))
        for name in CELL_KEY[1:]
    }
    return measured(latest.withColumns(restored_cols).select(log.columns))


def get_live_cells(log: DataFrame) -> DataFrame:
    """Return the latest put for each cell, excluding those masked by a delete."""
    return _get_unmasked_puts(get_latest_versions(log))


def compact_log(log: DataFrame) -> DataFrame:
    """Compact a log to its live puts and each row's latest delete, retained to mask late-arriving puts."""
    return drop_masked_puts(get_latest_versions(log))


def drop_masked_puts(latest: DataFrame) -> DataFrame:
    """Drop puts masked by a delete from the output of ``get_latest_versions``."""
    return _get_unmasked_puts(latest).unionByName(
        latest.filter(F.col("op") == "delete")
    )


def with_scan_number(cells: DataFrame) -> DataFrame:
    """Add a 1-based ``scan_no``, in byte order of row key, family and qualifier."""
    numbered = add_row_numbers(cells, CELL_KEY, "scan_no")
    return numbered.select((F.col("scan_no") + 1).alias("scan_no"), *cells.columns)


def get_cells(requests: DataFrame, column_cells: DataFrame) -> DataFrame:
    """Look up each request's ``row_key`` in ``column_cells``, which has at most one cell per key."""
    joined = skew_join(
        requests,
        column_cells.select("row_key", "cell_value", "written_at"),
        ["row_key"],
        "left",
    )
    return joined.select(
        *requests.columns,
        F.col("written_at").isNotNull().alias("found"),
        "cell_value",
        "written_at",
    )


def count_delete_effects(latest: DataFrame) -> DataFrame:
    """Count each deleted row's removed and subsequently written cells, given ``get_latest_versions`` output."""
    deletions = _get_deletion_times(latest)
    cells = latest.filter(F.col("op") == "put").select("row_key", "written_at")
    affected = skew_join(cells, deletions, ["row_key"]).unionByName(
        deletions, allowMissingColumns=True
    )
    return affected.groupBy("row_key", "deleted_at").agg(
        F.count_if(F.col("written_at") <= F.col("deleted_at")).alias("cells_removed"),
        F.count_if(F.col("written_at") > F.col("deleted_at")).alias("cells_live"),
    )


def get_changes_since(log: DataFrame, snapshot_time: Column) -> DataFrame:
    """Return the cells that differ between the state just before ``snapshot_time`` and the current state.

    Both states are computed in the same aggregation to avoid joining them.
    """
    is_before_snapshot = F.col("written_at") < snapshot_time
    put = F.struct(*_get_version_columns(log), "cell_value")
    puts = (
        log.filter(F.col("op") == "put")
        .groupBy(*CELL_KEY)
        .agg(
            F.max(F.when(is_before_snapshot, put)).alias("old"), F.max(put).alias("new")
        )
    )
    deletions = (
        log.filter(F.col("op") == "delete")
        .groupBy("row_key")
        .agg(
            F.max(F.when(is_before_snapshot, F.col("written_at"))).alias("old_delete"),
            F.max("written_at").alias("new_delete"),
        )
    )
    old = F.when(_is_live(F.col("old.written_at"), F.col("old_delete")), F.col("old"))
    new = F.when(_is_live(F.col("new.written_at"), F.col("new_delete")), F.col("new"))
    change_kind = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(~old["cell_value"].eqNullSafe(new["cell_value"]), "changed")
    )
    return (
        skew_join(puts, measured(deletions), ["row_key"], "left")
        .select(
            *CELL_KEY,
            change_kind.alias("change_kind"),
            old["cell_value"].alias("old_value"),
            new["cell_value"].alias("new_value"),
        )
        .filter(F.col("change_kind").isNotNull())
    )


def pivot_columns(
    cells: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot the named (family, qualifier) ``columns`` to one record per row key, with a count of other cells."""
    values = [
        F.max(F.when(is_column(*column), F.col("cell_value"))).alias(name)
        for name, column in columns.items()
    ]
    return cells.groupBy("row_key").agg(
        *values, F.count_if(~affects_columns(*columns.values())).alias("other_cells")
    )


def compute_split_points(mutations: DataFrame, num_ranges: int) -> DataFrame:
    """Return the ``num_ranges - 1`` row keys that split the table into key ranges of equal write load.

    Split point k is the key at which the cumulative mutation count reaches k/num_ranges of the total.
    """
    key_counts = add_prefix_sum(
        mutations.groupBy("row_key").count(), ["row_key"], "count", "before"
    )
    total = mutations.agg(F.count("*")).scalar()
    first_split = integer_divide(F.col("before") * num_ranges, total) + 1
    last_split = F.least(
        integer_divide((F.col("before") + F.col("count")) * num_ranges, total),
        F.lit(num_ranges - 1),
    )
    split_numbers = F.when(
        first_split <= last_split,
        F.sequence(first_split, last_split).cast("array<int>"),
    )
    return key_counts.select(
        F.explode(split_numbers).alias("cut_no"), F.col("row_key").alias("split_key")
    )


def _get_version_columns(log: DataFrame) -> list[str]:
    return [name for name in _VERSION_COLUMNS if name in log.columns]


def _get_unmasked_puts(latest: DataFrame) -> DataFrame:
    puts = skew_join(
        latest.filter(F.col("op") == "put"),
        _get_deletion_times(latest),
        ["row_key"],
        "left",
    )
    return puts.filter(_is_live(F.col("written_at"), F.col("deleted_at"))).select(
        latest.columns
    )


def _get_deletion_times(latest: DataFrame) -> DataFrame:
    return measured(
        latest.filter(F.col("op") == "delete").select(
            "row_key", F.col("written_at").alias("deleted_at")
        )
    )


def _is_live(written_at: Column, deleted_at: Column) -> Column:
    return deleted_at.isNull() | (written_at > deleted_at)
