"""Row numbers and running aggregates over a total order, without a single-partition window.

Rows are range-partitioned into sorted partitions (slices). Each slice is processed independently
and needs only one aggregate value from the preceding slices.
"""

import json
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.operators.joins import skew_join
from tallymill.sizing import has_small_inputs, measured
from tallymill.workspace import materialize

SLICE = "_slice"
_POSITION = "_position"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df``, storing the partition ID in the ``SLICE`` column.

    Spark resamples the range bounds on every evaluation, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                SLICE: F.spark_partition_id(),
                _POSITION: F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        )
    )


def get_slice_count(slices: DataFrame) -> int:
    """Return the number of partitions created by ``range_partition_and_sort``."""
    return slices.rdd.getNumPartitions()


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based row numbers ordered by ``order_by``, restarting for each non-null value of ``within``."""
    if within and has_small_inputs(df):
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("bigint") - 1)
    slices = range_partition_and_sort(df, [*within, *order_by])
    slice_offset = F.coalesce(
        _aggregate_preceding_slices(slices, F.count("*"), operator.add), F.lit(0)
    )
    numbered = slices.select(
        *df.columns, (slice_offset + F.col(_POSITION)).alias(output_col)
    )
    if not within:
        return numbered
    group_offsets = numbered.groupBy(*within).agg(F.min(output_col).alias("_start"))
    return skew_join(numbered, measured(group_offsets), within).select(
        *df.columns, (F.col(output_col) - F.col("_start")).alias(output_col)
    )


def add_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``value_col`` over all preceding rows (0 for the first row)."""
    slices = range_partition_and_sort(df, order_by)
    preceding_sum = F.coalesce(
        _aggregate_preceding_slices(slices, F.sum(value_col), operator.add), F.lit(0)
    )
    local_sum = F.coalesce(F.sum(value_col).over(_preceding_rows_window()), F.lit(0))
    return _repartition_by_slice(slices).select(
        *df.columns, (preceding_sum + local_sum).alias(output_col)
    )


def add_prefix_max(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of the integer column ``value_col`` over all preceding rows (null for the first row)."""
    slices = range_partition_and_sort(df, order_by)
    preceding_max = _aggregate_preceding_slices(slices, F.max(value_col), max)
    local_max = F.max(value_col).over(_preceding_rows_window())
    return _repartition_by_slice(slices).select(
        *df.columns, F.greatest(preceding_max, local_max).alias(output_col)
    )


def _repartition_by_slice(slices: DataFrame) -> DataFrame:
    num_slices = get_slice_count(slices)
    return slices.repartitionById(num_slices, SLICE) if num_slices > 1 else slices


def _preceding_rows_window() -> WindowSpec:
    return (
        Window.partitionBy(SLICE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_slices(
    slices: DataFrame, agg_expr: Column, combine: Callable[[int, int], int]
) -> Column:
    """Return ``agg_expr`` over all slices before the current row's. Collects one value per slice to the driver."""
    num_slices = get_slice_count(slices)
    slice_aggs = (
        dict(slices.groupBy(SLICE).agg(agg_expr).collect()) if num_slices > 1 else {}
    )
    prefix_aggs: list[int | None] = [None]
    for slice_id in range(num_slices - 1):
        non_null_values = [
            value
            for value in (prefix_aggs[-1], slice_aggs.get(slice_id))
            if value is not None
        ]
        prefix_aggs.append(
            reduce(combine, non_null_values) if non_null_values else None
        )
    return F.get(
        F.from_json(F.lit(json.dumps(prefix_aggs)), "array<bigint>"), F.col(SLICE)
    )
