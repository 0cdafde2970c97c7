"""Run Python inside Spark tasks, for the few steps that built-in functions can't express."""

import sys
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_pickle_by_value() -> None:
    """Serialize this package's task functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_rows(
    df: DataFrame,
    partition_func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Apply a generator to each partition's rows, emitting results in Arrow batches of up to ``batch_rows`` rows."""
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = partition_func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while chunk := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_arrays(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
