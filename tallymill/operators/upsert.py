"""Schema alignment and key-based upserts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.sql_text import quote_identifier


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    selected = df.selectExpr(*map(quote_identifier, schema.names))
    fields_to_cast = [
        expected
        for actual, expected in zip(selected.schema, schema)
        if actual.dataType != expected.dataType
    ]
    return selected.withColumns(
        {
            field.name: F.col(quote_identifier(field.name)).cast(field.dataType)
            for field in fields_to_cast
        }
    )


def add_stored_totals(
    increments: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the stored totals for each key, if any, to the totals in ``increments``."""
    total_columns = [name for name in increments.columns if name not in keys]
    stored_totals = stored.select(*keys, F.struct(*total_columns).alias("_stored"))
    return increments.join(stored_totals, list(keys), "left").select(
        *keys,
        *(
            (F.col(name) + F.zeroifnull(F.col("_stored")[name])).alias(name)
            for name in total_columns
        )
    )


def upsert_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Upsert layers in order, keeping each key's row from the last layer that contains it.

    Non-null keys must be unique within each layer. The base layer, usually by far the largest,
    is only filtered, and isn't shuffled as long as the other layers' keys fit in a broadcast.
    """
    base, *deltas = layers
    if not deltas:
        return base
    keys = list(keys)
    all_updates = reduce(
        DataFrame.unionByName,
        (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(deltas)),
    )
    latest_updates = deltas[0]
    if len(deltas) > 1:
        latest_values = [
            F.max_by(name, "_layer").alias(name)
            for name in base.columns
            if name not in keys
        ]
        latest_updates = all_updates.groupBy(keys).agg(*latest_values)
    return (
        base.join(all_updates.select(keys), keys, "left_anti")
        .unionByName(latest_updates)
        .select(base.columns)
    )
