"""Five-hour sliding windows that start every hour on the hour. The window end is exclusive."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sizing import repartition_by_size

WINDOW_HOURS = 5
# A task holds all its windows in memory, which takes about 30 times the stored size of its input rows.
_INPUT_BYTES_PER_TASK = 8 << 20


def explode_window_starts(epoch_hour: Column) -> Column:
    """Generate the start, as an epoch hour, of every window that contains ``epoch_hour``."""
    return F.explode(F.array(*(epoch_hour - offset for offset in range(WINDOW_HOURS))))


def aggregate_windows(
    df: DataFrame, key: str, epoch_hour: Column, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute additive aggregates per ``key`` and ``window_hour``.

    Pre-aggregating by hour avoids exploding raw rows into five windows and reduces even a hot key
    to one row per hour. The hourly rows are exploded only after the shuffle, whose partition count
    scales with the input size to keep per-task memory bounded.
    """
    hourly = df.groupBy(key, epoch_hour.alias("hour")).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        repartition_by_size(hourly, key, _INPUT_BYTES_PER_TASK)
        .select(
            key, explode_window_starts(F.col("hour")).alias("window_hour"), *agg_exprs
        )
        .groupBy(key, "window_hour")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
