"""Size estimation and plan inspection for choosing between a small-data fast path and a scalable plan."""

import re
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame

from tallymill.session import get_shuffle_partitions
from tallymill.sources.folders import Location
from tallymill.workspace import materialize

_EXPANDING_NODE_PATTERN = r"Generate|Join|Expand|\w+In(Arrow|Pandas)"
_SHUFFLE_NODE_PATTERN = (
    r"Aggregate|Deduplicate|Join|Window|Sort|Repartition|Rebalance|FlatMap"
)
# Cap the task count because Spark can greatly overestimate the size of unmaterialized inputs.
_MAX_TASKS_PER_PARTITION = 100


def has_small_inputs(df: DataFrame) -> bool:
    """Test whether all that ``rows`` reads fits within ``spark.sql.autoBroadcastJoinThreshold``.

    This looks at stored sizes and runs no job. An input of unknown size counts as large.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return all(
        total_bytes <= broadcast_threshold
        for total_bytes in accumulate(_input_sizes(df), initial=0)
    )


def repartition_by_size(df: DataFrame, key: str, bytes_per_task: int) -> DataFrame:
    """Repartition ``df`` by ``key``, targeting one partition per ``bytes_per_task`` of input.

    Use this when the row count grows after the shuffle, which AQE can't predict when coalescing partitions.
    Does not trigger a Spark job. Spark chooses the partition count if the input size is unknown or too
    small to give every core ``bytes_per_task``.
    """
    spark = df.sparkSession
    total_bytes = sum(_input_sizes(df))
    unknown_size_bytes = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    shuffle_partitions = get_shuffle_partitions(spark)
    if (
        not bytes_per_task
        * min(spark.sparkContext.defaultParallelism, shuffle_partitions)
        < total_bytes
        < unknown_size_bytes
    ):
        return df.repartition(key)
    return df.repartition(
        min(
            total_bytes // bytes_per_task + 1,
            _MAX_TASKS_PER_PARTITION * shuffle_partitions,
        ),
        key,
    )


def measured(summary_df: DataFrame) -> DataFrame:
    """Materialize ``summary_df`` if its inputs are large, so ``has_small_inputs`` uses its actual size."""
    return summary_df if has_small_inputs(summary_df) else materialize(summary_df)


def may_expand_rows(df: DataFrame) -> bool:
    """Return whether the plan for ``df`` can produce more rows than it reads."""
    return _has_plan_node(df, _EXPANDING_NODE_PATTERN)


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the plan for ``df`` contains an operator that may require a shuffle."""
    return _has_plan_node(df, _SHUFFLE_NODE_PATTERN)


def _input_sizes(df: DataFrame) -> Iterator[int]:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while leaf_nodes.hasNext():
        leaf = leaf_nodes.next()
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            # Spark retains its pre-checkpoint estimate, so read the actual size from storage.
            yield Location(
                df.sparkSession, leaf.rdd().getCheckpointFile().get()
            ).usage()[1]
        else:
            yield int(leaf.computeStats().sizeInBytes())


def _has_plan_node(df: DataFrame, node_pattern: str) -> bool:
    return (
        re.search(
            rf"(?m)^[ :+-]*({node_pattern})",
            df._jdf.queryExecution().withCachedData().toString(),
        )
        is not None
    )
