"""A many-to-one join that keeps partitions balanced when join keys are skewed."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.session import get_shuffle_partitions
from tallymill.sizing import has_small_inputs, may_expand_rows, needs_shuffle
from tallymill.workspace import materialize

_log = logging.getLogger(__name__)

# A key outside the top 1,000 accounts for under 0.1% of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 1000


def skew_join(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with few rows per key.

    The dimension is broadcast if its inputs are within the session's threshold and its plan can't expand
    them. Otherwise a sketch detects hot keys; their fact rows are salted across all partitions and only
    their dimension rows are replicated. Unlike AQE skew handling, this also works when the dimension is
    an aggregate, and inside a streaming micro-batch.

    The sketch scans only the join key columns. Facts that require a shuffle are materialized first
    to avoid running the shuffle twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join can't be salted.")
    join_keys = list(join_keys)
    if has_small_inputs(dimension):
        if not may_expand_rows(dimension):
            return facts.join(F.broadcast(dimension), join_keys, how)
        if has_small_inputs(facts):
            return facts.join(dimension, join_keys, how)
        return skew_join(facts, materialize(dimension), join_keys, how)

    if needs_shuffle(facts):
        facts = materialize(facts)
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in join_keys)
    )
    hot_hashes = _find_hot_keys(facts, key_hash, num_partitions)
    if not hot_hashes:
        return facts.join(dimension, join_keys, how)

    _log.info(
        "Salting %d hot values of %s over %d tasks",
        len(hot_hashes),
        join_keys,
        num_partitions,
    )
    is_hot = key_hash.isin(hot_hashes)
    # The salt is independent of row order, so a retried task sends each row to the same partition.
    salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), F.lit(num_partitions))
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
    salted = facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = dimension.withColumn("_salt", F.explode(all_salts))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Detect hot values of column ``key`` with a sketch and return a predicate matching their rows."""
    key_hash = F.xxhash64(key)
    return key_hash.isin(
        _find_hot_keys(df, key_hash, get_shuffle_partitions(df.sparkSession))
    )


def _find_hot_keys(df: DataFrame, key_expr: Column, num_partitions: int) -> list[int]:
    """Return the repeated keys whose estimated row count exceeds half the average partition size."""
    summary = (
        df.select(key_expr.alias("value"))
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k(value, {_MAX_SALTED_KEYS})").alias("top"),
        )
        .first()
    )
    return [
        key
        for key, count in summary.top
        if count > 1 and 2 * count * num_partitions > summary.total
    ]
