import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallymill.operators.joins import skew_join
from tallymill.operators.ordering import add_prefix_max, add_row_numbers, add_prefix_sum
from tallymill.operators.ranking import top_n_per_key
from tallymill.session import create_local_df, override_conf
from tallymill.sizing import has_small_inputs
from tallymill.workspace import materialize
from tests.support import assert_rows_equal, get_query_plan


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where half of the rows have key 0 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    return spark.range(8000).select("id", key.cast("int").alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large_data_plans, skewed_facts, how):
    dim_df = spark.range(0, 8000, 3).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    assert_rows_equal(
        skew_join(skewed_facts, dim_df, ["key"], how),
        skewed_facts.join(dim_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_and_null_keys(
    spark, large_data_plans, skewed_facts
):
    joined_df = skew_join(skewed_facts, spark.range(8000).toDF("key"), ["key"], "left")
    assert "Broadcast" not in get_query_plan(joined_df)
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 8000 / 4
    )


def test_skew_join_does_not_force_broadcast_of_exploded_side(spark, skewed_facts):
    exploded_df = spark.range(10).select(
        F.explode(F.sequence(F.col("id") * 5000, F.col("id") * 5000 + 4999)).alias(
            "key"
        )
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = skew_join(skewed_facts, exploded_df, ["key"])
    assert "ResolvedHint" not in joined_df._jdf.queryExecution().analyzed().toString()


def test_skew_join_materializes_facts_that_require_shuffle(
    spark, large_data_plans, skewed_facts
):
    joined_df = skew_join(
        skewed_facts.groupBy("id", "key").count(), spark.range(9).toDF("key"), ["key"]
    )
    assert "Aggregate" not in get_query_plan(joined_df)


def test_size_check_uses_stored_checkpoint_size(spark):
    df = spark.range(100_000).select(F.xxhash64("id").alias("value"))
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not has_small_inputs(df.filter("value = 1"))
        assert not has_small_inputs(materialize(df))
        assert has_small_inputs(materialize(df.filter("value = 1")))


def test_cumulative_values_span_partitions_without_single_partition_shuffle(
    spark, large_data_plans
):
    rng = random.Random(1)
    values = [rng.randint(-1000, 1000) for _ in range(500)]
    df = create_local_df(
        spark, rng.sample(list(enumerate(values)), len(values)), "no int, value bigint"
    )

    numbered_df = add_row_numbers(df, [F.desc("no")], "n")
    assert_rows_equal(
        numbered_df, [(i, value, 499 - i) for i, value in enumerate(values)]
    )
    sums_df = add_prefix_sum(df, ["no"], "value", "sum")
    assert_rows_equal(sums_df, zip(range(500), values, accumulate(values, initial=0)))
    assert_rows_equal(
        add_prefix_max(df, ["no"], "value", "max"),
        zip(range(500), values, [None, *accumulate(values, max)]),
    )
    assert "SinglePartition" not in get_query_plan(numbered_df) + get_query_plan(
        sums_df
    )


def test_row_numbers_restart_per_group_across_partitions(spark, large_data_plans):
    expected = [
        (group, 10 * i, i)
        for group, size in (("a", 3), ("hot", 400), ("z", 1))
        for i in range(size)
    ]
    df = create_local_df(
        spark, (row[:2] for row in reversed(expected)), "name string, value int"
    )
    assert_rows_equal(add_row_numbers(df, ["value"], "n", within=["name"]), expected)


def test_top_n_limits_rows_before_shuffle(skewed_facts):
    assert "Partial" in get_query_plan(top_n_per_key(skewed_facts, "key", ["id"], 5))
