from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.functions import clock, numbers, paths, text
from tallymill.functions.sql_text import quote_literal, validate_table_name
from tallymill.session import create_local_df, override_conf
from tests.support import at


def evaluate_column_function(spark, column_fn, values, dtype="string"):
    df = create_local_df(spark, zip(values), f"value {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_tokenization_keeps_empty_tokens_unless_trailing(spark):
    lines = ["", "  ", "a b  ", " a  b", "a\tb\t "]
    assert evaluate_column_function(spark, text.pieces, lines) == [
        [],
        [],
        ["a", "b"],
        ["", "a", "", "b"],
        ["a\tb\t"],
    ]
    assert evaluate_column_function(spark, text.tokenize_for_index, lines[:2]) == [
        [""],
        [],
    ]
    assert evaluate_column_function(spark, text.tokenize_for_search, lines[:4]) == [
        [],
        [],
        ["a", "b"],
        ["a", "b"],
    ]


def test_only_plain_integers_are_parsed(spark):
    valid = {"+7": 7, "007": 7, "-0": 0, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid = [
        "",
        "-",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "1L",
        "+-1",
        "١",
        str(2**63),
        None,
    ]
    assert evaluate_column_function(spark, numbers.parse_long, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_fails_only_if_final_result_overflows_64_bits(spark, ansi):
    def checked_sum(column):
        return numbers.to_long_checked(numbers.wide_sum(column))

    with override_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(
            spark, checked_sum, [2**63 - 1, 5, -6], "bigint"
        ) == [2**63 - 2]
        assert evaluate_column_function(spark, checked_sum, [None], "bigint") == [None]
        with pytest.raises(PySparkException, match="64 bits"):
            evaluate_column_function(spark, checked_sum, [2**63 - 1, 1], "bigint")


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([100, 101], 100),
        ([-3, -4], -3),
        ([2**63 - 1] * 3, 2**63 - 1),
        ([-(2**63)] * 3, -(2**63)),
        ([2**32, -(2**32) + 1, -8], -2),
        ([], None),
    ],
)
def test_means_are_exact_and_truncated_toward_zero(spark, values, mean):
    def compute_mean(column):
        return numbers.truncated_mean(*numbers.sum_high_low(column), F.count(column))

    assert evaluate_column_function(spark, compute_mean, values, "bigint") == [mean]


def test_epoch_conversions_ignore_time_zones_and_handle_pre_1970_timestamps(spark):
    timestamp_strings = [
        "2024-03-10 02:30:15.000001",
        "1969-12-31 23:59:59.999999",
        "0001-01-01",
        "9999-12-31 23:00",
    ]
    timestamps = list(map(at, timestamp_strings))
    epoch_offsets = [timestamp - at("1970-01-01") for timestamp in timestamps]
    micros = [offset // timedelta(microseconds=1) for offset in epoch_offsets]
    hours = [offset // timedelta(hours=1) for offset in epoch_offsets]
    assert (
        evaluate_column_function(
            spark, clock.to_epoch_micros, timestamps, "timestamp_ntz"
        )
        == micros
    )
    assert (
        evaluate_column_function(
            spark, clock.to_epoch_hour, timestamps, "timestamp_ntz"
        )
        == hours
    )
    assert (
        evaluate_column_function(spark, clock.micros_to_epoch_hour, micros, "bigint")
        == hours
    )
    assert (
        evaluate_column_function(spark, clock.micros_to_timestamp, micros, "bigint")
        == timestamps
    )


def test_path_functions(spark):
    values = ["", "a", "a/😀/c"]
    assert evaluate_column_function(spark, paths.parent_path, values) == [
        "",
        "",
        "a/😀",
    ]
    assert evaluate_column_function(spark, paths.path_and_ancestors, values) == [
        [""],
        ["", "a"],
        ["", "a", "a/😀", "a/😀/c"],
    ]
    assert evaluate_column_function(
        spark, lambda path: paths.join_path(F.lit("/"), path), values
    ) == ["/", "/a", "/a/😀/c"]


def test_sql_literals_are_escaped_and_invalid_table_names_are_rejected(spark):
    special_chars = "it's \\ ${env:HOME} \\% \t"
    assert (
        spark.sql(f"SELECT {quote_literal(special_chars)}").first()[0] == special_chars
    )
    assert validate_table_name("db.`odd ``name`") == "db.`odd ``name`"
    with pytest.raises(ValueError, match="Not a table name"):
        validate_table_name("a; DROP TABLE b")
