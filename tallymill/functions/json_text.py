"""Strict, lossless JSON parsing on top of Spark's lenient parser."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Numeric literals that the parser would reformat: those with a fraction or an exponent, and negative zero.
_DECIMAL_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,\]}])"
)
_NEXT_DECIMAL_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_DECIMAL_PATTERN})[\d.eE+-]++)*+)({_DECIMAL_PATTERN})'
# Randomized to avoid collisions with the input text.
_NUMBER_TAG = uuid.uuid4().hex


def with_json_array_elements(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the elements of ``column`` as strings, or null unless it is exactly one JSON array.

    Only parsing to strings is strict; parsing to structs skips some syntax errors. Even then, the
    parser ignores content after the first value. To detect it, the input is wrapped in an outer array,
    where it must be directly followed by a sentinel that it can't contain: its own hash.
    """
    sentinel = F.xxhash64(column).cast("string")
    wrapped = F.concat(F.lit("["), column, F.lit(",["), sentinel, F.lit("]]"))
    parsed = df.withColumn(
        output_col,
        evaluate_once(
            F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)
        ),
    )
    return parsed.withColumn(
        output_col,
        F.when(F.get(output_col, 1) == F.array(sentinel), F.get(output_col, 0)),
    )


def escape_decimals(json: Column) -> Column:
    """Escape decimals as tagged strings so that Spark's parser doesn't convert them to doubles."""
    escaped = F.regexp_replace(json, _NEXT_DECIMAL_PATTERN, f'$1"{_NUMBER_TAG}$2"')
    return F.when(json.rlike(r"\d[.eE]|-0"), escaped).otherwise(json)


def unescape_decimals(text: Column) -> Column:
    """Restore the original numeric literals in a value that was parsed as a string after ``escape_decimals``."""
    unescaped = F.regexp_replace(text, f'"?{_NUMBER_TAG}([^"]*)"?', "$1")
    return F.when(text.contains(_NUMBER_TAG), unescaped).otherwise(text)
