"""Exact integer parsing and arithmetic, with or without Spark's ANSI mode."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.text import is_full_match

WIDE_INTEGER_TYPE = "decimal(38,0)"
_HIGH_UNIT = 1 << 32


def parse_long(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer; return null for any other input."""
    return F.when(is_full_match(text, "[+-]?[0-9]+"), text.try_cast("bigint"))


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as an integer; return null for any other input."""
    return F.when(
        is_full_match(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def to_wide_integer(value: Column | str) -> Column:
    """Cast a 64-bit integer to ``decimal(38,0)`` so that it can be summed without overflow."""
    return (F.col(value) if isinstance(value, str) else value).cast(WIDE_INTEGER_TYPE)


def wide_sum(value: Column | str) -> Column:
    """Sum 64-bit integers without overflow, regardless of the order of addition."""
    return F.sum(to_wide_integer(value))


def to_long_checked(value: Column) -> Column:
    """Cast a wide integer back to 64 bits, failing the job on overflow."""
    overflow_error = F.raise_error(
        F.concat(F.lit("Total does not fit in 64 bits: "), value.cast("string"))
    )
    return F.coalesce(
        value.try_cast("bigint"), F.when(value.isNotNull(), overflow_error)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def split_high_low(value: Column) -> tuple[Column, Column]:
    """Return the quotient and remainder of a 64-bit integer divided by 2**32."""
    return integer_divide(value, _HIGH_UNIT), value % _HIGH_UNIT


def sum_high_low(value: Column) -> tuple[Column, Column]:
    """Sum the high and low parts of 64-bit integers separately, for ``truncated_mean``.

    Like ``wide_sum``, this supports totals beyond 64 bits, but it is much faster over many small groups.
    """
    high, low = split_high_low(value)
    return F.sum(high), F.sum(low)


def truncated_mean(high: Column, low: Column, count: Column) -> Column:
    """Divide a ``sum_high_low`` result by a count, truncating toward zero (-7/2 is -3). A zero count gives null."""
    mean = F.when(high == 0, integer_divide(low, count)).otherwise(
        integer_divide(to_wide_integer(high) * _HIGH_UNIT + low, count)
    )
    return F.when(count > 0, mean)


def is_in_values(column: str, values: Collection[int]) -> Column:
    """Build an IN predicate. Unlike ``isin``, this avoids a JVM call for each of possibly thousands of integers."""
    return (
        F.expr(f"{column} IN ({', '.join(f'{value:d}' for value in values)})")
        if values
        else F.lit(False)
    )
