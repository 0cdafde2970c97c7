"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

Spark's ``date_trunc`` and ``unix_micros`` use the session time zone and shift timestamps that fall
into a daylight-saving gap. These functions only use calendar fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.numbers import integer_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
UNKNOWN_DAY = "unknown"


def to_epoch_hour(time: Column) -> Column:
    """Convert ``time`` to whole hours since the Unix epoch; times before the epoch are negative."""
    return F.unix_date(time.cast("date")).cast("bigint") * 24 + F.hour(time)


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + epoch_hour * F.expr(
        "INTERVAL 1 HOUR"
    )


def to_epoch_micros(time: Column) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    micros_of_minute = (F.extract(F.lit("SECOND"), time) * MICROS_PER_SECOND).cast(
        "bigint"
    )
    return (to_epoch_hour(time) * 60 + F.minute(time)) * (
        60 * MICROS_PER_SECOND
    ) + micros_of_minute


def micros_to_epoch_hour(micros: Column) -> Column:
    """Convert epoch microseconds to an epoch hour, rounding down."""
    return integer_divide(
        micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)), MICROS_PER_HOUR
    )


def micros_to_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_epoch_micros``."""
    return epoch_hour_to_timestamp(F.lit(0)) + micros * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def format_day(time: Column) -> Column:
    """Format a timestamp or date as yyyy-MM-dd, or ``unknown`` for null."""
    return F.coalesce(time.cast("date").cast("string"), F.lit(UNKNOWN_DAY))
