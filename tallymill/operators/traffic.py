"""Gateway traffic logs: tab-separated records of the bytes each phone sent and received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.clock import format_day, epoch_hour_to_timestamp
from tallymill.functions.numbers import (
    to_long_checked,
    parse_long,
    integer_divide,
    wide_sum,
    to_wide_integer,
)
from tallymill.functions.sketches import distinct_sketch
from tallymill.functions.text import evaluate_once, is_full_match
from tallymill.operators.ranking import top_n
from tallymill.operators.sliding import aggregate_windows
from tallymill.sizing import measured

# Zero-based field indexes in a log line.
TIME_FIELD = 0
PHONE_FIELD = 1
UP_FIELD = 8
DOWN_FIELD = 9

_MILLIS_PER_HOUR = 3_600_000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` and add its fields as typed columns. Supports streaming DataFrames.

    ``status`` is ``ok``, ``short`` (too few fields) or ``bad_number``. ``phone``, ``up_flow`` and
    ``down_flow`` are null unless it is ``ok``. ``logged_hour`` is the epoch hour of the line's
    timestamp, or null if the timestamp is not in 13-digit epoch milliseconds.
    """
    fields = F.split(F.rtrim("raw_line", F.lit("\t")), "\t", DOWN_FIELD + 2)
    parsed_fields = F.struct(
        F.size("_fields").alias("count"),
        F.get("_fields", TIME_FIELD).alias("time"),
        F.get("_fields", PHONE_FIELD).alias("phone"),
        parse_long(F.get("_fields", UP_FIELD)).alias("up_flow"),
        parse_long(F.get("_fields", DOWN_FIELD)).alias("down_flow"),
    )
    record = F.col("_record")
    is_valid = record["up_flow"].isNotNull() & record["down_flow"].isNotNull()
    status = (
        F.when(is_valid, "ok")
        .when(record["count"] <= DOWN_FIELD, "short")
        .otherwise("bad_number")
    )
    epoch_millis = F.when(
        is_full_match(record["time"], "[0-9]{13}"), record["time"].try_cast("bigint")
    )
    return (
        lines.withColumn("_fields", fields)
        .withColumn("_record", evaluate_once(parsed_fields))
        .select(
            *lines.columns,
            status.alias("status"),
            *(
                F.when(is_valid, record[name]).alias(name)
                for name in ("phone", "up_flow", "down_flow")
            ),
            integer_divide(epoch_millis, _MILLIS_PER_HOUR).alias("logged_hour"),
        )
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` and filter out invalid lines."""
    return parse_lines(lines).filter(F.col("status") == "ok")


def record_total_bytes() -> Column:
    """Return the sum of a record's upload and download bytes as a wide integer."""
    return to_wide_integer("up_flow") + to_wide_integer("down_flow")


def line_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``raw_line``, so duplicate detection avoids shuffling the full text."""
    return F.unhex(F.sha2("raw_line", 256))


def usage_day() -> Column:
    """Return a record's event date in UTC."""
    return format_day(epoch_hour_to_timestamp(F.col("logged_hour")))


def aggregate_flows(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate line counts and bytes by phone and any additional ``keys``. Fails on 64-bit overflow."""
    up_bytes = wide_sum("up_flow")
    down_bytes = wide_sum("down_flow")
    return records.groupBy("phone", *keys).agg(
        F.count("*").alias("line_count"),
        to_long_checked(up_bytes).alias("up_flow"),
        to_long_checked(down_bytes).alias("down_flow"),
        to_long_checked(up_bytes + down_bytes).alias("sum_flow"),
    )


def compute_file_quality(lines: DataFrame) -> DataFrame:
    """Count the invalid lines and the duplicates of earlier valid lines in each ``log_file``.

    A file's duplicate count is its valid lines minus the lines first seen in it. This takes two
    aggregations and no line-level join, so heavily duplicated lines do not cause skew.
    """
    digest = F.when(F.col("phone").isNotNull(), line_digest()).alias("digest")
    parsed = measured(
        parse_lines(lines).select("log_file", digest, "up_flow", "down_flow")
    )
    file_stats = parsed.groupBy("log_file").agg(
        F.count("*").alias("lines"),
        F.count("digest").alias("valid"),
        F.sum(record_total_bytes()).alias("flow"),
    )
    first_seen_stats = (
        parsed.dropna(subset="digest")
        .groupBy("digest", "up_flow", "down_flow")
        .agg(F.min("log_file").alias("log_file"))
        .groupBy("log_file")
        .agg(
            F.count("*").alias("firsts"),
            F.sum(record_total_bytes()).alias("first_flow"),
        )
    )
    return file_stats.join(first_seen_stats, "log_file", "left").select(
        "log_file",
        F.col("lines").alias("line_count"),
        (F.col("lines") - F.col("valid")).alias("invalid_lines"),
        (F.col("valid") - F.zeroifnull("firsts")).alias("resent_lines"),
        to_long_checked(F.zeroifnull("flow") - F.zeroifnull("first_flow")).alias(
            "resent_flow"
        ),
    )


def rank_top_phones(records: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` phones by total bytes, with each phone's share of overall traffic."""
    phone_totals = records.groupBy("phone").agg(
        F.sum(record_total_bytes()).alias("flow")
    )
    grand_total = phone_totals.agg(F.sum("flow").cast("double")).scalar()
    return top_n(phone_totals, [F.desc("flow"), "phone"], n).select(
        "place",
        "phone",
        to_long_checked(F.col("flow")).alias("sum_flow"),
        F.try_divide(F.col("flow").cast("double"), grand_total).alias("flow_share"),
    )


def find_peak_windows(records: DataFrame) -> DataFrame:
    """Find the sliding window with the most bytes for each phone, breaking ties by earliest start."""
    timestamped = records.filter(F.col("logged_hour").isNotNull())
    agg_exprs = {"flow": F.sum(record_total_bytes()), "line_count": F.count("*")}
    windows = aggregate_windows(timestamped, "phone", F.col("logged_hour"), agg_exprs)
    peak_window = F.max(
        F.struct("flow", (-F.col("window_hour")).alias("earliness"), "line_count")
    )
    return windows.groupBy("phone").agg(
        epoch_hour_to_timestamp(-peak_window["earliness"]).alias("log_ts"),
        to_long_checked(peak_window["flow"]).alias("sum_flow"),
        peak_window["line_count"].alias("line_count"),
    )


def build_phone_sketches(records: DataFrame) -> DataFrame:
    """Compute the line count and an HLL sketch of phones for each ``log_file``."""
    return records.groupBy("log_file").agg(
        F.count("*").alias("line_count"), distinct_sketch("phone").alias("phone_sketch")
    )


def estimate_active_phones(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct phone count per file (scope ``file``) and across all files (scope ``all``)."""
    per_file = sketches.select(
        F.lit("file").alias("scope"), "log_file", "line_count", "phone_sketch"
    )
    overall = sketches.agg(
        F.lit("all"),
        F.lit(""),
        F.zeroifnull(F.sum("line_count")),
        F.hll_union_agg("phone_sketch"),
    )
    return per_file.union(overall).select(
        "scope",
        "log_file",
        "line_count",
        F.hll_sketch_estimate("phone_sketch").alias("phone_count"),
    )


def find_heavy_hitters(records: DataFrame, share: float = 0.001) -> DataFrame:
    """Report every phone with at least ``share`` of the lines, and none with less than half that.

    Each task builds a frequent-items sketch, which avoids a shuffle by phone. The sketch is sized
    to keep the estimation error below ``share / 4`` of the total line count.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1.")
    frequent_items = F.expr(
        f"approx_top_k(phone, {int(2 / share) + 1}, {int(16 / share)})"
    )
    return (
        records.agg(frequent_items.alias("frequent"), F.count("*").alias("total_lines"))
        .select(F.inline("frequent").alias("phone", "line_estimate"), "total_lines")
        .filter(F.col("line_estimate") >= 0.75 * share * F.col("total_lines"))
    )
