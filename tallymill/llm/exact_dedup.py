"""Sort-based exact deduplication, using only built-in Spark functions.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes equal texts
adjacent within each range, and every row is compared in full with its neighbour, so equality never
depends on a hash. The texts are shuffled once.

Each boundary also includes a hash of an id, so a huge duplicate group can span as many ranges as
needed. The resulting partial groups, at most two per range, are then merged by their full text.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.corpus import in_sample, filter_documents_by_id, texts
from tallymill.session import get_shuffle_partitions
from tallymill.workspace import persist_as_table

_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1_000_000
# A range boundary represents a text by this many leading bytes plus a digest, so its size is fixed.
_RANGE_BOUND_BYTES = 16


def find_exact_duplicates(
    documents: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Group the texts that are identical after lower-casing A-Z, and keep the smallest or largest id of each.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``,
    the digest of the normalised text. Null texts are treated as empty. Exactly one row per group is kept,
    even among identical rows. A row with a null id is kept only if all ids in its group are null. Other
    columns are ignored, and empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    agg_func, sort_order = (
        (F.min, F.asc_nulls_last) if keep == "smallest" else (F.max, F.desc_nulls_last)
    )
    runs = persist_as_table(
        _find_duplicate_runs(
            _partition_by_range(texts(documents)), sort_order("doc_id")
        )
    )

    # There are at most two partial groups per range, so the merged result is small enough to broadcast.
    partial_groups = runs.filter(F.col("cut_content").isNotNull())
    group_window = Window.partitionBy("cut_content")
    merged_groups = partial_groups.select(
        "range",
        "run",
        agg_func("keep_id").over(group_window).alias("united_id"),
        F.sum("group_size").over(group_window).alias("united_size"),
    )
    keep_id = F.coalesce("united_id", "keep_id")
    return runs.join(F.broadcast(merged_groups), ["range", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("united_size", "group_size").alias("group_size"),
        (F.col("leads") & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates`` with all their columns, one per non-null id."""
    return filter_documents_by_id(
        documents, find_exact_duplicates(documents, keep).filter("kept")
    )


def _with_dedup_keys(df: DataFrame) -> DataFrame:
    """Add the normalised bytes, a ``key`` shared by equal texts, and ``place``, that key salted with an id hash."""
    text = F.col("text")
    # On ASCII text, lower() only changes A-Z and is much faster than translate().
    normalised = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _RANGE_BOUND_BYTES)),
        2 * _RANGE_BOUND_BYTES,
        "0",
    )
    return (
        df.select("doc_id", normalised.cast("binary").alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("key", F.concat(prefix, "text_sha256"))
        .withColumn("place", F.concat("key", F.hex(F.hash("doc_id"))))
    )


def _sample_range_bounds(df: DataFrame, num_ranges: int) -> list[str]:
    """Return up to ``num_ranges - 1`` evenly spaced range boundaries from a bounded sample of salted keys."""
    sample_size = min(_MAX_SAMPLES, _SAMPLES_PER_RANGE * num_ranges)
    sample = (
        _with_dedup_keys(df.filter(in_sample(df.count(), sample_size)))
        .select("place")
        .distinct()
    )
    keys = sorted(row.place for row in sample.collect())
    return (
        sorted({keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )


def _partition_by_range(df: DataFrame) -> DataFrame:
    """Partition rows by ``range``, setting ``cut`` where a boundary falls within the row's duplicate group."""
    range_bounds = _sample_range_bounds(df, get_shuffle_partitions(df.sparkSession))
    lower_bounds = F.split(F.lit(",".join(["", *range_bounds])), ",")
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(range_bounds).bit_length() + 1))]
    )

    def binary_search_step(idx: Column, stride: Column) -> Column:
        return F.when(
            F.get(lower_bounds, idx + stride) <= F.col("place"), idx + stride
        ).otherwise(idx)

    def splits_group(bound_idx: Column) -> Column:
        return F.get(lower_bounds, bound_idx).startswith(F.col("key"))

    return (
        _with_dedup_keys(df)
        .withColumn("range", F.aggregate(strides, F.lit(0), binary_search_step))
        .withColumn(
            "cut", splits_group(F.col("range")) | splits_group(F.col("range") + 1)
        )
        .drop("key", "place")
        .repartitionById(len(range_bounds) + 1, "range")
    )


def _find_duplicate_runs(partitioned: DataFrame, tiebreaker: Column) -> DataFrame:
    """Sort each range and annotate its runs of equal texts. These windows need no additional shuffle."""
    content_window = Window.partitionBy("range").orderBy("content", tiebreaker)
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_window = Window.partitionBy("range", "run")
    is_run_start = F.col("leads")
    return (
        partitioned.withColumns(
            {
                "leads": ~F.col("content").eqNullSafe(
                    F.lag("content").over(content_window)
                ),
                "position": F.row_number().over(content_window),
            }
        )
        .withColumn(
            "cut_content", F.when(is_run_start & F.col("cut"), F.col("content"))
        )
        .drop("content", "cut")
        .withColumn("run", F.count_if(is_run_start).over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.max(F.when(is_run_start, F.col("doc_id"))).over(
                    run_window
                ),
                "group_size": F.count("*").over(run_window),
            }
        )
        .drop("position")
    )
