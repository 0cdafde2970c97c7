"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated for as many epochs as its target requires,
and split into blocks with a fixed word count. A van der Corput sequence, mapped through the sources'
cumulative weights, assigns a source to each slot in the mixture, and a source's n-th slot gets its n-th
block. This keeps every contiguous range of the mixture, not just the total, close to the target proportions.
"""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.corpus import join_by_doc_id, text_or_empty, select_columns_like
from tallymill.operators.joins import skew_join
from tallymill.operators.ordering import add_row_numbers, add_prefix_sum
from tallymill.session import create_local_df
from tallymill.workspace import materialize, persist_as_table


class Mixture(NamedTuple):
    """A mixing plan: the word spans sampled from each document and their positions in the output."""

    # One row per input row: row_id, doc_id, size, source_size, target.
    documents: DataFrame
    # One row per word span in a slot: slot, offset (in the slot), row_id, doc_id, epoch, start (in the document), words.
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled across all epochs)."""
        sampled_words = self.pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
        return (
            self.documents.join(sampled_words, "row_id", "left")
            .fillna({"taken": 0})
            .drop("row_id")
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus's word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping by source (missing sources get 0) or a sequence that is cycled over the
    sources in code point order. Each target is capped at ``max_epochs`` times the source's size, and the
    excess is redistributed to the other sources by weight. Each source contributes its target rounded to
    a whole word, so its last block may be partial. Words are split on ASCII whitespace.

    A null source is treated as a regular source and sorts last. Null or blank text has size 0 and is not
    sampled. Each row is a separate document, even if its id is null or duplicated. Other columns are
    ignored, and empty input gives an empty mixture. The result is deterministic for the given rows and
    ``seed``, regardless of row order or partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_epochs < 1
        or block_words < 1
    ):
        raise ValueError(
            "Give some weights. They and share can't be negative, nor epochs and blocks below 1."
        )
    doc_sizes = persist_as_table(
        documents.select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            _source_key().alias("source"),
            F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
            .cast("bigint")
            .alias("size"),
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        materialize(_with_weights(source_sizes, weights)), share, max_epochs
    )
    sources = sources.withColumn("quota", F.round("target").cast("bigint"))
    sources = sources.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    sources = add_prefix_sum(sources, ["source"], "source_size", "words_before")
    sources = persist_as_table(
        add_prefix_sum(sources, ["source"], "blocks", "blocks_before")
    )

    # Rows that tie on the other keys are interchangeable. row_id lets the sort spread them across tasks to avoid skew.
    sort_keys = [
        "source",
        F.xxhash64("doc_id", F.lit(seed)),
        "doc_id",
        "size",
        "row_id",
    ]
    doc_positions = skew_join(
        add_prefix_sum(doc_sizes, sort_keys, "size", "position"), sources, ["source"]
    )
    spans = _split_into_blocks(doc_positions, max_epochs, block_words).join(
        _schedule_blocks(sources), ["source", "block"]
    )
    return Mixture(
        doc_positions.select("row_id", "doc_id", "size", "source_size", "target"),
        spans.select("slot", "offset", "row_id", "doc_id", "epoch", "start", "words"),
    )


def resample(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``documents`` as many times as ``mixture`` samples it, dropping rows with a null id.

    Text is never truncated: the one partially sampled document per source has its repeat count rounded
    to the nearest integer. Rows are returned in mixture order, each repeat at the position of its first word.
    """
    position_col = f"place_{uuid.uuid4().hex}"
    doc_sizes = mixture.documents.groupBy("doc_id").agg(F.sum("size").alias("size"))
    repeats = (
        mixture.pieces.groupBy("doc_id", "epoch")
        .agg(
            F.sum("words").alias("words"),
            F.min(F.struct("slot", "offset")).alias(position_col),
        )
        .withColumn("taken", F.sum("words").over(Window.partitionBy("doc_id")))
        .join(doc_sizes, "doc_id")
        .filter(F.col("epoch") < F.round(F.try_divide("taken", "size")))
    )
    resampled = join_by_doc_id(documents, repeats.select("doc_id", position_col))
    return select_columns_like(
        resampled.orderBy(f"{position_col}.slot", f"{position_col}.offset"), documents
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null string key that sorts a null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        weight_lookup = weights_df.withColumn("source", _source_key())
        return sources.join(F.broadcast(weight_lookup), "source", "left").fillna(
            {"weight": 0.0}
        )
    weight_array = F.lit([float(weight) for weight in weights])
    indexed_sources = add_row_numbers(sources, ["source"], "no")
    return indexed_sources.withColumn(
        "weight", F.get(weight_array, (F.col("no") % len(weights)).cast("int"))
    ).drop("no")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the capped sources' excess.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every source.

    The first 2^b van der Corput points are the multiples of 2^-b in bit-reversed order. Each source gets
    an interval containing one point per block. Points outside all intervals are skipped, so slots are
    increasing but not consecutive. The range join of points to intervals runs as an equi-join on bins
    (``cell``) of the average interval length, giving at most about two pairs per point regardless of weight skew.
    """
    total_blocks, source_count = sources.agg(
        F.zeroifnull(F.sum("blocks")), F.count("*")
    ).first()
    bin_size = total_blocks // max(source_count, 1) + 1
    bit_count = max(total_blocks - 1, 1).bit_length()
    bit_reversed_id = sum(
        F.shiftleft(F.shiftright("id", bit).bitwiseAND(1), bit_count - 1 - bit)
        for bit in range(bit_count)
    )
    points = sources.sparkSession.range(1 << bit_count).select(
        F.col("id").alias("slot"), bit_reversed_id.alias("point")
    )

    def get_bin(point_expr: str) -> Column:
        return F.expr(f"({point_expr}) div {bin_size}")

    bin_range = F.sequence(
        get_bin("blocks_before"), get_bin("blocks_before + blocks - 1")
    )
    source_bins = sources.filter("blocks > 0").select(
        "source", "blocks_before", "blocks", F.explode(bin_range).alias("cell")
    )
    slots = (
        skew_join(
            points.withColumn("cell", get_bin("point")),
            persist_as_table(source_bins),
            ["cell"],
        )
        .filter("point >= blocks_before AND point < blocks_before + blocks")
        .select("source", "slot")
    )
    return add_row_numbers(slots, ["slot"], "block", within=["source"])


def _split_into_blocks(
    doc_positions: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Repeat each document in its source's stream once per epoch, up to the quota, and split at block boundaries."""
    return (
        doc_positions.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn("first", F.expr("epoch * source_size + position - words_before"))
        .withColumn("end", F.expr("least(first + size, quota)"))
        .filter("first < end")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(first div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .withColumn("begin", F.expr(f"greatest(first, block * {block_words})"))
        .withColumns(
            {
                "offset": F.expr(f"begin - block * {block_words}"),
                "start": F.expr("begin - first"),
                "words": F.expr(f"least(end, (block + 1) * {block_words}) - begin"),
            }
        )
    )
