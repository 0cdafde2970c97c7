"""Build an inverted index from lines of text (``file_id``, ``line_text``).

A *posting* is a row of ``word``, ``file_id`` and ``occurrences``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.sketches import distinct_sketch
from tallymill.functions.text import tokenize_for_index, tokenize_for_search

# A page of a posting list covers 2**16 consecutive file ids, which bounds its length.
PAGE_BITS = 16


def count_terms(lines: DataFrame, *, keep_wordless: bool = False) -> DataFrame:
    """Build postings of per-file term counts. With ``keep_wordless``, lines without words count under a null word."""
    explode = F.explode_outer if keep_wordless else F.explode
    words = lines.select(
        explode(tokenize_for_index(F.col("line_text"))).alias("word"), "file_id"
    )
    return words.groupBy("word", "file_id").agg(F.count("*").alias("occurrences"))


def merge_postings(postings: DataFrame) -> DataFrame:
    """Merge partial postings by summing occurrences per word and file."""
    return postings.groupBy("word", "file_id").agg(
        F.sum("occurrences").alias("occurrences")
    )


def word_positions(lines: DataFrame) -> DataFrame:
    """Return every searchable word with its line and its 1-based position in that line, ``word_no``."""
    words = lines.select(
        "file_id",
        "line_no",
        F.posexplode(tokenize_for_search(F.col("line_text"))).alias("offset", "word"),
    )
    return words.select(
        "word", "file_id", "line_no", (F.col("offset") + 1).alias("word_no")
    )


def posting_pages(postings: DataFrame, page_bits: int = PAGE_BITS) -> DataFrame:
    """Format each word's postings as ``file_id:count`` lists, one row per page of file ids."""
    entry = F.struct(
        "file_id", F.concat_ws(":", "file_id", "occurrences").alias("text")
    )
    entries = F.sort_array(F.collect_list(entry))
    return postings.groupBy(
        "word", F.shiftright("file_id", page_bits).alias("page_no")
    ).agg(
        F.array_join(entries["text"], ",").alias("postings"),
        F.count("*").alias("file_count"),
        F.sum("occurrences").alias("total_count"),
    )


def posting_lists(pages: DataFrame) -> DataFrame:
    """Concatenate each word's pages into a single posting list.

    Postings are already sorted and formatted per page. Row size still grows with the number
    of files, so very large indexes should be consumed by page.
    """
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "postings")))
    return pages.groupBy("word").agg(
        F.array_join(sorted_pages["postings"], ",").alias("postings"),
        F.sum("file_count").alias("file_count"),
        F.sum("total_count").alias("total_count"),
    )


def summarize_words(postings: DataFrame) -> DataFrame:
    """Return each word's file count, total count and top file by occurrences, breaking ties by lowest id."""
    # Bitwise NOT reverses the id sort order without overflowing.
    top_posting = F.max(
        F.struct("occurrences", F.bitwise_not("file_id").alias("flipped_id"))
    )
    return postings.groupBy("word").agg(
        F.count("*").alias("file_count"),
        F.sum("occurrences").alias("total_count"),
        F.bitwise_not(top_posting["flipped_id"]).alias("top_file_id"),
    )


def estimate_index_size(lines: DataFrame) -> DataFrame:
    """Estimate the index's word and posting counts in a single pass that shuffles only sketches."""
    return lines.withColumn(
        "word", F.explode(tokenize_for_index(F.col("line_text")))
    ).agg(
        F.count("*").alias("total_words"),
        F.hll_sketch_estimate(distinct_sketch("word")).alias("distinct_words"),
        F.hll_sketch_estimate(distinct_sketch("word", "file_id")).alias(
            "posting_count"
        ),
    )
