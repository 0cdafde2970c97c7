"""Inverted index search. A batch of queries is a mapping from query ID to query text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import skew_join
from tallymill.operators.ranking import top_n_per_key
from tallymill.session import create_local_df
from tallymill.sizing import measured

# Compare scores at this precision so that floating-point summation order cannot affect ties.
_SCORE_DECIMALS = 6


def tokenize_query(text: str) -> list[str]:
    """Split a query into words, using the same tokenization as indexed lines."""
    return [word for word in text.split(" ") if word]


def is_search_term(queries: Mapping[int, str]) -> Column:
    """Test whether a posting's word occurs in any query. Enables data skipping on a sorted index."""
    return F.col("word").isin(
        sorted({word for text in queries.values() for word in tokenize_query(text)})
    )


def find_files_with_all_words(
    postings: DataFrame, queries: Mapping[int, str]
) -> DataFrame:
    """Find the files that contain every word of a query, with the total number of ``hits``."""
    return (
        _join_search_terms(postings, queries)
        .groupBy("search_no", "file_id", "word_count")
        .agg(F.count("*").alias("words_found"), F.sum("occurrences").alias("hits"))
        .filter(F.col("words_found") == F.col("word_count"))
        .select("search_no", "file_id", "hits")
    )


def add_tfidf_weights(postings: DataFrame, files: DataFrame) -> DataFrame:
    """Add a TF-IDF ``weight``: occurrences * ln(total files / files containing the word)."""
    num_files = files.agg(F.count("*")).scalar()
    postings = measured(postings)
    doc_frequencies = measured(
        postings.groupBy("word").agg(F.count("*").alias("holders"))
    )
    weight = F.col("occurrences") * F.ln(num_files / F.col("holders"))
    return skew_join(postings, doc_frequencies, ["word"]).select(
        *postings.columns, weight.alias("weight")
    )


def rank_files(postings: DataFrame, queries: Mapping[int, str], n: int) -> DataFrame:
    """Return the top ``n`` files for each query, ranked by the summed ``weight`` of matching postings."""
    scores = (
        _join_search_terms(postings, queries)
        .groupBy("search_no", "file_id")
        .agg(F.sum("weight").alias("score"))
    )
    order_by = [F.round("score", _SCORE_DECIMALS).desc(), "file_id"]
    return top_n_per_key(scores, "search_no", order_by, n).select(
        "search_no", "place", "file_id", "score"
    )


def extract_file_keywords(postings: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` words for each file, ranked by ``weight``."""
    order_by = [F.round("weight", _SCORE_DECIMALS).desc(), "word"]
    return top_n_per_key(postings, "file_id", order_by, n).select(
        "file_id", "place", "word", "occurrences", "weight"
    )


def find_phrases(positions: DataFrame, phrases: Mapping[int, str]) -> DataFrame:
    """Find every position where a phrase's words appear consecutively within a line.

    Word occurrences are grouped by the phrase start position they imply, and a group containing
    every word is a match. This takes a single aggregation regardless of phrase length.
    """
    tokens = {phrase_id: tokenize_query(text) for phrase_id, text in phrases.items()}
    terms = create_local_df(
        positions.sparkSession,
        (
            (phrase_id, word, i, len(words))
            for phrase_id, words in tokens.items()
            for i, word in enumerate(words)
        ),
        "phrase_no int, word string, offset int, word_count int",
    )
    phrase_start = (F.col("word_no") - F.col("offset")).alias("word_no")
    return (
        skew_join(positions, terms, ["word"])
        .groupBy("phrase_no", "file_id", "line_no", phrase_start, "word_count")
        .count()
        .filter(F.col("count") == F.col("word_count"))
        .drop("count", "word_count")
    )


def _join_search_terms(postings: DataFrame, queries: Mapping[int, str]) -> DataFrame:
    distinct_words = {
        query_id: sorted(set(tokenize_query(text)))
        for query_id, text in queries.items()
    }
    terms = create_local_df(
        postings.sparkSession,
        (
            (query_id, word, len(words))
            for query_id, words in distinct_words.items()
            for word in words
        ),
        "search_no int, word string, word_count int",
    )
    return skew_join(postings, terms, ["word"])
