"""Pipeline from raw documents to training sequences: language filter, exact and near deduplication, mixing, packing."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from tallymill.llm.corpus import load
from tallymill.llm.queries import END_OF_DOCUMENT, SOURCE_WEIGHTS, tokenizer_file
from tallymill.workspace import temporary_tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that clearly match no known language."""
    return language_id.filter_by_language(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component of near duplicates (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and interleave documents to match the source weights. Upsampled copies keep the original id."""
    return mixing.resample(docs, mixing.mix_sources(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the packed sequences with their ids, numbered by bucket in row order."""
    return packing.pack_in_order(docs, tokenizer_file(), END_OF_DOCUMENT)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` in ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next stage's output has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return load(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with temporary_tables() as materialize:
            return materialize(stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)
