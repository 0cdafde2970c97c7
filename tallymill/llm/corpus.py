"""Corpus table schemas and helpers for loading, joining and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.workspace import persist_as_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# With a few numeric columns, this many rows take tens of megabytes.
_BROADCAST_ROWS = 1_000_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which has at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions in operators."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def get_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return one text per non-null ``doc_id``, keeping the lexicographically smallest for duplicate ids."""
    valid_docs = texts(documents).filter(F.col("doc_id").isNotNull())
    if not _has_duplicate_ids(valid_docs):
        return valid_docs
    return persist_as_table(
        valid_docs.groupBy("doc_id").agg(F.min("text").alias("text"))
    )


def in_sample(population: Column | int, size: int) -> Column:
    """Return a deterministic predicate that samples about ``size`` of ``population`` documents, or all if fewer.

    The text is hashed with the id so that rows with a null or duplicate id aren't all sampled together.
    """
    return (
        F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.lit(population), F.lit(1)))
        < size
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Persist and count a narrow numeric DataFrame, adding a broadcast hint if it has at most a million rows."""
    df = persist_as_table(df)
    return F.broadcast(df) if df.count() <= _BROADCAST_ROWS else df


def join_by_doc_id(
    documents: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow numeric ``lookup`` on ``doc_id``, broadcasting it if small to avoid shuffling the texts."""
    return documents.join(broadcast_if_small(lookup), "doc_id", how)


def filter_documents_by_id(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """Return one row of ``documents``, with all its columns, for each ``doc_id`` in ``kept``."""
    matched = join_by_doc_id(documents, kept.select("doc_id"), "left_semi")
    if _has_duplicate_ids(documents):
        matched = (
            matched.groupBy("doc_id")
            .agg(F.min_by(F.struct("*"), text_or_empty()).alias("row"))
            .select("row.*")
        )
    return select_columns_like(matched, documents)


def select_columns_like(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Select the columns of ``reference`` in the same order, quoting names to handle special characters."""
    return df.select(
        *("`{}`".format(name.replace("`", "``")) for name in reference.columns)
    )


def _has_duplicate_ids(documents: DataFrame) -> bool:
    """Check for duplicate ids by shuffling only ``doc_id``, so callers can skip shuffling texts if there are none."""
    return not documents.groupBy("doc_id").count().filter("count > 1").isEmpty()
