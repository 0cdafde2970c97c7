"""Inverted index and filler format reports on the ``text_lines`` and ``filler_lines`` datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.filler_table import FillerTable
from tallymill.jobs.text_index import TextIndex
from tallymill.operators import filler, index, search
from tallymill.sources.datasets import load
from tallymill.sources.filler_files import read_keyed_filler_text, write_filler_text
from tallymill.sources.text_files import write_delimited
from tallymill.workspace import materialize, new_work_path

ALL_WORD_SEARCHES = {
    1: "lomi tave",
    2: "dorim kelu brani",
    3: "Lomi vrano",
    4: "lomi qqq",
}
RANKED_SEARCHES = {1: "dorim kelu", 2: "nakel fomel vrano", 3: "Lomi qqq"}
PHRASES = {1: "lomi tave", 2: "ul ek oth", 3: "ul ul"}
KEYWORDS_PER_FILE = 5
FILLER_SEED = 42


def _build_text_index(
    spark: SparkSession, data_dir: str, *, positions: bool = False
) -> TextIndex:
    text_index = TextIndex(spark, new_work_path(spark, "index"))
    text_index.add_files(load(spark, data_dir, "text_lines"), positions=positions)
    return text_index


def term_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per file."""
    return index.count_terms(load(spark, data_dir, "text_lines"))


def index_posting_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each term's posting list into pages of bounded length."""
    return index.posting_pages(term_file_counts(spark, data_dir))


def inverted_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the plain-text files, then upsert the new and updated filler-encoded files."""
    text_index = TextIndex(spark, new_work_path(spark, "index"))
    first_revision = text_index.add_files(load(spark, data_dir, "text_lines"))
    text_index.add_files(filler.decode_lines(load(spark, data_dir, "filler_lines")))
    return text_index.postings_since(first_revision)


def index_search_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a persisted index for files containing all terms of each query."""
    return _build_text_index(spark, data_dir).search_all_words(ALL_WORD_SEARCHES)


def index_search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a persisted index for the ten most relevant files per query."""
    return _build_text_index(spark, data_dir).search_ranked(RANKED_SEARCHES)


def index_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a persisted positional index for exact phrases."""
    return _build_text_index(spark, data_dir, positions=True).search_phrases(PHRASES)


def index_file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each file's top keywords by TF-IDF weight."""
    lines = load(spark, data_dir, "text_lines")
    postings = index.count_terms(lines).filter(F.col("word") != "")
    return search.extract_file_keywords(
        search.add_tfidf_weights(postings, lines.select("file_id").distinct()),
        KEYWORDS_PER_FILE,
    )


def index_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the index before building it."""
    return index.estimate_index_size(load(spark, data_dir, "text_lines"))


def filler_text_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plain-text lines to files in the filler format and return the encoded lines."""
    lines = load(spark, data_dir, "text_lines").orderBy(*filler.LINE_KEY)
    encoded_lines = materialize(filler.encode_lines(lines, FILLER_SEED))
    write_delimited(encoded_lines, new_work_path(spark, "filler-text"), ["stored_text"])
    return encoded_lines


def filler_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the encoded lines into a table, append the plain-text lines as a second batch, and read both back."""
    table = FillerTable(spark, new_work_path(spark, "filler-table"))
    table.append_stored(load(spark, data_dir, "filler_lines"), delivery_no=1)
    table.append_lines(
        load(spark, data_dir, "text_lines"), delivery_no=2, seed=FILLER_SEED
    )
    return table.read().select(
        "delivery_no", *filler.LINE_KEY, F.rtrim("line_text").alias("read_text")
    )


def filler_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plain-text lines in the filler format, read them back, and flag mismatches."""
    lines = load(spark, data_dir, "text_lines")
    path = new_work_path(spark, "filler-text")
    write_filler_text(lines, path, FILLER_SEED, keyed=True)
    return filler.flag_roundtrip_mismatches(lines, read_keyed_filler_text(spark, path))


def filler_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the encoded files, checking each filler marker against the word count of the preceding run."""
    return filler.audit_files(load(spark, data_dir, "filler_lines"))
