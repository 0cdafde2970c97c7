"""A persistent inverted index that supports incremental updates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import InvalidInputError
from tallymill.operators import index, search
from tallymill.operators.joins import has_hot_key, skew_join
from tallymill.sizing import repartition_by_size
from tallymill.sources import text_files
from tallymill.sources.store import Store, Table, Transaction


def sort_by_word(rows: DataFrame) -> DataFrame:
    """Sort each output file by word, enabling data skipping without sending a frequent word to a single task."""
    return rows.sortWithinPartitions("word", "file_id")


_POSTINGS = Table(
    "postings",
    "word string, file_id bigint, occurrences bigint, revision bigint",
    layout=sort_by_word,
)
_POSITIONS = Table(
    "positions",
    "word string, file_id bigint, line_no bigint, word_no int, revision bigint",
    layout=sort_by_word,
)
_FILES = Table(
    "files", "file_id bigint, revision bigint, first_revision bigint", keys=("file_id",)
)

# Target input size per task when building posting lists. A stored posting takes a few bytes.
_POSTINGS_PER_TASK = 1 << 20
_STORED_BYTES_PER_TASK = 4 << 20


class TextIndex:
    """An index of postings, and optionally word positions, for text files with numeric IDs.

    Each batch of files creates a *revision*. Its postings are appended, and a small table tracks the
    current revision of each file, so the cost of an update depends only on the size of the batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path)

    def add_folder(self, path: str, *, positions: bool = False) -> int:
        """Index the text files in ``path``, which are named by ID, such as ``17.txt``.

        Duplicate file IDs are rejected. A file replaces its earlier version even if it is empty.
        """
        file_ids_df = text_files.list_file_ids(self._store.spark, path)
        needs_line_numbers = self._keeps_positions(self._store.begin(), positions)
        reader = (
            text_files.read_numbered_lines
            if needs_line_numbers
            else text_files.read_lines
        )
        lines_df = reader(self._store.spark, path).withColumn(
            "file_id", text_files.file_id(F.col("file_path"))
        )
        return self.add_files(
            lines_df.withColumnRenamed("line", "line_text"),
            positions=positions,
            delivered=file_ids_df,
        )

    def add_files(
        self,
        lines: DataFrame,
        *,
        positions: bool = False,
        delivered: DataFrame | None = None
    ) -> int:
        """Index complete files, replacing any earlier versions, and return the new revision.

        The first batch determines whether the index stores word positions. ``delivered`` optionally lists
        each ``file_id`` in the batch once, so that empty files are included.
        """
        transaction = self._store.begin()
        revision = transaction.version + 1
        revision_columns = {"revision": F.lit(revision)}
        if self._keeps_positions(transaction, positions):
            transaction.write(
                _POSITIONS, index.word_positions(lines).withColumns(revision_columns)
            )
        # Lines without words produce a null-word posting, so all file IDs can be derived from the postings.
        postings_df = transaction.write(
            _POSTINGS,
            index.count_terms(lines, keep_wordless=True).withColumns(revision_columns),
        )
        if delivered is None:
            delivered = postings_df.select("file_id").distinct()
        files_df = delivered.join(transaction.read(_FILES), "file_id", "left")
        transaction.write(
            _FILES,
            files_df.withColumns(revision_columns).fillna(revision, ["first_revision"]),
        )
        transaction.commit()
        return revision

    def postings(self) -> DataFrame:
        """Return the current postings."""
        return _read_current_revisions(
            self._store.begin(), _POSTINGS, F.col("word").isNotNull()
        )

    def posting_lists(self) -> DataFrame:
        """Return the current ``index.posting_lists``.

        A single shuffle by word is used both to build a word's pages and to concatenate them. Only hot keys,
        which would overload a task, have their pages built across the cluster and shuffled again.
        """
        postings_df = self.postings()
        # A word has at most one posting per file, so hot keys are only possible above this file count.
        may_have_hot_keys = self._store.read(_FILES).count() > _POSTINGS_PER_TASK
        is_hot = has_hot_key(postings_df, "word") if may_have_hot_keys else F.lit(False)
        partitioned_df = repartition_by_size(
            postings_df.filter(~is_hot), "word", _STORED_BYTES_PER_TASK
        )
        hot_lists_df = index.posting_lists(
            index.posting_pages(postings_df.filter(is_hot))
        )
        return index.posting_lists(index.posting_pages(partitioned_df)).unionByName(
            hot_lists_df
        )

    def postings_since(self, revision: int) -> DataFrame:
        """Return the current postings and whether each file was kept, added or replaced since ``revision``."""
        transaction = self._store.begin()
        origin = (
            F.when(F.col("revision") <= revision, "kept")
            .when(F.col("first_revision") > revision, "added")
            .otherwise("replaced")
        )
        postings_df = transaction.read(_POSTINGS, F.col("word").isNotNull())
        current_df = skew_join(
            postings_df, transaction.read(_FILES), ["file_id", "revision"]
        )
        return current_df.select(
            "word", "file_id", "occurrences", origin.alias("origin")
        )

    def search_all_words(self, searches: Mapping[int, str]) -> DataFrame:
        """For each query, find the files that contain all of its words."""
        postings_df = _read_current_revisions(
            self._store.begin(), _POSTINGS, search.is_search_term(searches)
        )
        return search.find_files_with_all_words(postings_df, searches)

    def search_ranked(self, searches: Mapping[int, str], count: int = 10) -> DataFrame:
        """Find the top ``count`` files for each query, ranked by TF-IDF."""
        transaction = self._store.begin()
        postings_df = _read_current_revisions(
            transaction, _POSTINGS, search.is_search_term(searches)
        )
        return search.rank_files(
            search.add_tfidf_weights(postings_df, transaction.read(_FILES)),
            searches,
            count,
        )

    def search_phrases(self, phrases: Mapping[int, str]) -> DataFrame:
        """Find every occurrence of each phrase."""
        transaction = self._store.begin()
        self._keeps_positions(transaction, wanted=True)
        return search.find_phrases(
            _read_current_revisions(
                transaction, _POSITIONS, search.is_search_term(phrases)
            ),
            phrases,
        )

    def compact(self) -> None:
        """Rewrite the index, dropping stale file revisions."""
        transaction = self._store.begin()
        for table in (_POSTINGS, _POSITIONS):
            if transaction.was_written(table):
                transaction.replace(
                    table, _drop_stale_revisions(transaction, transaction.read(table))
                )
        transaction.commit()

    @staticmethod
    def _keeps_positions(transaction: Transaction, wanted: bool) -> bool:
        if transaction.version == 0:
            return wanted
        has_positions = transaction.was_written(_POSITIONS)
        if wanted and not has_positions:
            raise InvalidInputError("This index was built without word positions.")
        return has_positions


def _read_current_revisions(
    transaction: Transaction, table: Table, predicate: Column
) -> DataFrame:
    return _drop_stale_revisions(transaction, transaction.read(table, predicate)).drop(
        "revision"
    )


def _drop_stale_revisions(transaction: Transaction, rows: DataFrame) -> DataFrame:
    if transaction.version <= 1:
        return rows
    return skew_join(
        rows, transaction.read(_FILES), ["file_id", "revision"], "left_semi"
    ).select(rows.columns)
