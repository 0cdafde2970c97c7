import math
import re

import pytest
from pyspark.errors import PySparkException

from tallymill.errors import InvalidInputError
from tallymill.jobs import text_index
from tallymill.jobs.text_index import TextIndex
from tallymill.operators import index
from tallymill.queries.text import index_size_approx
from tallymill.queries.text_sql import TERM_COUNTS
from tallymill.session import get_shuffle_partitions
from tests.support import (
    assert_rows_equal,
    make_dataset,
    connect_duckdb,
    get_query_plan,
    write_lines,
)


def files(spark, texts):
    return make_dataset(
        spark, "text_lines", [(file_id, 1, text) for file_id, text in texts.items()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return TextIndex(spark, str(tmp_path / "index"))


def test_indexes_directory_using_ids_from_file_names(stored, tmp_path):
    write_lines(tmp_path / "texts/0.txt", ["red fish blue fish", ""])
    write_lines(tmp_path / "texts/2.txt", ["blue", "  "])
    write_lines(tmp_path / "texts/10.txt", ["sky", "blue  fish"])
    stored.add_folder(str(tmp_path / "texts"), positions=True)

    assert_rows_equal(
        index.posting_lists(index.posting_pages(stored.postings(), page_bits=2)),
        [
            ("", "0:1,10:1", 2, 2),
            ("blue", "0:1,2:1,10:1", 3, 3),
            ("fish", "0:2,10:1", 2, 3),
            ("red", "0:1", 1, 1),
            ("sky", "10:1", 1, 1),
        ],
    )
    assert_rows_equal(
        stored.search_phrases({1: "blue fish", 2: "sky blue", 3: ""}),
        [(1, 0, 1, 3), (1, 10, 2, 1)],
    )


def test_posting_lists_shuffle_once_and_scale_partitions_with_index_size(
    spark, stored, monkeypatch
):
    stored.add_files(files(spark, {1: "a b", 2: "a"}))
    assert re.findall(
        r"hashpartitioning\((\w+)#", get_query_plan(stored.posting_lists())
    ) == ["word"]

    monkeypatch.setattr(text_index, "_STORED_BYTES_PER_TASK", 16)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(word#\d+, (\d+)\)", get_query_plan(stored.posting_lists())
    )
    assert int(num_partitions) > get_shuffle_partitions(spark)


def test_only_skewed_words_are_partitioned_by_page(spark, stored, monkeypatch):
    ids = [page << index.PAGE_BITS for page in range(40)]
    stored.add_files(files(spark, {file_id: f"the w{file_id}" for file_id in ids}))
    captured_dfs = []
    original_posting_pages = index.posting_pages
    monkeypatch.setattr(
        index,
        "posting_pages",
        lambda df: captured_dfs.append(df) or original_posting_pages(df),
    )
    monkeypatch.setattr(text_index, "_POSTINGS_PER_TASK", 10)

    rare_word_rows = [(f"w{file_id}", f"{file_id}:1", 1, 1) for file_id in ids]
    assert_rows_equal(
        stored.posting_lists(),
        [("the", ",".join(f"{file_id}:1" for file_id in ids), 40, 40), *rare_word_rows],
    )
    (skewed_df,) = (df for df in captured_dfs if "Exchange" not in get_query_plan(df))
    assert_rows_equal(skewed_df.select("word"), [("the",)] * 40)


@pytest.mark.parametrize("postings_per_task", [0, 100])
def test_posting_lists_handle_null_empty_and_duplicate_lines(
    spark, stored, monkeypatch, postings_per_task
):
    monkeypatch.setattr(text_index, "_POSTINGS_PER_TASK", postings_per_task)
    assert_rows_equal(stored.posting_lists(), [])
    lines = [
        (70_000, 1, "a"),
        (70_000, 1, "a"),
        (9, 1, "a  b"),
        (-3, 1, "a"),
        (4, 1, ""),
        (5, 1, " "),
        (6, 1, None),
    ]
    stored.add_files(make_dataset(spark, "text_lines", [*lines, (None, 1, "b")]))

    expected = [
        ("", "4:1,9:1", 2, 2),
        ("a", "-3:1,9:1,70000:2", 3, 4),
        ("b", "1,9:1", 2, 2),
    ]
    assert_rows_equal(stored.posting_lists(), expected)
    assert_rows_equal(
        index.posting_lists(index.posting_pages(stored.postings())), expected
    )


def test_file_name_without_id_fails_job(stored, tmp_path):
    write_lines(tmp_path / "texts/notes.txt", ["word"])
    with pytest.raises(PySparkException, match="notes.txt"):
        stored.add_folder(str(tmp_path / "texts"))


def test_add_files_upserts_whole_files_idempotently(spark, stored):
    first_version = stored.add_files(
        files(spark, {1: "a b", 2: "a b", 3: "a b", 4: " "}), positions=True
    )
    for _ in range(2):
        stored.add_files(files(spark, {2: "b a a", 3: " ", 4: "c", 5: "a"}))

    expected = [
        ("a", 1, 1, "kept"),
        ("b", 1, 1, "kept"),
        ("a", 2, 2, "replaced"),
        ("b", 2, 1, "replaced"),
        ("c", 4, 1, "replaced"),
        ("a", 5, 1, "added"),
    ]
    assert_rows_equal(stored.postings_since(first_version), expected)
    assert_rows_equal(stored.search_all_words({7: "a b a"}), [(7, 1, 2), (7, 2, 3)])
    assert_rows_equal(
        stored.search_ranked({7: "a"}, count=2),
        [(7, 1, 2, 2 * math.log(5 / 3)), (7, 2, 1, math.log(5 / 3))],
    )
    assert_rows_equal(
        stored.search_phrases({1: "a b", 2: "a a"}), [(1, 1, 1, 1), (2, 2, 1, 2)]
    )
    stored.compact()
    assert_rows_equal(stored.postings_since(first_version), expected)


def test_search_pushes_down_word_filter(spark, stored):
    stored.add_files(files(spark, {1: "a b c"}))
    assert "In(word, [a,b])" in get_query_plan(stored.search_all_words({1: "b a"}))
    with pytest.raises(InvalidInputError, match="without word positions"):
        stored.search_phrases({1: "a b"})


def test_merged_partial_term_counts_match_full_counts(spark):
    first_df = files(spark, {1: "a a b", 2: "a"})
    second_df = files(spark, {2: "a c"})
    merged_df = index.merge_postings(
        index.count_terms(first_df).union(index.count_terms(second_df))
    )
    assert_rows_equal(merged_df, index.count_terms(first_df.union(second_df)).collect())


def test_size_estimates_are_within_five_percent(spark, data_dir):
    sizes_sql = (
        f"SELECT sum(occurrences), count(DISTINCT word), count(*) FROM ({TERM_COUNTS})"
    )
    (exact,) = connect_duckdb(data_dir).sql(sizes_sql).fetchall()
    estimate = index_size_approx(spark, data_dir).first()
    assert estimate.total_words == exact[0]
    assert estimate[1:] == pytest.approx(exact[1:], rel=0.05)


def test_empty_index_has_size_zero(spark, empty_dir):
    assert_rows_equal(index_size_approx(spark, empty_dir), [(0, 0, 0)])


def test_rejects_duplicate_file_ids(stored, tmp_path):
    write_lines(tmp_path / "texts/17.txt", ["red cat", "big dog"])
    write_lines(tmp_path / "texts/17.1.txt", ["blue fish", "big dog"])
    with pytest.raises(
        InvalidInputError, match="17.1.txt and .*17.txt both have the file id 17"
    ):
        stored.add_folder(str(tmp_path / "texts"), positions=True)


def test_reindexing_emptied_file_removes_its_postings(stored, tmp_path):
    write_lines(tmp_path / "first/1.txt", ["old"])
    write_lines(tmp_path / "first/2.txt", ["kept"])
    write_lines(tmp_path / "second/1.txt", [])
    for batch_dir in ("first", "second"):
        stored.add_folder(str(tmp_path / batch_dir))
    assert_rows_equal(stored.postings(), [("kept", 2, 1)])
