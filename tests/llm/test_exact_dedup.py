from collections import defaultdict

import pytest

from tallymill.llm import exact_dedup, queries, queries_sql
from tallymill.llm.corpus import in_sample, texts
from tests.llm.corpora import lowercase_ascii, sha256, table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_query_plan,
    sample_dir,
)

LONG_TEXT = "x" * 300_000
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Éa"),
        (5, "éA"),
        (6, "ÉA"),
        (7, "K"),
        (8, "K"),
        (9, "k"),
        (-4, "k"),
    ],
    *[
        (10, LONG_TEXT + "a"),
        (11, LONG_TEXT + "b"),
        (12, LONG_TEXT.upper() + "A"),
        (13, "twice"),
        (13, "twice"),
    ],
    *[(14, "a\0"), (15, "a"), (None, "k"), (None, "no id")],
    *((i, "The crowd" if i % 2 else "the CROWD") for i in range(100, 400)),
]


def brute_force_dedup(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), sha256(text)


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_edge_cases_match_brute_force(spark, large_data_plans, keep, best):
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(table(spark, EDGE_CASE_ROWS), keep),
        brute_force_dedup(EDGE_CASE_ROWS, best),
    )


def test_report_matches_sql(spark):
    data_dir = sample_dir("sf0.01")
    connect_duckdb(data_dir).read_parquet(f"{data_dir}/documents.parquet").create_view(
        "documents"
    )
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), queries_sql.EXACT_COPIES, data_dir
    )


def test_hot_key_is_split_across_ranges_in_one_shuffle(spark):
    partitioned_df = exact_dedup._partition_by_range(
        texts(spark.range(4000).selectExpr("id AS doc_id", "'same' AS text"))
    )
    assert (
        max(row["count"] for row in partitioned_df.groupBy("range").count().collect())
        < 1000
    )
    plan = get_query_plan(
        exact_dedup._find_duplicate_runs(partitioned_df, partitioned_df["doc_id"])
    )
    assert plan.count(") Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_duplicate_ids_do_not_skew_sampling_or_partitioning(spark, doc_id):
    texts_df = texts(
        spark.range(20_000).selectExpr(f"{doc_id} AS doc_id", "string(id) AS text")
    )
    assert 50 < texts_df.filter(in_sample(20_000, 100)).count() < 200
    assert (
        max(
            row["count"]
            for row in exact_dedup._partition_by_range(texts_df)
            .groupBy("range")
            .count()
            .collect()
        )
        < 5000
    )


def test_drop_exact_duplicates_preserves_all_columns(spark):
    documents_df = table(
        spark, [(1, "a"), (2, "A"), (3, None), (4, ""), (5, "b"), (5, "b"), (None, "c")]
    )
    deduped_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "kept"),
        [(1, "a", "extra"), (3, None, "extra"), (5, "b", "extra")],
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(table(spark, [])).isEmpty()
