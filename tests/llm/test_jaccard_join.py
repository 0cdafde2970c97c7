import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import jaccard_join, queries
from tallymill.llm.components import connected_components
from tallymill.llm.count_tree import CountTree
from tallymill.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tallymill.llm.shingles import compute_word_log_counts
from tallymill.session import create_local_df
from tests.llm.corpora import (
    apply_random_edits,
    lowercase_ascii,
    random_words,
    read_sample_rows,
    table,
    split_words,
)
from tests.support import assert_rows_equal, sample_dir


def find_connected_components(vertices, edges):
    labels = {vertex: vertex for vertex in vertices}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            vertex: low if label == high else label for vertex, label in labels.items()
        }
    return labels


def brute_force_clusters(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lowercase_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = combinations(shingles.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    return [
        (doc_id, len(shingles[doc_id]), label)
        for doc_id, label in find_connected_components(shingles, edges).items()
    ]


def edge_case_rows():
    """Return many variants near the threshold, a chain of small edits, a pair at exactly 90%, and edge-case texts."""
    rng = random.Random(1)
    base, chain, long_doc, boundary_doc = (
        random_words(rng, count) for count in (120, 150, 80_000, 12)
    )
    word_lists = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(120)]
    for _ in range(30):
        word_lists.append(chain := apply_random_edits(rng, chain, 2))
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        boundary_doc,
        boundary_doc[:-1],
        boundary_doc[:-3],
    ]
    texts = list(map(" ".join, word_lists))
    texts += [
        None,
        "",
        " \n",
        "One",
        "one ",
        "one\ttwo",
        "ONE two",
        "É",
        "é",
        "a a a a a a a",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.mark.parametrize(
    ("size", "percent", "tile_documents"), [(3, 90, 8), (5, 80, 1024)]
)
def test_edge_cases_match_brute_force(
    spark, large_data_plans, size, percent, tile_documents
):
    rows = edge_case_rows()
    groups_df = find_near_duplicate_groups(
        table(spark, [*rows, rows[0], (None, "one")]), size, percent, tile_documents
    )
    assert_rows_equal(groups_df, brute_force_clusters(rows, size, percent))


def test_report_matches_brute_force(spark):
    expected = brute_force_clusters(
        read_sample_rows("documents", "doc_id", "text"), 3, 90
    )
    assert_rows_equal(queries.near_duplicates(spark, sample_dir("sf0.001")), expected)


@pytest.fixture
def shuffled(monkeypatch):
    """Record the point and text payload bytes shuffled to tiles in each pass."""
    bytes_per_pass = {"point": [], "text": []}
    original_by_tile = jaccard_join._by_tile

    def by_tile_spy(df, *payload_cols):
        bytes_per_pass[payload_cols[0]].append(
            df.agg(F.sum(F.octet_length(payload_cols[0]))).first()[0] or 0
        )
        return original_by_tile(df, *payload_cols)

    monkeypatch.setattr(jaccard_join, "_by_tile", by_tile_spy)
    return bytes_per_pass


@pytest.mark.parametrize(("shared_words", "seated"), [(20, False), (4000, True)])
def test_long_texts_with_low_overlap_are_pruned_before_text_shuffle(
    spark, shuffled, shared_words, seated
):
    rng = random.Random(1)
    vocabulary = random_words(rng, 50)
    passage = random_words(rng, shared_words)
    rows = [
        (i, " ".join(passage + rng.choices(vocabulary, k=12_000))) for i in range(6)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(table(spark, rows)),
        brute_force_clusters(rows, 5, 80),
    )
    assert any(shuffled["point"]) == seated and not any(shuffled["text"])


def test_multiple_passes_bound_shuffle_size_without_missing_matches(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_LEAST_PASS_BYTES", 1)
    rng = random.Random(1)
    # The shingles unique to the longer text are its rarest, and put each pair at or just below the threshold.
    longer = [
        [f"{word}{i}" for word in random_words(rng, 5 * rng.randint(80, 120) + 4)]
        for i in range(60)
    ]
    shorter = [words[(len(words) - 4) // 5 + i % 2 :] for i, words in enumerate(longer)]
    rows = list(enumerate(map(" ".join, longer + shorter)))
    expected = brute_force_clusters(rows, 5, 80)
    assert len({label for *_, label in expected}) == 90
    assert_rows_equal(find_near_duplicate_groups(table(spark, rows)), expected)
    assert (
        max(shuffled["text"])
        < sum(len(text) for _, text in rows) / 2
        < sum(shuffled["text"])
    )


def test_word_counts_include_every_document(spark):
    corpus_df = spark.range(1 << 15).selectExpr(
        "id AS doc_id", "concat('All w', id % 8) AS text"
    )
    log_counts = compute_word_log_counts(corpus_df)
    assert sorted(log_counts[log_counts > 0]) == [12] * 8 + [15]


def test_count_tree_candidates_match_brute_force():
    points = np.random.default_rng(1).integers(0, 9, (300, 6)).astype(np.uint8) + 1
    sizes = points.sum(axis=1, dtype=np.int64)
    indices = np.arange(len(points))
    overlap_bounds = np.minimum(points[:, None], points).sum(axis=2, dtype=np.int64)
    expected = set(
        zip(
            *np.nonzero(
                100 * overlap_bounds >= 80 * (sizes[:, None] + sizes - overlap_bounds)
            )
        )
    )
    assert {
        pair
        for batch in CountTree(points, sizes, indices).candidates(indices, 80)
        for pair in zip(*batch)
    } == expected


def test_connected_components_of_chain_and_random_graph(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected = find_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        expected.items(),
    )


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    words = random_words(random.Random(1), 100)
    documents_df = table(
        spark,
        [
            (2, " ".join(words)),
            (1, " ".join(words[1:])),
            (3, None),
            (4, None),
            (5, "x"),
            (5, "x"),
        ],
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "cell"),
        [(doc_id, "extra") for doc_id in (1, 3, 4, 5)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()
