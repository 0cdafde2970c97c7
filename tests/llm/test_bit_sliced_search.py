import math
import random

import pytest

from tallymill.llm import queries, queries_sql
from tallymill.llm.bit_sliced_search import build_index, quantise, search
from tests.llm.corpora import table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    sample_dir,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in rows
        if vec_id is not None
        and embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    for query_id, query in vectors.items():
        candidates = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, start=1)
        )


def random_rows():
    rng = random.Random(1)
    return [
        *((vec_id, [rng.gauss(0, 0.3) for _ in range(9)]) for vec_id in range(150)),
        *((vec_id, [0.5, -0.25] * 4) for vec_id in range(150, 250)),
        *[
            (-1, None),
            (-2, []),
            (-3, [None, 1.0]),
            (-4, [math.nan]),
            (-5, [math.inf, 0.0]),
            (None, [1.0]),
        ],
        *[
            (-6, [0.0] * 9),
            (-7, [1e9, -3.0]),
            (-8, [0.1] * 20),
            (-9, [-0.001]),
            (-9, [-0.001]),
        ],
    ]


@pytest.mark.parametrize(
    "rows", [random_rows(), [(1, []), (2, []), (3, [])], [(1, [0.5])], []]
)
def test_every_query_matches_brute_force(spark, rows):
    vectors = quantise(table(spark, rows, SCHEMA))
    assert_rows_equal(
        search(build_index(vectors, block_rows=100), vectors, k=5, block_queries=90),
        brute_force_top_k(rows, 5),
    )


def test_report_matches_sql(spark):
    data_dir = sample_dir("sf0.1")
    connect_duckdb(data_dir).read_parquet(f"{data_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), queries_sql.NEAREST_VECTORS, data_dir
    )
