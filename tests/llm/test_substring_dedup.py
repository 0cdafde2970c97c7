import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import fragments, queries
from tallymill.llm.substring_dedup import remove_duplicate_substrings
from tallymill.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.llm.corpora import (
    apply_random_edits,
    random_words,
    read_sample_rows,
    sha256,
    table,
)
from tests.support import assert_rows_equal, sample_dir

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"aaaaaaaa", b"abababab"]), max_size=40
).map(b"".join)


def brute_force_substring_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        content = (text or "").encode()
        mask = bytearray(b"." * len(content))
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                mask[start : start + window_size] = b"x" * window_size
            seen.add(content[start : start + window_size])
        deduped = b"".join(
            content[slice(*run.span())] for run in re.finditer(rb"\.+", mask)
        )
        yield doc_id, len(content), [
            run.span() for run in re.finditer(b"x+", mask)
        ], deduped


def edge_case_rows():
    rng = random.Random(1)
    base = random_words(rng, 90)
    line = " ".join(random_words(rng, 9))
    passage = " ".join(random_words(rng, 30, "äöü😀"))
    texts = [
        None,
        "",
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "a" * 5000,
        "ab" * 900,
        "\0" * 300,
        line * 9,
        passage + passage,
    ]
    texts += [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 3))) for _ in range(40)
    ]
    for _ in range(40):
        texts.append(
            " ".join(
                [
                    *random_words(rng, 25),
                    rng.choice([line, passage]),
                    *random_words(rng, 25),
                ]
            )
        )
    texts += ["".join(rng.choices("ab", weights=(30, 1), k=400)) for _ in range(10)]
    texts.append(" ".join(random_words(rng, 40_000) + base))
    return list(enumerate(texts, start=-5))


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 12), st.randoms(use_true_random=False))
def test_suffix_order_and_lcp_array_are_correct_up_to_depth(content, depth, rng):
    starts = [start for start in range(len(content) - depth + 1) if rng.random() < 0.7]
    data = np.frombuffer(content, np.uint8)
    suffix_array = sort_suffixes(data, np.isin(np.arange(len(data)), starts), depth)
    prefixes = [content[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == starts and prefixes == sorted(prefixes)
    expected_lcp = [
        max(size for size in range(depth + 1) if a[:size] == b[:size])
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist()[1:] == expected_lcp


@settings(deadline=None, max_examples=200)
@given(st.lists(REPETITIVE_BYTES_STRATEGY, max_size=6), st.integers(8, 20))
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(
    contents, anchor_length
):
    offsets = np.cumsum([0, *map(len, contents)])
    anchor_by_window, covered = {}, []
    fragment_arrays = fragments.split_into_fragments(
        np.frombuffer(b"".join(contents), np.uint8), offsets, 20, anchor_length
    )
    for row, fragment_start, num_windows, anchor, _ in zip(*fragment_arrays):
        for start in range(fragment_start, fragment_start + num_windows):
            covered.append((row, start))
            assert (
                anchor_by_window.setdefault(contents[row][start : start + 20], anchor)
                == anchor
            )
    assert covered == [
        (row, start)
        for row, content in enumerate(contents)
        for start in range(len(content) - 19)
    ]


@pytest.mark.parametrize(("window", "crowd"), [(100, 2048), (100, 3), (9, 5)])
def test_edge_cases_match_brute_force(spark, large_data_plans, window, crowd):
    rows = edge_case_rows()
    results = remove_duplicate_substrings(
        table(spark, [*rows, rows[20], (None, "a" * 200)]), window, crowd
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    ]
    assert sorted(actual) == list(brute_force_substring_dedup(rows, window))


def test_report_matches_brute_force(spark):
    expected = [
        (doc_id, size, size - len(deduped), len(removed_spans), sha256(deduped))
        for doc_id, size, removed_spans, deduped in brute_force_substring_dedup(
            read_sample_rows("documents", "doc_id", "text"), 100
        )
    ]
    assert_rows_equal(
        queries.repeated_substrings(spark, sample_dir("sf0.001")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).isEmpty()
