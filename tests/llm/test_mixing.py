import random
from collections import Counter, defaultdict

import pytest

from tallymill.llm import mixing, queries
from tests.llm.corpora import read_sample_rows, table, split_words
from tests.support import assert_rows_equal, sample_dir

SCHEMA = "doc_id bigint, text string, source string"


def brute_force_targets(source_sizes, weights):
    targets, uncapped = {}, dict(weights)
    while True:
        scale = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        over_cap = [
            source
            for source in uncapped
            if scale * uncapped[source] > 3 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets |= {source: 3 * source_sizes[source] for source in over_cap}
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in over_cap
        }


def assert_usage_matches_targets(usage, rows):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    targets = brute_force_targets(
        source_sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    docs_by_id = {
        doc_id: (len(split_words(text)), source) for doc_id, text, source in rows
    }
    assert len(usage) == len(rows)
    for row in usage:
        size, source = docs_by_id[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * size
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.501)


def test_report_meets_targets(spark):
    rows = read_sample_rows("documents", "doc_id", "text", "source")
    assert_usage_matches_targets(
        queries.source_mix(spark, sample_dir("sf0.001")).collect(), rows
    )


def test_edge_cases_and_capped_sources_meet_targets_regardless_of_row_order(
    spark, large_data_plans
):
    rng = random.Random(1)
    rows = [
        (i, "w " * rng.randint(0, 60), rng.choice(["hot"] * 8 + ["", "Z", "é", None]))
        for i in range(300)
    ]
    rows += [
        (-1, None, "void"),
        (-2, "one", "tiny"),
        (None, "a\tb c", "😀"),
        (-3, "w " * 9000, "￮"),
    ]
    rows += [(-4, "same row", "hot")] * 2
    usage = (
        mixing.mix_sources(table(spark, rows, SCHEMA), (1, 2, 3), block_words=16)
        .usage()
        .collect()
    )
    assert_usage_matches_targets(usage, rows)
    reordered_df = table(spark, rows[::-1], SCHEMA).coalesce(1)
    assert_rows_equal(
        mixing.mix_sources(reordered_df, (1, 2, 3), block_words=16).usage(), usage
    )


def test_slots_are_full_blocks_and_every_prefix_tracks_target_shares(spark):
    rows = [(i, "w " * 7, "abc"[i % 3]) for i in range(900)]
    target_shares = {"a": 0.1, "b": 0.3, "c": 0.6}
    chunks_by_slot = defaultdict(list)
    for chunk in mixing.mix_sources(
        table(spark, rows, SCHEMA), target_shares, block_words=10
    ).pieces.collect():
        chunks_by_slot[chunk.slot].append(chunk)
    slots_per_source = Counter()
    for num_slots, slot in enumerate(sorted(chunks_by_slot), start=1):
        assert sorted(
            chunk.offset + i
            for chunk in chunks_by_slot[slot]
            for i in range(chunk.words)
        ) == list(range(10))
        (source,) = {rows[chunk.doc_id][2] for chunk in chunks_by_slot[slot]}
        slots_per_source[source] += 1
        assert all(
            abs(slots_per_source[name] - share * num_slots) < 4
            for name, share in target_shares.items()
        )


def test_resampling_repeats_and_drops_whole_rows(spark):
    documents_df = table(
        spark,
        [(1, "a b", "rare"), (2, "c d e f", "unwanted"), (3, None, "rare")],
        SCHEMA,
    )
    mixed_df = mixing.resample(
        documents_df, mixing.mix_sources(documents_df, {"rare": 1})
    )
    assert mixed_df.columns == documents_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "size"), [(1, "a b", "extra")] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_has_zero_usage(spark, rows):
    assert_rows_equal(
        mixing.mix_sources(table(spark, rows, SCHEMA), (1, 2, 3)).usage(),
        [(1, 0, 0, 0.0, 0)] * len(rows),
    )
