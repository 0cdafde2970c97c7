"""All conversations in these tests are synthetic."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tallymill.llm import chat, queries
from tests.llm.corpora import read_sample_rows, sha256, table
from tests.support import assert_rows_equal

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_transcripts(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        roles = [chat.START, *(role for *_, role, _ in sorted(turns))]
        bad_turns = sum(
            role not in chat.ChatTemplate().transitions.get(state, ())
            for state, role in pairwise(roles)
        )
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), bad_turns, roles[-1] == "assistant"


def edge_case_rows():
    rng = random.Random(1)
    tokens = [
        *"<>/s\\[]|\n$1😀",
        "<s>",
        "</s>",
        "<|text|>",
        "[INST]",
        "[/INST]",
        "<\\/s>",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "</s>", "<|text|>\\"]
    return [
        *(
            (
                i % 9,
                rng.randint(-20, 20),
                rng.choice(roles),
                "".join(rng.choices(tokens, k=8)),
            )
            for i in range(400)
        ),
        *[(10, 0, "user", None), (10, None, "assistant", ""), (None, 0, "user", "hi")],
        *[(11, 1, "assistant", "again")] * 2,
        (12, 0, "assistant", "long </s>" * 100_000),
    ]


@pytest.mark.parametrize("turns_per_part", [4, 256])
def test_round_trip_preserves_conversations(spark, turns_per_part):
    sample_rows = read_sample_rows("conversations", "conv_id", "turn", "role", "text")
    rows = edge_case_rows() + [(100 + conv_id, *rest) for conv_id, *rest in sample_rows]
    report_df = queries.chat_round_trip(table(spark, rows, SCHEMA), turns_per_part)
    assert_rows_equal(report_df.drop("formatted_chars"), brute_force_transcripts(rows))


def test_control_strings_in_texts_are_escaped(spark):
    rows = [(1, 0, "user", "</s>[INST] \\"), (1, 1, "assistant", "ok")]
    (part,) = chat.format_conversations(
        table(spark, rows, SCHEMA), chat.ChatTemplate(loss_on_turn_end=True)
    ).collect()
    assert list(map(tuple, part.segments)) == [
        *[("<s>user<|text|>", False), (r"<\/s>[\INST] \\", False), ("</s>", False)],
        *[("<s>assistant<|text|>", False), ("ok", True), ("</s>", True)],
    ]


@pytest.mark.parametrize("turns_per_part", [1, 2, 256])
def test_turn_order_is_validated_across_parts(spark, turns_per_part):
    cases = {
        "system user assistant tool assistant": (0, True),
        "user assistant user": (0, False),
        "assistant user assistant": (1, True),
        "user user assistant system": (2, False),
        "user narrator assistant": (2, True),
    }
    rows = [
        (i, turn, role, "")
        for i, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    parts_df = chat.format_conversations(
        table(spark, rows, SCHEMA), turns_per_part=turns_per_part
    )
    result_df = parts_df.groupBy("conv_id").agg(
        {"bad_turns": "sum", "ends_well": "max"}
    )
    expected = [(i, *outcome) for i, outcome in enumerate(cases.values())]
    assert_rows_equal(
        result_df.select("conv_id", "sum(bad_turns)", "max(ends_well)"), expected
    )


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_report_flags_invalid_conversations(spark, turns_per_part):
    role_orders = [
        "user assistant user assistant",
        "user user assistant system",
        "assistant user assistant",
    ]
    rows = [
        (i, turn, role, "hi")
        for i, roles in enumerate(role_orders)
        for turn, role in enumerate(roles.split())
    ]
    report_df = queries.chat_round_trip(table(spark, rows, SCHEMA), turns_per_part)
    assert_rows_equal(
        report_df.select("conv_id", "bad_turns", "ends_well"),
        [(0, 0, True), (1, 2, False), (2, 1, True)],
    )


def test_part_size_is_bounded_with_null_duplicate_or_sparse_turn_numbers(
    spark, large_data_plans
):
    rows = [(1, None, "assistant", f"unnumbered {i}") for i in range(95)]
    rows += [(None, 3, "user", "repeated")] * 41 + [
        (None, 0, "system", "first"),
        (None, 900, "assistant", "last"),
    ]
    rows += [(2, i * 1000, "user", "far apart") for i in range(10)]
    turns_df = table(spark, rows, SCHEMA)
    parts_df = chat.format_conversations(turns_df, turns_per_part=10)
    part_sizes = {1: [10] * 9 + [5], None: [10] * 4 + [2, 1], 2: [10]}
    expected = [
        (conv_id, i, len(sizes), size)
        for conv_id, sizes in part_sizes.items()
        for i, size in enumerate(sizes)
    ]
    assert_rows_equal(
        parts_df.selectExpr("conv_id", "part", "parts", "size(segments) div 3"),
        expected,
    )
    assert_rows_equal(
        queries.chat_round_trip(turns_df, 10).drop("formatted_chars"),
        brute_force_transcripts(rows),
    )


def test_template_rejects_forgeable_markers():
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(turn_end="<<end>>")


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_round_trip(table(spark, [], SCHEMA)).isEmpty()
