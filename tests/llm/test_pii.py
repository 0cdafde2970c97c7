"""All PII in these tests is synthetic."""

import random
import re

import pytest

from tallymill.llm import pii, queries
from tallymill.session import create_local_df
from tests.llm.corpora import random_words, read_sample_rows, summarize_spans, table
from tests.support import assert_rows_equal, sample_dir


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_scan(rows):
    for doc_id, text in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        yield doc_id, *summarize_spans(spans, pii.KINDS)


def learned(spark, texts, **options):
    results = pii.find_personal_data(
        table(spark, enumerate(texts)), **options
    ).collect()
    spans = (
        (texts[row.doc_id], span)
        for row in results
        for span in row.spans
        if span.learned
    )
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


def test_report_matches_brute_force_and_learns_nothing_from_random_contexts(spark):
    report_df = queries.personal_data(spark, sample_dir("sf0.01"))
    assert_rows_equal(
        report_df.drop("spans"),
        brute_force_pii_scan(
            read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
        ),
    )
    assert report_df.filter("spans LIKE '%learned%'").isEmpty()


def test_edge_cases_and_random_texts_match_brute_force(spark, large_data_plans):
    rng = random.Random(1)
    tokens = [*"a@.-_+ (1)", "😀", "\n", "a@b.c", "1.2", "255", "256", "007"]
    tokens += ["4111 1111 1111 1111", "+49 30 123456", "٣"]
    rows = [(i, "".join(rng.choices(tokens, k=30))) for i in range(300)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "a@b.c_d@e.f"),
        (-3, "1.2.3.4.5.6.7.8"),
        (-3, "1.2.3.4.5.6.7.8"),
    ]
    report_df = queries.build_span_report(
        pii.find_personal_data(table(spark, rows)), pii.KINDS
    )
    assert_rows_equal(report_df.drop("spans"), brute_force_pii_scan(rows))


def test_handles_very_long_words_and_numbers(spark):
    long_texts = ["a" * 400_000 + " @", "1 " * 200_000, "9" * 400_000 + ".1.1"]
    long_texts += ["a@" + "b." * 200_000 + "c", "x@y.z " * 20_000]
    result_df = pii.find_personal_data(table(spark, enumerate(long_texts)))
    assert_rows_equal(
        result_df.selectExpr("doc_id", "size(spans)"), enumerate([0, 0, 0, 1, 20_000])
    )


def test_bootstrap_learns_identifiers_and_contexts_iteratively(spark, large_data_plans):
    local_numbers = [f"030 5550{i}" for i in range(10, 16)]
    texts = [
        *(f"Please ring {f'+49 30 5551{i}'} today." for i in range(10, 40)),
        *(f"Or ring {number} instead." for number in local_numbers),
        *(f"My landline: {number}" for number in [*local_numbers, "040 7770001"]),
        *(f"Invoice {i}000017 is due." for i in range(10, 20)),
    ]
    first_iteration_matches = {("phone", number) for number in local_numbers}
    assert (
        learned(spark, texts, bootstrap=pii.BootstrapConfig(iterations=1))
        == first_iteration_matches
    )
    assert learned(spark, texts) == first_iteration_matches | {("phone", "040 7770001")}


def test_bootstrap_learns_from_seeds_but_not_common_words_or_duplicates(spark):
    passports = [f"X{i}0042Z" for i in range(10, 16)]
    texts = [
        *(f"the +49 30 5551{i}" + " and the rest" * 9 for i in range(10, 20)),
        "the 12345678",
        *["fax +49 30 555000"] * 20,
        "fax 87654321",
        *(f"passport {code}" for code in passports),
    ]
    seeds_df = create_local_df(
        spark,
        [("passport", code) for code in passports[:4]],
        "kind string, value string",
    )
    assert learned(spark, texts, seeds=seeds_df) == {
        ("passport", code) for code in passports
    }


PHONE_NUMBER_TEXTS = [
    *(f"Please ring +49 30 5551{i} today." for i in range(10, 40)),
    "Or ring 030 555010 instead.",
]


@pytest.mark.parametrize("shared", ["a gold ring", "{} a gold ring {}, order {number}"])
def test_duplicate_unrelated_texts_or_passages_do_not_affect_bootstrap(spark, shared):
    rng = random.Random(1)
    duplicates = [
        shared.format(*random_words(rng, 2), number=7_000_000 + i) for i in range(3000)
    ]
    assert learned(spark, PHONE_NUMBER_TEXTS + duplicates) == {("phone", "030 555010")}


@pytest.mark.parametrize("preview", [0.0, 1.0])
def test_context_with_many_distinct_non_pii_occurrences_is_rejected(
    spark, monkeypatch, preview
):
    monkeypatch.setattr(pii, "_PREVIEW", preview)
    unrelated_texts = [f"ring {word}" for word in random_words(random.Random(1), 120)]
    assert learned(spark, PHONE_NUMBER_TEXTS + unrelated_texts) == set()


def test_occurrence_lookup_skips_contexts_that_cannot_reach_confidence_threshold(
    spark, monkeypatch
):
    def uses_spy(corpus_df, patterns_df):
        queried_contexts.update(row.context for row in patterns_df.collect())
        return original_uses(corpus_df, patterns_df)

    queried_contexts, original_uses = set(), pii._uses
    monkeypatch.setattr(pii, "_uses", uses_spy)
    templates = ("+49 40 5552{}", "192.168.100.{}", "X{}0042Z", "{}000017")
    noise_texts = [
        f"the {template.format(i)} and the rest"
        for template in templates
        for i in range(10, 16)
    ]
    assert learned(spark, PHONE_NUMBER_TEXTS + noise_texts) == {("phone", "030 555010")}
    assert queried_contexts == {"ring"}


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(table(spark, [])).isEmpty()
