"""Tests for the student directory and JSON uploads. All students and malformed payloads are synthetic."""

import json
import random

import pytest

from tallymill.errors import InvalidInputError
from tallymill.jobs import directory
from tallymill.operators import lookup, uploads
from tests.odd_rows import make_student
from tests.support import assert_rows_equal, at, make_dataset


def make_uploads_df(spark, *payloads):
    return make_dataset(
        spark,
        "student_uploads",
        [(i, at("2024-05-01"), payload) for i, payload in enumerate(payloads)],
    )


def test_directory_with_duplicate_id_is_rejected(spark, store):
    students_df = make_dataset(spark, "students", [(1, "Ann"), (1, "Ann"), (2, "Bob")])
    with pytest.raises(InvalidInputError, match="id 1 more than once"):
        lookup.look_up_names(make_dataset(spark, "name_requests", []), students_df)
    with pytest.raises(InvalidInputError):
        directory.import_directory(students_df, store)


def test_directory_refresh_is_idempotent(spark, store):
    directory.import_directory(
        make_dataset(spark, "students", [(1, "Old"), (2, "Kept")]), store
    )
    uploads_df = make_uploads_df(
        spark,
        json.dumps(
            [
                make_student("First", "1"),
                make_student("New", "01"),
                make_student("Added", 3),
            ]
        ),
    )
    for _ in range(2):
        directory.refresh_directory(uploads_df, store)
        assert_rows_equal(
            store.read(directory.DIRECTORY), [(1, "New"), (2, "Kept"), (3, "Added")]
        )


def test_nonstandard_json_is_flagged_as_malformed(spark):
    payloads = [
        "[1,]",
        "[NaN]",
        "[01]",
        '["raw\nbreak"]',
        "[{a: 1}]",
        "[] // note",
        "[],[0]] x",
        '[1],["1"]',
    ]
    assert {
        row.status
        for row in uploads.validate_uploads(make_uploads_df(spark, *payloads)).collect()
    } == {"malformed"}


def validate_payload_in_python(payload):
    def is_valid_student(element):
        return (
            isinstance(element, dict)
            and element.get("name") not in (None, "")
            and all(
                isinstance(element.get(family), dict)
                and element[family].get(qualifier) is not None
                for family, qualifiers in uploads.STUDENT_COLUMNS.items()
                for qualifier in qualifiers
            )
        )

    try:
        elements = json.loads(payload, parse_constant=int)
    except ValueError:
        elements = None
    if not isinstance(elements, list):
        return "malformed", 0, 0, None
    valid_flags = list(map(is_valid_student, elements))
    return (
        ("ok", len(valid_flags), len(valid_flags), None)
        if all(valid_flags)
        else ("has_bad", len(valid_flags), sum(valid_flags), valid_flags.index(False))
    )


def test_validation_matches_python_parser_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    seed_payloads = [
        [make_student("a")],
        [make_student("a", info=5), make_student("b", extra=[{}])],
        [make_student("a", 7, True), None, "x"],
    ]
    fuzz_tokens = [
        "",
        '"',
        "\n",
        "\\",
        "\\u",
        ",",
        ":",
        "{",
        "}",
        "[",
        "]",
        "NaN",
        "0",
        '"x"',
        " ",
    ]

    def mutate(payload):
        position = rng.randrange(len(payload))
        return (
            payload[:position]
            + rng.choice(fuzz_tokens)
            + payload[position + rng.choice([0, 1, 2, 4]) :]
        )

    payloads = [
        mutate(json.dumps(rng.choice(seed_payloads), separators=(",", ":")))
        for _ in range(10_000)
    ]
    expected = [
        (i, *validate_payload_in_python(payload)) for i, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        uploads.validate_uploads(make_uploads_df(spark, *payloads)), expected
    )


def test_rejected_rows_identify_invalid_payload_or_element(spark):
    mixed_payload = json.dumps([None, make_student("Ann"), {"name": "x"}])
    rejected_df = uploads.filter_invalid_elements(
        uploads.validate_elements(
            make_uploads_df(spark, None, "[1", "[]", mixed_payload)
        )
    )
    assert_rows_equal(
        rejected_df,
        [
            (0, None, "missing", None),
            (1, None, "malformed", "[1"),
            (3, 0, "bad_element", None),
            (3, 2, "bad_element", '{"name":"x"}'),
        ],
    )


def test_numeric_literals_are_preserved_verbatim(spark):
    required_fields = {
        "student_id": "20210000000001.0",
        "class": "1e400",
        "understanding": "75.10",
        "programming": "-0",
    }
    extra_fields = {
        "long": "1.2345678901234567890123",
        "nested": '[1.50,"2.0,",{"k":-3E+2}]',
    }
    info, score = (
        ", ".join(f'"{key}": {value} ' for key, value in members)
        for members in (
            list(required_fields.items())[:2],
            [*list(required_fields.items())[2:], *extra_fields.items()],
        )
    )
    payload = f'[{{"name": 1.0, "info": {{{info}, "quoted": "a\\" 1.50}}"}}, "score": {{{score}}}}}]'
    uploads_df = make_uploads_df(spark, payload, "[01.5]", "[1.]", "[{1.5: 2}]")

    cells_df = uploads.flatten_to_cells(uploads_df).select(
        "row_key", "qualifier", "cell_value"
    )
    assert_rows_equal(
        cells_df,
        [
            ("1.0", *cell)
            for cell in {
                **required_fields,
                **extra_fields,
                "quoted": 'a" 1.50}',
            }.items()
        ],
    )
    assert_rows_equal(
        uploads.build_student_puts(uploads.parse_valid_students(uploads_df)).select(
            "qualifier", "cell_value"
        ),
        required_fields.items(),
    )
    assert_rows_equal(
        uploads.validate_uploads(uploads_df).select("status"),
        [("ok",), *[("malformed",)] * 3],
    )
