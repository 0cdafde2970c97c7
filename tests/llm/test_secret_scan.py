"""All credentials in these tests are synthetic."""

import random
import re

from tallymill.llm import queries, secret_scan
from tests.llm.corpora import read_sample_rows, summarize_spans, table
from tests.support import assert_rows_equal, sample_dir

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

LITERAL_CASES = {
    'a = "hunter2!x"\nb = a\ndb_password = b': [("hunter2!x", "db_password")],
    'a = "first-v4lue"\na = "second-v4lue"\nsecret = a\na = "third-v4lue"': [
        ("second-v4lue", "secret")
    ],
    'head := "Zx81!kq"\nauthToken := head + "p0#Lm3w"': [
        ("Zx81!kq", "authToken"),
        ("p0#Lm3w", "authToken"),
    ],
    '{"privateKey": "a\\"b$c%d^e", "user": "somebody1"}': [
        ('a\\"b$c%d^e', "privateKey")
    ],
    "db:\n  pwd: s3cr3t!pw\n  host: db1.example.com": [("s3cr3t!pw", "pwd")],
    'signing_key: str = "q9$Wm2#z"': [("q9$Wm2#z", "signing_key")],
    "env['DB_PASS'] = 'tr0ub4dor&3'": [("tr0ub4dor&3", "DB_PASS")],
    "'credentials' => 'm4de-up-here'": [("m4de-up-here", "credentials")],
    'password_file = "/etc/keys/1"\ntokenizer = "word-bpe-49k"\ngreeting = "h3llo there"': [],
    'password = "${DB_PASSWORD}"\nsecret = "********"\npwd = read_v2("name")\nif password == "abc123xyz":': [],
    "The secret: patience, mostly.": [],
    'var dbPassword string = "g0-made-up"': [("g0-made-up", "dbPassword")],
    'char passphrase[16] = "c-m4de-up";': [("c-m4de-up", "passphrase")],
    '#define API_KEY "k3y-m4de-up"\nENV DB_PASS d0cker!pw': [
        ("k3y-m4de-up", "API_KEY"),
        ("d0cker!pw", "DB_PASS"),
    ],
    "login --user somebody1 --password cl1!m4de --token --verbose2": [
        ("cl1!m4de", "password")
    ],
    "<user>somebody1</user><password>xml!m4de</password>": [("xml!m4de", "password")],
    'private_key = """m4de\nup-l1nes"""': [("m4de\nup-l1nes", "private_key")],
    "a=sh3ll!one\nb=sh3ll!two\nc=unu5ed!x\nPASS=${a}$b": [
        ("sh3ll!one", "PASS"),
        ("sh3ll!two", "PASS"),
    ],
    'base.key: y4ml!m4de\nsecret: "${base.key}"': [("y4ml!m4de", "secret")],
    'a = "Zx8"\npwd = a + "1!k"': [("Zx8", "pwd"), ("1!k", "pwd")],
    'a = "Zx8"\npwd = a + "1!"\ntoken = 1234 + 5678': [],
}


def brute_force_secret_scan(rows):
    for doc_id, text in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in RULES.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        yield doc_id, *summarize_spans(spans, secret_scan.KINDS)


def test_report_matches_brute_force(spark):
    expected = brute_force_secret_scan(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    )
    assert_rows_equal(
        queries.secrets(spark, sample_dir("sf0.01")).drop("spans"), expected
    )


def test_edge_cases_random_and_long_texts_match_brute_force(spark):
    rng = random.Random(1)
    tokens = [
        *"=: \"'\n😀",
        "Token",
        "toKen",
        "API_KEY",
        "passwd",
        "abc",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
    ]
    rows = [(i, "".join(rng.choices(tokens, k=40))) for i in range(500)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "token=abcdef"),
        *[(-3, "secret: 123456")] * 2,
    ]
    rows += [(-4, "a" * 500_000 + "=1"), (-5, "a=" * 100_000)]
    rows += [(-6, 'token="' * 50_000), (-7, "x" + " " * 500_000 + ":")]
    rows += [
        (-8, "<a>" * 100_000),
        (-9, 'a = "x"\n' + "a = a + a\n" * 50_000),
        (-10, "--a " * 100_000),
    ]
    report_df = queries.build_span_report(
        secret_scan.find_secrets(table(spark, rows)), secret_scan.KINDS
    )
    assert_rows_equal(report_df.drop("spans"), brute_force_secret_scan(rows))


def test_literals_are_scored_by_assignment_target_names(spark):
    snippets = list(LITERAL_CASES)
    for row in secret_scan.find_secrets(table(spark, enumerate(snippets))).collect():
        snippet = snippets[row.doc_id]
        actual = [
            (snippet[span.start : span.end], span.name)
            for span in row.spans
            if span.kind == secret_scan.LITERAL
        ]
        assert actual == LITERAL_CASES[snippet], snippet


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.find_secrets(table(spark, [])).isEmpty()
